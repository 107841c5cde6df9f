"""Stage due releases in the data folders."""

from datetime import date

from pyspark.sql import DataFrame

from deedflow.operators.releases import filter_due_files, compute_release_coverage
from deedflow.sources.raw_files import copy_files


def stage_releases(files: DataFrame, target_dir: str, run_date: date) -> DataFrame:
    """Copy each file due on ``run_date`` to its folder under ``target_dir``, and return the coverage per release.

    A missing release is reported but does not fail the job. Reruns are idempotent and overwrite the same files.
    """
    copy_files(filter_due_files(files, run_date), target_dir)
    return compute_release_coverage(files, run_date)
