"""The weekly pipeline: stage the due releases, extract them, publish the snapshot and analyse one area."""

import hashlib
import logging

from pyspark.sql import DataFrame

from deedflow.operators.cleaning import DateRules
from deedflow.operators.releases import filter_due_files
from deedflow.operators.search import Search
from deedflow.plans.area_report import report_area
from deedflow.plans.extraction import Extraction
from deedflow.plans.staging import stage_releases
from deedflow.sources.raw_files import list_files
from deedflow.sources.snapshots import publish_snapshot, read_snapshots
from deedflow.sources.storage import read_text_file, write_text_file, write_table

log = logging.getLogger(__name__)


def refresh(
    files: DataFrame, folder: str, search: Search, rules: DateRules
) -> DataFrame:
    """Run all stages for ``rules.run_date`` and return the area's monthly series.

    Writes ``data``, ``coverage``, ``extract``, ``snapshots`` and ``report`` under ``folder``. If the previous run was
    interrupted and had the same settings, resumes after its last completed stage; otherwise starts from the first.
    """
    spark = files.sparkSession
    run_date = rules.run_date
    data_path, snapshots_path, report_path = (
        f"{folder}/{name}" for name in ("data", "snapshots", "report")
    )
    extraction = Extraction(spark, f"{folder}/extract")

    def read_published_snapshot() -> DataFrame:
        return read_snapshots(spark, snapshots_path, [run_date]).drop("snapshot_date")

    stages = {
        "stage": lambda: write_table(
            stage_releases(files, data_path, run_date), f"{folder}/coverage"
        ),
        # Filter again because the data folders may still contain releases staged by an earlier run.
        "extract": lambda: extraction.run(
            filter_due_files(list_files(spark, data_path), run_date), rules
        ),
        "publish": lambda: publish_snapshot(
            extraction.sales(), snapshots_path, run_date
        ),
        "analyse": lambda: report_area(
            read_published_snapshot(), report_path, search, run_date
        ),
    }
    checkpoint_path = f"{folder}/progress.txt"
    settings_hash = hashlib.sha256(repr((search, rules)).encode()).hexdigest()
    checkpoints = [f"{name} {settings_hash}\n" for name in stages]
    last_checkpoint = read_text_file(spark, checkpoint_path)
    start_index = (
        checkpoints.index(last_checkpoint) if last_checkpoint in checkpoints else 0
    )
    for checkpoint, (name, run_stage) in list(zip(checkpoints, stages.items()))[
        start_index:
    ]:
        log.info("Starting stage %s", name)
        write_text_file(spark, checkpoint_path, checkpoint)
        run_stage()
    write_text_file(spark, checkpoint_path, f"finished {settings_hash}\n")
    return spark.read.parquet(f"{report_path}/monthly")
