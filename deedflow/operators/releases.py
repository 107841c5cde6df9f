"""Reconcile the files in the download folders with the release calendar."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from deedflow.functions.calendar import get_due_releases
from deedflow.functions.coercion import from_compact_date
from deedflow.operators.records import is_sale_line
from deedflow.scaling.joins import lookup_join
from deedflow.sources.archives import get_archive_lines, is_archive, unpack
from deedflow.sources.storage import checkpoint_dataframe


def _folder() -> Column:
    return substring_index("source_path", "/", 1)


def _release_name() -> Column:
    """Return an archive's file name without its extension, or null for other files."""
    return when(is_archive(), regexp_extract("source_path", r"/([^/]*)\.(?i:zip)\z", 1))


def filter_due_files(files: DataFrame, run_date: date) -> DataFrame:
    """Keep the files that belong to a release due on ``run_date``, regardless of their content."""
    return files.filter(
        _release_name().isin([release.name for release in get_due_releases(run_date)])
    )


def compute_release_coverage(files: DataFrame, run_date: date) -> DataFrame:
    """Return the file count and total size per folder and due release; both are 0 for a missing release."""
    release_literals = ", ".join(
        f"'{name}', '{kind}'" for name, kind in get_due_releases(run_date)
    )
    folders = (
        files.filter(col("source_path").contains("/"))
        .select(_folder().alias("folder"))
        .distinct()
    )
    expected_releases = folders.selectExpr(
        "folder",
        f"stack({len(get_due_releases(run_date))}, {release_literals}) AS (release_name, kind)",
    )
    actual_releases = (
        filter_due_files(files, run_date)
        .groupBy(_folder().alias("folder"), _release_name().alias("release_name"))
        .agg(count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
    )
    return expected_releases.join(
        actual_releases, ["folder", "release_name"], "left"
    ).fillna(0)


def find_superseded_weekly_archives(files: DataFrame) -> DataFrame:
    """Count each weekly archive's sale lines that also appear in the yearly archive for the same folder and year.

    Only archives from years with both weekly and yearly archives in the folder are unpacked and compared.
    """
    release_name = _release_name()
    is_weekly = from_compact_date(release_name).isNotNull()
    is_yearly = release_name.rlike(r"^[0-9]{4}\z")
    folder_year = regexp_extract("source_path", r"^[^/]*/[0-9]{4}", 0)
    weekly_archives = files.filter(is_weekly).withColumn("folder_year", folder_year)
    yearly_archives = files.filter(is_yearly).withColumn("folder_year", folder_year)
    overlapping_years = checkpoint_dataframe(
        weekly_archives.select("folder_year").intersect(
            yearly_archives.select("folder_year")
        )
    )
    weekly_archives, yearly_archives = (
        lookup_join(
            archives,
            overlapping_years,
            ["folder_year"],
            "left_semi",
            spread_by=["source_path"],
        )
        for archives in (weekly_archives, yearly_archives)
    )

    def read_sale_lines(archives: DataFrame) -> DataFrame:
        return (
            get_archive_lines(unpack(archives))
            .filter(is_sale_line())
            .withColumn("folder_year", folder_year)
        )

    weekly_lines = (
        read_sale_lines(weekly_archives)
        .groupBy("source_path", "folder_year", "line")
        .count()
    )
    yearly_lines = (
        read_sale_lines(yearly_archives)
        .select("folder_year", "line")
        .distinct()
        .withColumn("covered", lit(True))
    )
    line_coverage = weekly_lines.join(yearly_lines, ["folder_year", "line"], "left")
    return (
        line_coverage.unionByName(
            weekly_archives.select("source_path"), allowMissingColumns=True
        )
        .groupBy("source_path")
        .agg(
            expr("coalesce(sum(count), 0) AS n_sale_lines"),
            expr("coalesce(sum(count) FILTER (WHERE covered), 0) AS n_covered"),
        )
        .withColumn("can_retire", expr("n_sale_lines > 0 AND n_covered = n_sale_lines"))
    )
