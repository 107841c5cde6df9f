"""Queries that select, validate and extract the release archives in the download folders."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.releases import (
    filter_due_files,
    find_superseded_weekly_archives,
)
from deedflow.plans.staging import stage_releases
from deedflow.queries.presets import RUN_DATE
from deedflow.sources.archives import (
    get_archive_lines,
    get_archive_rejects,
    is_archive,
    build_file_inventory,
    unpack,
)
from deedflow.sources.storage import new_scratch_path, materialize
from deedflow.sources.tables import read_table, read_table_repartitioned

_DUE_SQL = """
    SELECT year::VARCHAR AS release_name, 'yearly' AS kind FROM range(1989, 2024) AS years(year)
    UNION ALL
    SELECT strftime(day, '%Y%m%d'), 'weekly'
    FROM range(DATE '2024-01-01', DATE '2024-03-04' - 14, INTERVAL 7 DAY) AS mondays(day)
"""

ARCHIVE_SCAN_SQL = """
    SELECT source_path, size_bytes FROM release_archives
    WHERE len(string_split(source_path, '/')) = 2 AND lower(source_path) LIKE '%.zip'
"""


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extraction input files: ZIP archives at the top level of a download folder."""
    return (
        read_table(spark, data_dir, "release_archives")
        .filter(is_archive())
        .select("source_path", "size_bytes")
    )


RELEASE_SELECT_SQL = f"""
    SELECT * FROM ({ARCHIVE_SCAN_SQL})
    WHERE split_part(source_path, '/', 2)[:-5] IN (SELECT release_name FROM ({_DUE_SQL}))
"""


def release_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives that belong to a release due on the run date."""
    return filter_due_files(
        read_table(spark, data_dir, "release_archives"), RUN_DATE
    ).select("source_path", "size_bytes")


STAGE_DUE_RELEASES_SQL = f"""
    WITH expected AS (
        SELECT folder, unnest((SELECT list(due) FROM ({_DUE_SQL}) AS due), recursive := true)
        FROM (
            SELECT DISTINCT split_part(source_path, '/', 1) AS folder FROM release_archives WHERE source_path LIKE '%/%'
        )
    )
    SELECT folder, release_name, kind, count(source_path) AS n_files,
        coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM expected LEFT JOIN ({ARCHIVE_SCAN_SQL}) ON source_path[:-5] = folder || '/' || release_name
    GROUP BY ALL
"""


def stage_due_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the releases due on the run date into data folders and report which are missing from each folder."""
    return stage_releases(
        read_table(spark, data_dir, "release_archives"),
        new_scratch_path(spark, "data"),
        RUN_DATE,
    )


def _read_unpacked_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpack(read_table_repartitioned(spark, data_dir, "release_archives"))


def zip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of data files stored directly in an archive, as in weekly releases."""
    return get_archive_lines(
        _read_unpacked_archives(spark, data_dir).filter("entry_name ILIKE '%.dat'")
    )


def nested_zip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of data files stored in a nested ZIP, as in yearly releases."""
    return get_archive_lines(
        _read_unpacked_archives(spark, data_dir).filter("entry_name ILIKE '%.zip'")
    )


def unzip_release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all archives into a staging table of lines, each with its source archive, member and position."""
    return materialize(
        get_archive_lines(_read_unpacked_archives(spark, data_dir)), "lines"
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a rejects table of the members and archives skipped by extraction, so they can be downloaded again."""
    return materialize(
        get_archive_rejects(_read_unpacked_archives(spark, data_dir)), "rejects"
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inventory of the download folders with each file's status and its member and line counts."""
    return build_file_inventory(
        read_table_repartitioned(spark, data_dir, "release_archives")
    )


def supersede_weekly_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly archives superseded by a yearly archive, and check whether removing them would lose any sales."""
    return find_superseded_weekly_archives(
        read_table(spark, data_dir, "release_archives")
    )
