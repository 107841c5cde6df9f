"""Tests that each streaming job produces the same table regardless of arrival order, batch size and restarts."""

import os
import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from deedflow.queries import streams
from deedflow.queries.presets import DATE_RULES
from deedflow.sources.tables import read_table, stream_table
from deedflow.streaming.alerts import OutlierAlerts, SearchAlerts
from deedflow.streaming.ingest import ArchiveIngest, FeedIngest, LegalDescriptionJoin
from deedflow.streaming.markets import (
    LateReportCounts,
    LocalityTrend,
    MonthlyMarketStream,
)
from tests.support import assert_same_rows, column, connect_duckdb, stop

OLD_MTIME = 1_000_000_000


def run_with_restart_and_late_file(make_job, source_dir, table_name, tmp_path):
    """Process two files in two batches, fail between the second's writes and its commit, then restart with a late file."""
    input_dir = tmp_path / f"inbox/{table_name}.parquet"
    input_dir.mkdir(parents=True)
    late_file, *on_time_files = sorted(
        Path(source_dir, f"{table_name}.parquet").iterdir()
    )
    for path in on_time_files:
        shutil.copy(path, input_dir)

    job = make_job(f"{tmp_path}/job")
    original_process = job.process
    job.process = lambda batch_df, batch_id: original_process(batch_df, batch_id) or (
        batch_id == 1 and stop()
    )
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.catch_up(
            stream_table(
                job.spark, str(input_dir.parent), table_name, files_per_batch=1
            )
        )

    os.utime(shutil.copy(late_file, input_dir), (OLD_MTIME, OLD_MTIME))
    job = make_job(f"{tmp_path}/job")
    job.catch_up(
        stream_table(job.spark, str(input_dir.parent), table_name, files_per_batch=1)
    )
    return job


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        pytest.param(
            LegalDescriptionJoin,
            "dat_lines",
            streams.STREAM_LEGAL_JOIN_SQL,
            id="legal_join",
        ),
        pytest.param(
            MonthlyMarketStream,
            "weekly_feed",
            streams.STREAM_MONTHLY_MARKET_SQL,
            id="market",
        ),
        pytest.param(
            LocalityTrend,
            "weekly_feed",
            streams.STREAM_LOCALITY_TREND_SQL,
            id="locality_trend",
        ),
        pytest.param(
            LateReportCounts,
            "weekly_feed",
            streams.STREAM_LATE_REPORTS_SQL,
            id="late_reports",
        ),
    ],
)
def test_incrementally_updated_tables_match_reference_sql(
    spark, awkward_dir, tmp_path, job_type, table, sql
):
    job = run_with_restart_and_late_file(
        partial(job_type, spark), awkward_dir, table, tmp_path
    )
    assert_same_rows(job.result(), connect_duckdb(awkward_dir).sql(sql))


@pytest.mark.parametrize(
    ("job_type", "table", "sql", "stored"),
    [
        pytest.param(
            LegalDescriptionJoin,
            "dat_lines",
            streams.STREAM_LEGAL_JOIN_SQL,
            {"sales", "legal_lines"},
            id="legal_join",
        ),
        pytest.param(
            MonthlyMarketStream,
            "weekly_feed",
            streams.STREAM_MONTHLY_MARKET_SQL,
            {"sales", "prices", "figures"},
            id="market",
        ),
    ],
)
def test_replaying_compacted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, job_type, table, sql, stored
):
    def make_job(job_dir):
        job = job_type(spark, job_dir)
        job.compact()
        return job

    job = run_with_restart_and_late_file(make_job, awkward_dir, table, tmp_path)
    assert {
        batch_dir.parents[1].name for batch_dir in tmp_path.rglob("compacted/batch=1")
    } == stored
    assert_same_rows(job.result(), connect_duckdb(awkward_dir).sql(sql))


def test_feed_ingest(spark, awkward_dir, tmp_path):
    job = run_with_restart_and_late_file(
        partial(FeedIngest, spark), awkward_dir, "weekly_feed", tmp_path
    )
    assert_same_rows(
        job.result(), connect_duckdb(awkward_dir).sql(streams.STREAM_DEDUPE_FEED_SQL)
    )
    assert set(column(job.accepted.read(), "status")) == {"accepted"}
    assert "accepted" not in column(job.quarantine.read(), "status")


def test_search_alerts(spark, awkward_dir, tmp_path):
    def make_job(job_dir):
        return SearchAlerts(
            spark, job_dir, read_table(spark, awkward_dir, "saved_searches")
        )

    job = run_with_restart_and_late_file(make_job, awkward_dir, "weekly_feed", tmp_path)
    assert_same_rows(
        job.result(), connect_duckdb(awkward_dir).sql(streams.STREAM_SEARCH_ALERTS_SQL)
    )


def test_outlier_alerts_keep_initial_baseline_after_restart(
    spark, awkward_dir, tmp_path
):
    history_df = read_table(spark, awkward_dir, "sale_history")
    history_dfs = iter([history_df, history_df.limit(0)])

    def make_job(job_dir):
        return OutlierAlerts(spark, job_dir, next(history_dfs), streams.BASELINE_START)

    job = run_with_restart_and_late_file(make_job, awkward_dir, "weekly_feed", tmp_path)
    assert_same_rows(
        job.result(), connect_duckdb(awkward_dir).sql(streams.STREAM_OUTLIER_ALERTS_SQL)
    )


def test_archive_ingest(spark, awkward_dir, tmp_path):
    def make_job(job_dir):
        return ArchiveIngest(spark, job_dir, DATE_RULES)

    job = run_with_restart_and_late_file(
        make_job, awkward_dir, "release_archives", tmp_path
    )
    single_batch_job = make_job(f"{tmp_path}/at_once")
    assert_same_rows(
        job.result(),
        single_batch_job.catch_up(stream_table(spark, awkward_dir, "release_archives")),
    )
    assert_same_rows(
        job.rejects.read().drop("batch"), single_batch_job.rejects.read().drop("batch")
    )
    assert set(column(job.rejects.read(), "reason")) == {
        "bad_archive",
        "bad_entry",
        "bad_encoding",
    }


def test_scratch_files_are_deleted_after_each_batch(spark, awkward_dir, tmp_path):
    def list_scratch_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    job = ArchiveIngest(spark, str(tmp_path), DATE_RULES)
    initial_files = list_scratch_files()
    new_files = []
    original_process = job.process
    job.process = lambda batch_df, batch_id: original_process(
        batch_df, batch_id
    ) or new_files.append(list_scratch_files() - initial_files)
    job.catch_up(
        stream_table(spark, awkward_dir, "release_archives", files_per_batch=1)
    )
    assert len(new_files) == 3 and all(new_files) and not new_files[0] & new_files[1]
    assert list_scratch_files() <= initial_files


def test_job_stays_active_with_processing_time_trigger(spark, awkward_dir, tmp_path):
    job = LocalityTrend(spark, str(tmp_path))
    query = job.start(
        stream_table(spark, awkward_dir, "weekly_feed", files_per_batch=2),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_same_rows(
            job.result(),
            connect_duckdb(awkward_dir).sql(streams.STREAM_LOCALITY_TREND_SQL),
        )
    finally:
        query.stop()
