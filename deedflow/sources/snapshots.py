"""Dated, compressed snapshots of the sales table, stored as ``location/snapshot_date=YYYY-MM-DD/attempt=N``.

Each run writes a new attempt, and a date's snapshot is its latest complete attempt. There is no pointer to update and
complete attempts are immutable, so neither a backfill nor a failed rerun can lose a snapshot or expose a partial one.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from deedflow.schema import SALE_COLUMNS, SALE_SCHEMA
from deedflow.session import run_concurrently
from deedflow.sources.sales_csv import read_sales_csv, write_sales_csv
from deedflow.sources.storage import empty_dataframe, list_completed_partitions


def _get_latest_attempts(spark: SparkSession, location: str) -> dict[date, int]:
    partitions = list_completed_partitions(spark, location, "snapshot_date", "attempt")
    return dict(
        sorted((date.fromisoformat(day), int(attempt)) for day, attempt in partitions)
    )


def publish_snapshot(sales: DataFrame, location: str, run_date: date) -> None:
    """Publish ``sales`` as the snapshot for ``run_date``, superseding only that date's snapshot."""
    attempt = _get_latest_attempts(sales.sparkSession, location).get(run_date, 0) + 1
    write_sales_csv(
        sales, f"{location}/snapshot_date={run_date}/attempt={attempt}", compressed=True
    )


def publish_snapshots(sales: DataFrame, location: str) -> None:
    """Publish one snapshot for each ``snapshot_date`` in ``sales``."""
    days = [day for (day,) in sales.select("snapshot_date").distinct().collect()]
    jobs = [
        partial(
            publish_snapshot, sales.filter(col("snapshot_date") == day), location, day
        )
        for day in days
    ]
    run_concurrently(sales.sparkSession, jobs)


def list_snapshot_dates(spark: SparkSession, location: str) -> list[date]:
    """Return the dates of all complete snapshots, oldest first."""
    return list(_get_latest_attempts(spark, location))


def read_snapshots(
    spark: SparkSession, location: str, dates: Sequence[date]
) -> DataFrame:
    """Read ``snapshot_date`` and the 20 sale columns for the given dates, skipping dates with no snapshot."""
    attempts = _get_latest_attempts(spark, location)
    folders = [
        f"{location}/snapshot_date={day}/attempt={attempts[day]}"
        for day in dates
        if day in attempts
    ]
    if not folders:
        return empty_dataframe(spark, f"snapshot_date date, {SALE_SCHEMA}")
    return read_sales_csv(spark, folders, location).selectExpr(
        "date(snapshot_date) AS snapshot_date", *SALE_COLUMNS
    )


def read_latest_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read the snapshot with the latest date, regardless of when it was written."""
    return read_snapshots(spark, location, list_snapshot_dates(spark, location)[-1:])


def describe_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Return one row of control totals for each non-empty snapshot."""
    dates = list_snapshot_dates(spark, location)
    return (
        read_snapshots(spark, location, dates)
        .withColumn("is_latest", col("snapshot_date").isin(dates[-1:]))
        .groupBy("snapshot_date", "is_latest")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("property_id").alias("n_properties"),
            F.sum("purchase_price").alias("total_price"),
            F.min("contract_date").alias("first_contract"),
            F.max("contract_date").alias("last_contract"),
        )
    )
