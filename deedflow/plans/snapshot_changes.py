"""Compare the snapshots published by two runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.versions import diff_sales
from deedflow.sources.snapshots import read_snapshots


def compare_snapshots(
    spark: SparkSession, location: str, old_date: date, new_date: date
) -> DataFrame:
    """Return the diff between two stored snapshots. A missing snapshot is treated as an empty table."""
    return diff_sales(
        *(
            read_snapshots(spark, location, [snapshot_date])
            for snapshot_date in (old_date, new_date)
        )
    )
