"""Tuning settings read from the Spark session config. They control how work is partitioned and never affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark config setting and its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count for a hot key. Smaller keys are never split because a single task processes them faster.
MIN_HOT_ROWS = Setting("spark.deedflow.minHotRows", 5_000)

# Maximum rows per key passed to a Python task at once. Unlike a sort or join, a Python task cannot spill to disk.
MAX_TASK_ROWS = Setting("spark.deedflow.maxTaskRows", 1_000_000)

# Maximum values per group held in memory when computing an exact quantile.
MAX_GROUP_VALUES = Setting("spark.deedflow.maxGroupValues", 250_000)

# Maximum measured size of a lookup table to broadcast.
MAX_BROADCAST_BYTES = Setting("spark.deedflow.maxBroadcastBytes", 32 << 20)

# Compressed bytes unpacked per task. Larger archives are split across tasks.
ARCHIVE_SPLIT_BYTES = Setting("spark.deedflow.archivePieceBytes", 32 << 20)

# Bytes of a CSV file read per task.
CSV_SPLIT_BYTES = Setting("spark.deedflow.csvPieceBytes", 32 << 20)

# Rows per Parquet page in tables used for key lookups. Looking up a key reads one page.
PAGE_ROWS = Setting("spark.deedflow.pageRows", 128)

# Maximum keys per batch that are pushed down to a scan as individual values.
MAX_LOOKUP_KEYS = Setting("spark.deedflow.maxLookupKeys", 5_000)
