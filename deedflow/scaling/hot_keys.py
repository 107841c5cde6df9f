"""Detect hot keys that are too large for one task, and range-partition their rows into ordered slices.

Keys are hashed into a fixed number of buckets, and one lightweight aggregation counts the rows per bucket. Only
the counts are shuffled and collected, regardless of key cardinality. A key is treated as hot if its bucket is;
the few small keys that hash to a hot bucket are also split, which is harmless.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    col,
    expr,
    when,
)

from deedflow.functions.general import lookup_number
from deedflow.settings import MIN_HOT_ROWS

SLICE_COLUMN = "_slice"

_BUCKETS_PER_PARTITION = 64
_MIN_LANES, _MAX_LANES = 1 << 10, 1 << 17
# Keep splits below the per-task row limit, so that two hashing to the same partition do not create a straggler.
_SPLITS_PER_TASK = 4
_MAX_SLICES = 1 << 17
_SAMPLES_PER_SLICE = 32
_APPROX_DISTINCT_RSD = 0.15


def _hash_bucket_sql(keys: Sequence[str], num_buckets: int) -> str:
    return (
        f"int(pmod(xxhash64({', '.join(keys)}), {num_buckets}))" if keys else "int(0)"
    )


@dataclass(frozen=True)
class HotKeys:
    """The oversized hash buckets (lanes) of a table. Falsy if there are none."""

    keys: tuple[str, ...]
    lane_count: int
    rows_by_lane: Mapping[int, int]
    piece_rows: int

    def __bool__(self) -> bool:
        return bool(self.rows_by_lane)

    @property
    def row_count(self) -> int:
        """The total row count across all hot keys."""
        return sum(self.rows_by_lane.values())

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return expr(
            f"{_hash_bucket_sql(self.keys, self.lane_count)} IN ({', '.join(map(str, self.rows_by_lane))})"
        )

    def pieces(self) -> Column:
        """Return the number of splits needed for each row's key, or 1 if the key is not hot."""
        splits_by_bucket = {
            bucket: math.ceil(num_rows / self.piece_rows)
            for bucket, num_rows in self.rows_by_lane.items()
        }
        bucket = expr(_hash_bucket_sql(self.keys, self.lane_count))
        return when(
            self.is_hot(), lookup_number(bucket, splits_by_bucket).cast("int")
        ).otherwise(1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_bucket_count(spark: SparkSession) -> int:
    return min(
        max(get_shuffle_partitions(spark) * _BUCKETS_PER_PARTITION, _MIN_LANES),
        _MAX_LANES,
    )


def _build_hot_keys(
    keys: Sequence[str], num_buckets: int, rows_by_bucket: Mapping[int, int], limit: int
) -> HotKeys:
    largest_first = dict(
        sorted(rows_by_bucket.items(), key=itemgetter(1), reverse=True)
    )
    return HotKeys(
        tuple(keys), num_buckets, largest_first, math.ceil(limit / _SPLITS_PER_TASK)
    )


def get_task_row_limit(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows of one key that a task should process, given ``total_rows``."""
    return max(MIN_HOT_ROWS.of(spark), total_rows // get_shuffle_partitions(spark))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], ceiling: int | None = None
) -> HotKeys:
    """Find the keys with more rows than an average shuffle partition.

    Operations that load all rows of a key into memory also pass ``ceiling``, a hard limit on rows per key.
    """
    num_buckets = _get_bucket_count(df.sparkSession)
    counts = dict(
        df.groupBy(expr(_hash_bucket_sql(keys, num_buckets))).count().collect()
    )
    task_limit = get_task_row_limit(df.sparkSession, sum(counts.values()))
    limit = min(task_limit, ceiling or task_limit)
    hot = _build_hot_keys(
        keys,
        num_buckets,
        {bucket: count for bucket, count in counts.items() if count > limit},
        limit,
    )
    return (
        hot if limit == task_limit else _confirm_hot_keys(df, hot, F.count("*"), limit)
    )


def find_high_cardinality_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], limit: int
) -> HotKeys:
    """Find the keys whose approximate distinct count exceeds ``limit`` in any of ``columns``."""
    num_buckets = _get_bucket_count(df.sparkSession)
    cardinality = array_max(
        array(
            *(approx_count_distinct(column, _APPROX_DISTINCT_RSD) for column in columns)
        )
    )
    bucket_stats = (
        df.groupBy(expr(_hash_bucket_sql(keys, num_buckets)))
        .agg(F.count("*"), cardinality)
        .collect()
    )
    candidates = _build_hot_keys(
        keys,
        num_buckets,
        {
            bucket: count
            for bucket, count, num_distinct in bucket_stats
            if num_distinct > limit
        },
        limit,
    )
    return _confirm_hot_keys(df, candidates, cardinality, limit)


def _confirm_hot_keys(
    df: DataFrame, candidates: HotKeys, size_expr: Column, limit: int
) -> HotKeys:
    """Keep the buckets where ``size_expr`` exceeds ``limit`` for a single key, as many small keys can also fill one."""
    if not candidates or not candidates.keys:
        return candidates
    large_keys_df = (
        df.filter(candidates.is_hot())
        .groupBy(*candidates.keys)
        .agg(size_expr.alias("_size"))
        .filter(f"_size > {limit}")
    )
    hot_buckets = {
        bucket
        for (bucket,) in large_keys_df.selectExpr(
            _hash_bucket_sql(candidates.keys, candidates.lane_count)
        )
        .distinct()
        .collect()
    }
    return replace(
        candidates,
        rows_by_lane={
            bucket: num_rows
            for bucket, num_rows in candidates.rows_by_lane.items()
            if bucket in hot_buckets
        },
    )


@dataclass(frozen=True)
class Slicing:
    """Range boundaries that divide hot-key rows into contiguous slices of about ``hot.piece_rows`` rows each."""

    hot: HotKeys
    cuts: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, hot: HotKeys, sort_key: Column) -> "Slicing":
        """Compute range boundaries on ``sort_key``, a numeric column that is non-decreasing in row order.

        As in range partitioning, the boundaries are estimated from a few samples per slice. They affect only how
        evenly the slices are balanced, never the results.
        """
        num_hot_rows = hot.row_count
        num_slices = min(math.ceil(num_hot_rows / hot.piece_rows), _MAX_SLICES)
        sort_keys_df = df.filter(hot.is_hot()).select(
            sort_key.cast("double").alias("position")
        )
        samples = (
            sort_keys_df.sample(
                min(1.0, num_slices * _SAMPLES_PER_SLICE / num_hot_rows), seed=0
            )
            .toArrow()[0]
            .to_numpy()
        )
        samples = samples[np.isfinite(samples)]
        boundaries = (
            np.quantile(samples, np.arange(1, num_slices) / num_slices, method="lower")
            if len(samples)
            else [0.0]
        )
        return cls(hot, tuple(np.unique(boundaries).tolist()))

    def assign(
        self, df: DataFrame, sort_key: Column, output_col: str = SLICE_COLUMN
    ) -> DataFrame:
        """Add the index of the slice containing ``sort_key``, or null if the row's key is not hot."""
        return assign_range_index(
            df, when(self.hot.is_hot(), sort_key), self.cuts, output_col
        )


def assign_range_index(
    df: DataFrame,
    sort_key: Column,
    boundaries: Sequence[float],
    output_col: str = SLICE_COLUMN,
) -> DataFrame:
    """Add ``output_col``, the number of ascending ``boundaries`` that are less than or equal to ``sort_key``."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_position",
        outputCol=output_col,
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("_position", sort_key.cast("double"))
    )
    return bucketed_df.withColumn(output_col, col(output_col).cast("int")).drop(
        "_position"
    )


def slice_hot_keys(df: DataFrame, hot: HotKeys, sort_key: Column) -> DataFrame:
    """Add ``SLICE_COLUMN``, so that rows with the same key and slice are contiguous and fit in one task."""
    return Slicing.fit(df, hot, sort_key).assign(df, sort_key)
