"""Explode integer ranges into rows without holding a long range in a single row or task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, least, lit, sequence

from deedflow.scaling.hot_keys import get_shuffle_partitions

RANGE_CHUNK_SIZE = 100_000
# The longest range that two explodes of that size can cover.
MAX_RANGE_LENGTH = RANGE_CHUNK_SIZE**2


def explode_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    max_length: int = MAX_RANGE_LENGTH,
) -> DataFrame:
    """Return one row per integer from ``start`` to ``end`` inclusive, or one row with null if the bounds are null.

    Ranges are split into chunks, which are repartitioned across all tasks before being exploded. The shuffle is
    skipped if ``max_length`` fits in a single chunk.
    """
    if max_length <= RANGE_CHUNK_SIZE:
        return df.withColumn(output_col, explode_outer(sequence(start, end)))
    chunk_size = max(RANGE_CHUNK_SIZE, max_length // RANGE_CHUNK_SIZE)
    chunks_df = df.withColumn(
        output_col, explode_outer(sequence(start, end, lit(chunk_size)))
    )
    chunk_end = col(output_col) + least(end - col(output_col), lit(chunk_size - 1))
    repartitioned_df = chunks_df.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned_df.withColumn(
        output_col, explode_outer(sequence(output_col, chunk_end))
    )
