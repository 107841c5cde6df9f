"""Running totals over any ordering, without sorting all rows of a key in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from deedflow.scaling.joins import lookup_join
from deedflow.sources.storage import materialize

_RANGE_COLUMN = "_range"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per key for each expression in ``totals``. ``order_by`` must be unique within a key.

    Rows are range-partitioned about evenly, and each partition is offset by the sums of the preceding partitions.
    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        ),
        "ranges",
    )
    partition_cols = [*keys, _RANGE_COLUMN]
    subtotals_df = partitioned_df.groupBy(*partition_cols).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = subtotals_df.select(
        *partition_cols,
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in totals
        ),
    )
    joined_df = lookup_join(
        partitioned_df,
        offsets_df,
        partition_cols,
        "inner",
        spread_by=df.columns,
        match_nulls=True,
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined_df.select(
        *df.columns,
        *(
            (zeroifnull(f"_before_{name}") + F.sum(value).over(running_window)).alias(
                name
            )
            for name, value in totals.items()
        ),
    )
