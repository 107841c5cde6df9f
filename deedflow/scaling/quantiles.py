"""Exact quantiles in bounded memory.

Spark's ``percentile`` pre-aggregates value counts before the shuffle, then holds a group's distinct values in one task.
That suits low-cardinality groups with any number of rows. High-cardinality groups take two passes, regardless of size.
The first merges KLL sketches (Karnin et al., 2016) to get tight bounds on each quantile. The second counts each value
within the bounds, and the rest only as below or above them. A distributed sort then ranks those value counts.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    ceil,
    coalesce,
    col,
    count_min_sketch,
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from deedflow.scaling.hot_keys import find_high_cardinality_keys
from deedflow.scaling.joins import equi_join, lookup_join
from deedflow.scaling.totals import running_totals
from deedflow.settings import MAX_GROUP_VALUES
from deedflow.sources.storage import (
    estimate_input_bytes,
    materialize_with_metrics,
    materialize,
)

# This sketch size gives a normalised rank error below 0.07% at 99% confidence. The margin is three times that.
_SKETCH_SIZE, _RANK_MARGIN = 4096, 0.002
_SKETCHES_PER_TASK = 1024
_TALLY_LANES = 4096
# Approximate size of a stored sale record.
_BYTES_PER_ROW = 32


class Quantile(NamedTuple):
    """The value at position ``share * (n - 1)`` of a column's n ascending non-null values, interpolated linearly."""

    column: str
    share: float


def median(column: str) -> Quantile:
    """Return the 0.5 quantile of ``column``: the middle value, or the mean of the middle two."""
    return Quantile(column, 0.5)


def compute_table_quantiles(
    rows: DataFrame, **quantiles: Quantile
) -> dict[str, float | None]:
    """Compute the named quantiles of a whole table in at most two scans. A column with no values gives None."""
    if not _fits_single_task(rows):
        bounds = _estimate_quantile_bounds(rows, [], quantiles).first().asDict()
        if (bounds.pop("_rows") or 0) > MAX_GROUP_VALUES.of(rows.sparkSession):
            with_bounds_df = rows.withColumns(
                {
                    name: lit(interval).cast("array<double>")
                    for name, interval in bounds.items()
                }
            )
            return (
                _exact_quantiles_within_bounds(with_bounds_df, [], quantiles)
                .first()
                .asDict()
            )
    return rows.agg(*_build_aggregates(quantiles, lit(1))).first().asDict()


def summarise(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column | Quantile
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, each a Spark expression or an exact :class:`Quantile`."""
    if not keys and (quantiles := _select_quantiles(aggregates)):
        aggregates |= {
            name: lit(value).cast("double")
            for name, value in compute_table_quantiles(rows, **quantiles).items()
        }
    return _summarise_groups(rows, keys, aggregates)


class FrequencyTable:
    """Value counts, with one row per key and value and the frequency in ``repeats``.

    A key's row count is therefore its cardinality. Rows are counted in hash buckets while the table is materialized,
    so unless the buckets are skewed, aggregating needs no extra job to detect high-cardinality keys.
    """

    def __init__(self, counts_df: DataFrame, keys: Sequence[str]) -> None:
        self.rows = counts_df
        self._has_varied_keys = False
        if not _fits_single_task(counts_df):
            # At this confidence the sketch has a single row of counters, located at the end of its serialized form.
            sketch = count_min_sketch(xxhash64(*keys), 2 / _TALLY_LANES, 0.4, seed=0)
            self.rows, metrics = materialize_with_metrics(
                counts_df, "tally", lanes=sketch
            )
            bucket_counts = np.frombuffer(metrics["lanes"][-8 * _TALLY_LANES :], ">i8")
            self._has_varied_keys = np.ptp(bucket_counts) > MAX_GROUP_VALUES.of(
                counts_df.sparkSession
            )

    @classmethod
    def count(
        cls, rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> Self:
        """Count the values of ``columns`` per key. Small tables skip the shuffle and give each row a count of one."""
        if _fits_single_task(rows):
            return cls(rows.selectExpr(*keys, *columns, "1L AS repeats"), keys)
        return cls(
            rows.groupBy(*keys, *columns).agg(F.count("*").alias("repeats")), keys
        )

    def summarise(
        self, keys: Sequence[str], /, **aggregates: Column | Quantile
    ) -> DataFrame:
        """Like :func:`summarise`, by this table's keys or finer-grained ones. Quantiles are weighted by ``repeats``."""
        if self._has_varied_keys:
            return _summarise_groups(self.rows, keys, aggregates, col("repeats"))
        return self.rows.groupBy(*keys).agg(
            *_build_aggregates(aggregates, col("repeats"))
        )


def _fits_single_task(rows: DataFrame) -> bool:
    """Return whether the whole input fits in one task, in which case cardinality checks can be skipped."""
    return (
        estimate_input_bytes(rows)
        <= MAX_GROUP_VALUES.of(rows.sparkSession) * _BYTES_PER_ROW
    )


def _select_quantiles(
    aggregates: Mapping[str, Column | Quantile],
) -> dict[str, Quantile]:
    return {
        name: aggregate
        for name, aggregate in aggregates.items()
        if isinstance(aggregate, Quantile)
    }


def _build_aggregates(
    aggregates: Mapping[str, Column | Quantile], weight: Column
) -> list[Column]:
    """Build native Spark aggregate expressions. All quantiles of a column share one ``percentile`` aggregate."""
    quantiles = sorted(set(_select_quantiles(aggregates).values()))

    def to_column(aggregate: Column | Quantile) -> Column:
        if not isinstance(aggregate, Quantile):
            return aggregate
        probabilities = [
            probability
            for column, probability in quantiles
            if column == aggregate.column
        ]
        return percentile(aggregate.column, probabilities, weight)[
            probabilities.index(aggregate.share)
        ]

    return [to_column(aggregate).alias(name) for name, aggregate in aggregates.items()]


def _summarise_groups(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column | Quantile],
    frequency: Column | None = None,
) -> DataFrame:
    quantiles = _select_quantiles(aggregates)
    weight = lit(1) if frequency is None else frequency
    columns = sorted({quantile.column for quantile in quantiles.values()})
    max_values = MAX_GROUP_VALUES.of(rows.sparkSession)
    high_cardinality_keys = (
        columns
        and not _fits_single_task(rows)
        and find_high_cardinality_keys(rows, keys, columns, max_values)
    )
    if not high_cardinality_keys:
        return rows.groupBy(*keys).agg(*_build_aggregates(aggregates, weight))

    high_cardinality_df = rows.filter(high_cardinality_keys.is_hot())
    if frequency is None:
        bounds_df = materialize(
            _estimate_quantile_bounds(high_cardinality_df, keys, quantiles), "brackets"
        )
        with_bounds_df = lookup_join(
            high_cardinality_df,
            bounds_df,
            keys,
            "inner",
            spread_by=columns,
            match_nulls=True,
        )
        exact_df = _exact_quantiles_within_bounds(with_bounds_df, keys, quantiles)
    else:
        exact_df = _exact_quantiles(high_cardinality_df, keys, quantiles, frequency)
    summary_df = rows.groupBy(*keys).agg(
        *_build_aggregates(
            aggregates, when(high_cardinality_keys.is_hot(), 0).otherwise(weight)
        )
    )
    joined_df = equi_join(
        summary_df,
        exact_df.select(*keys, struct(*quantiles).alias("_exact")),
        keys,
        "left",
        match_nulls=True,
    )
    return joined_df.withColumns(
        {name: coalesce(name, f"_exact.{name}") for name in quantiles}
    ).drop("_exact")


def _estimate_quantile_bounds(
    rows: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Return each group's row count (``_rows``) and high-confidence bounds on each quantile (``_around_<name>``)."""
    sketch_cols = {column: f"_sketch_{column}" for column, _ in quantiles.values()}
    # Merge sketches in two stages so that no task receives one from every input partition.
    partial_groups = rows.withColumn(
        "_bundle", floor(spark_partition_id() / _SKETCHES_PER_TASK)
    ).groupBy(*keys, "_bundle")
    sketch_aggs = (
        expr(
            f"kll_sketch_agg_double(double({name}), {_SKETCH_SIZE}) AS {sketch_cols[name]}"
        )
        for name in sketch_cols
    )
    merge_aggs = (
        kll_merge_agg_double(sketch, _SKETCH_SIZE).alias(sketch)
        for sketch in sketch_cols.values()
    )
    sketches_df = (
        partial_groups.agg(F.count("*").alias("_rows"), *sketch_aggs)
        .groupBy(*keys)
        .agg(F.sum("_rows").alias("_rows"), *merge_aggs)
    )

    def get_bounds(column: str, probability: float) -> Column:
        ranks = lit(
            [max(probability - _RANK_MARGIN, 0.0), min(probability + _RANK_MARGIN, 1.0)]
        )
        sketch = sketch_cols[column]
        return when(
            kll_sketch_get_n_double(sketch) > 0,
            kll_sketch_get_quantile_double(sketch, ranks),
        )

    return sketches_df.select(
        *keys,
        "_rows",
        *(get_bounds(*quantiles[name]).alias(f"_around_{name}") for name in quantiles),
    )


def _exact_quantiles_within_bounds(
    rows: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Like :func:`_exact_quantiles`, for rows that include their group's quantile bounds.

    Out-of-bounds values become infinite, so incorrect bounds show in the result and trigger a fallback to a full ranking.
    """

    def mask_out_of_bounds(name: str) -> Column:
        value = col(quantiles[name].column).cast("double")
        bounds = col(f"_around_{name}")
        return (
            when(value < bounds[0], -math.inf)
            .when(value > bounds[1], math.inf)
            .otherwise(value)
        )

    masked_df = rows.select(
        *keys,
        *(mask_out_of_bounds(name).alias(f"_inside_{name}") for name in quantiles),
    )
    masked_quantiles = {
        name: Quantile(f"_inside_{name}", probability)
        for name, (_, probability) in quantiles.items()
    }
    any_out_of_bounds = bool_or(array_max(array(*map(F.abs, quantiles))) >= math.inf)
    exact_df, metrics = materialize_with_metrics(
        _exact_quantiles(masked_df, keys, masked_quantiles, lit(1)),
        "quantiles",
        missed=any_out_of_bounds,
    )
    return (
        _exact_quantiles(rows, keys, quantiles, lit(1))
        if metrics["missed"]
        else exact_df
    )


def _exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    weight: Column,
) -> DataFrame:
    """Compute exact quantiles per group by counting each distinct value and ranking with a distributed sort."""
    group_cols = [*keys, "_figure"]
    values = array(*(col(column).cast("double") for column, _ in quantiles.values()))
    exploded_df = rows.select(
        *keys, weight.alias("_repeats"), posexplode(values).alias("_figure", "_value")
    )
    counts_df = (
        exploded_df.filter("_value IS NOT NULL")
        .groupBy(*group_cols, "_value")
        .agg(F.sum("_repeats").alias("_repeats"))
    )
    stored_counts_df = materialize(counts_df, "tally")
    sizes_df = stored_counts_df.groupBy(*group_cols).agg(
        F.sum("_repeats").alias("_size")
    )
    cumulative_df = running_totals(
        stored_counts_df, group_cols, ["_value"], {"_through": col("_repeats")}
    )

    def interpolate(quantile_index: int, probability: float) -> Column:
        rank = when(
            col("_figure") == quantile_index, (col("_size") - 1) * float(probability)
        )
        low, high = (
            F.min(when(col("_through") > round_fn(rank), col("_value")))
            for round_fn in (floor, ceil)
        )
        fraction = F.max(rank - floor(rank))
        return when(low == high, low).otherwise((1 - fraction) * low + fraction * high)

    groups = lookup_join(
        cumulative_df,
        sizes_df,
        group_cols,
        "inner",
        spread_by=["_value"],
        match_nulls=True,
    ).groupBy(*keys)
    return groups.agg(
        *(
            interpolate(i, quantiles[name].share).alias(name)
            for i, name in enumerate(quantiles)
        )
    )
