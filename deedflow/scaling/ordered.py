"""Skew-aware ordered operations per key: top-N rows, trailing windows and runs of equal values.

A standard window sorts all rows of a key in one task. This module splits each hot key into consecutive slices,
evaluates the window per slice, and passes only the required boundary state between adjacent slices. Tables
without hot keys use a standard window.

``order_by`` names one or two non-null columns that are together unique within a key: an integer or date column,
optionally followed by an integer tie-breaker.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType

from deedflow.functions.general import signed_log
from deedflow.scaling.hot_keys import (
    SLICE_COLUMN,
    assign_range_index,
    find_hot_keys,
    get_shuffle_partitions,
    slice_hot_keys,
)
from deedflow.scaling.joins import lookup_join
from deedflow.settings import MIN_HOT_ROWS
from deedflow.sources.storage import checkpoint_dataframe

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``output_col``.

    Spark also applies the limit in each task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), so a hot key shuffles only a few rows.
    """
    ranked_df = df.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(output_col) <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, appending ``aggregates`` computed over all of the key's rows."""
    if not aggregates:
        return top_n_per_key(
            df, keys, [desc(name) for name in order_by], 1, "_rank"
        ).drop("_rank")
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest"), *aggregates
    )
    select_exprs = [
        f"_latest.{name}" if name in value_cols else name for name in df.columns
    ]
    return latest_df.selectExpr(*select_exprs, *latest_df.columns[len(keys) + 1 :])


def composite_sort_key(primary: Column, tie_breaker: Column) -> Column:
    """Combine an integer and a tie-breaker within the bigint range into one numeric sort key."""
    return primary + signed_log(tie_breaker.cast("double")) / 100


def _position(df: DataFrame, order_by: Sequence[str]) -> Column:
    first, *rest = order_by
    primary = (
        unix_date(first) if df.schema[first].dataType == DateType() else col(first)
    )
    return composite_sort_key(primary, col(*rest)) if rest else primary


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that use at most ``lookback`` preceding rows. Without keys, the table is a single series.

    ``build_columns`` receives the ordered per-key window and returns the columns to add.
    """
    sliced_df = (
        _slice_with_overlap(df, keys, order_by, lookback)
        if keys
        else _slice_series_with_overlap(df, order_by, lookback)
    )
    if sliced_df is None:
        return df.withColumns(
            dict(build_columns(Window.partitionBy(*keys).orderBy(*order_by)))
        )
    windowed_df = sliced_df.withColumns(
        dict(build_columns(Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)))
    )
    return windowed_df.filter("NOT _borrowed").drop(SLICE_COLUMN, "_borrowed")


def _slice_with_overlap(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lookback: int
) -> DataFrame | None:
    """Slice hot keys and pad each slice with preceding rows, flagged ``_borrowed``. Return None if no key is hot."""
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return None
    sliced_df = slice_hot_keys(df, hot_keys, _position(df, order_by))
    base_df = sliced_df.withColumn("_borrowed", lit(False))
    return (
        base_df.unionByName(_get_overlap_rows(sliced_df, keys, order_by, lookback))
        if lookback
        else base_df
    )


def _slice_series_with_overlap(
    df: DataFrame, order_by: Sequence[str], lookback: int
) -> DataFrame | None:
    """Like :func:`_slice_with_overlap` for a single series. Slices are long enough to overlap only the previous one."""
    boundaries = _compute_series_boundaries(df, order_by, lookback)
    if not boundaries:
        return None
    sliced_df = assign_range_index(df, _position(df, order_by), boundaries).repartition(
        len(boundaries) + 1, SLICE_COLUMN
    )
    tails_df = top_n_per_key(
        sliced_df,
        [SLICE_COLUMN],
        [desc(name) for name in order_by],
        lookback,
        "_borrowed",
    )
    overlap_df = tails_df.withColumns(
        {SLICE_COLUMN: col(SLICE_COLUMN) + 1, "_borrowed": lit(True)}
    )
    return sliced_df.withColumn("_borrowed", lit(False)).unionByName(
        overlap_df.repartition(len(boundaries) + 1, SLICE_COLUMN)
    )


def _compute_series_boundaries(
    df: DataFrame, order_by: Sequence[str], lookback: int
) -> list[float]:
    """Return boundaries that give every slice but the last at least ``lookback`` rows, or none for a short series.

    A single scan hashes a subset of the rows into a fixed number of buckets and samples one position per bucket. Every
    n-th sample becomes a boundary, which may fall within a day. The samples between boundaries are distinct rows.
    """
    spark = df.sparkSession
    samples_per_slice = max(lookback, _SAMPLES_PER_SLICE)
    samples_per_task = samples_per_slice * _SLICES_PER_TASK
    stride = max(MIN_HOT_ROWS.of(spark) // samples_per_task, 1)
    num_buckets = samples_per_task * get_shuffle_partitions(spark)
    hashed_df = df.select(
        _position(df, order_by).cast("double").alias("position"),
        xxhash64(*order_by).alias("lot"),
    )
    buckets = hashed_df.filter(f"lot % {stride} = 0").groupBy(
        expr(f"pmod(lot DIV {stride}, {num_buckets})")
    )
    samples = np.unique(buckets.agg(min_by("position", "lot")).toArrow()[1].to_numpy())
    return (
        samples[samples_per_slice::samples_per_slice].tolist()
        if len(samples) > samples_per_task
        else []
    )


def _get_overlap_rows(
    sliced_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lookback: int
) -> DataFrame:
    """Copy the ``lookback`` rows preceding each slice into that slice. They may come from several short slices."""
    descending = [desc(name) for name in order_by]
    tails_df = top_n_per_key(
        sliced_df.dropna(subset=[SLICE_COLUMN]),
        [*keys, SLICE_COLUMN],
        descending,
        lookback,
        "_from_end",
    )
    following_window = (
        Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(1, lookback)
    )
    return (
        tails_df.withColumn(
            "_reached", collect_set(SLICE_COLUMN).over(following_window)
        )
        .withColumn(
            SLICE_COLUMN, explode(array_except("_reached", array(SLICE_COLUMN)))
        )
        .withColumn("_borrowed", lit(True))
        .drop("_from_end", "_reached")
    )


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    lead_col: str | None = None,
) -> DataFrame:
    """Add ``run_no``, a 1-based index per key of runs of consecutive rows with equal ``values`` (gaps and islands).

    Comparison is null-safe. If ``lead_col`` names a non-null column, ``_next`` holds its value in the key's next row.
    """
    hot_keys = find_hot_keys(df, keys)
    partition_cols = [*keys, SLICE_COLUMN] if hot_keys else keys
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    value = struct(*values)
    next_col = lead_col or order_by[0]
    numbered_df = (
        (slice_hot_keys(df, hot_keys, _position(df, order_by)) if hot_keys else df)
        .withColumns(
            {
                "_opens": ~value.eqNullSafe(lag(value).over(window)),
                "_next": lead(next_col).over(window),
            }
        )
        .withColumn(
            "run_no",
            count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    if hot_keys:
        offsets_df = checkpoint_dataframe(
            _compute_slice_offsets(
                numbered_df.filter(hot_keys.is_hot()), keys, order_by, value, next_col
            )
        )
        numbered_df = lookup_join(
            numbered_df,
            offsets_df,
            partition_cols,
            "left",
            spread_by=order_by,
            match_nulls=True,
        ).withColumns(
            {
                "run_no": expr("run_no + coalesce(_runs_before, 0)"),
                "_next": coalesce("_next", "_next_slice"),
            }
        )
    return numbered_df.select(*df.columns, "run_no", *(["_next"] if lead_col else []))


def _compute_slice_offsets(
    numbered_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    next_col: str,
) -> DataFrame:
    """Return, per slice, how many of the key's runs end before it and the next slice's first ``next_col`` value."""
    sort_key = struct(*order_by)
    slices_df = numbered_df.groupBy(*keys, SLICE_COLUMN).agg(
        F.max("run_no").alias("_runs"),
        min_by(value, sort_key).alias("_first"),
        max_by(value, sort_key).alias("_last"),
        min_by(next_col, sort_key).alias("_start"),
    )
    window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    continues_run = col("_first").eqNullSafe(lag("_last").over(window)).cast("int")
    return slices_df.withColumn("_opened", col("_runs") - continues_run).select(
        *keys,
        SLICE_COLUMN,
        (F.sum("_opened").over(window) - col("_runs")).alias("_runs_before"),
        lead("_start").over(window).alias("_next_slice"),
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``."""
    return number_runs(df, keys, order_by, values=order_by).withColumnRenamed(
        "run_no", output_col
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    *aggregates: Column,
    next_start: str | None = None,
) -> DataFrame:
    """Aggregate each run from :func:`number_runs` into one row of keys, ``run_no``, values and ``aggregates``.

    If ``next_start`` names a column, the output column ``next_start`` holds its value in the next run's first row.
    """
    if next_start:
        aggregates += (max_by("_next", struct(*order_by)).alias("next_start"),)
    return (
        number_runs(df, keys, order_by, values, next_start)
        .groupBy(*keys, "run_no", *values)
        .agg(*aggregates)
    )
