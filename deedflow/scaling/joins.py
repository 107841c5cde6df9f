"""Joins of a large table, in which one key may be hot, to a lookup with few rows per key.

Only joins that keep no unmatched lookup rows are possible: inner, left, left_semi and left_anti.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from deedflow.scaling.hot_keys import HotKeys, find_hot_keys
from deedflow.settings import MAX_BROADCAST_BYTES

SALT_COLUMN = "_salt"

_ROW_BYTES, _FIELD_BYTES = 32, 8


def equi_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    """An equi-join that keeps the columns of ``rows`` first. With ``match_nulls``, null keys equal each other."""
    renamed = {key: f"_lookup_{key}" for key in keys}
    equals = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{key} {equals} {other}" for key, other in renamed.items()
    )
    return rows.join(lookup.withColumnsRenamed(renamed), expr(condition), how).drop(
        *renamed.values()
    )


def add_salt(rows: DataFrame, hot: HotKeys, spread_by: Sequence[str]) -> DataFrame:
    """Add ``SALT``, which deals a hot key's rows to its pieces. It is a hash, so a retried task deals them alike."""
    return rows.withColumn(SALT_COLUMN, pmod(F.hash(*spread_by), hot.pieces()))


def replicate_for_salts(lookup: DataFrame, hot: HotKeys) -> DataFrame:
    """Add ``SALT``, repeating the rows of a hot key once for each of its pieces."""
    return lookup.withColumn(SALT_COLUMN, explode(sequence(lit(0), hot.pieces() - 1)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    match_nulls: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """A shuffle join that spreads each hot key of ``rows`` over several tasks.

    ``spread_by`` names columns that differ among the rows of one key. Pass ``hot`` if the hot keys can be found
    more cheaply than from ``rows``, such as from the table that ``rows`` is aggregated from.
    """
    if hot is None:
        hot = find_hot_keys(rows, keys)
    if not hot:
        return equi_join(rows, lookup, keys, how, match_nulls)
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(
            f"The keys {list(keys)} must have the same types on both sides, or they hash differently."
        )
    return equi_join(
        add_salt(rows, hot, spread_by),
        replicate_for_salts(lookup, hot),
        [*keys, SALT_COLUMN],
        how,
        match_nulls,
    ).drop(SALT_COLUMN)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    figures: Mapping[str, Column],
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add aggregates over all rows of the row's key: by a window, or if a key is hot by aggregating and joining."""
    if hot is None:
        hot = find_hot_keys(rows, keys)
    if not hot:
        return rows.withColumns(
            {
                name: figure.over(Window.partitionBy(*keys))
                for name, figure in figures.items()
            }
        )
    totals = rows.groupBy(*keys).agg(
        *(figure.alias(name) for name, figure in figures.items())
    )
    return salted_join(
        rows, totals, keys, "inner", spread_by=spread_by, match_nulls=True, hot=hot
    )


def broadcast_bytes(lookup: DataFrame) -> Column:
    """An aggregate: about how much memory the rows of ``lookup`` take in a broadcast."""
    sizes = [str(_ROW_BYTES + _FIELD_BYTES * len(lookup.columns))] + [
        f"coalesce(octet_length(CAST({field.name} AS string)), 0)"
        for field in lookup.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    return expr(f"coalesce(sum({' + '.join(sizes)}), 0)")


def broadcast_bytes_where(lookup: DataFrame, condition: str) -> Column:
    """An aggregate: the share of :func:`broadcast_bytes` that falls to the rows that meet ``condition``."""
    share = try_divide(count_if(expr(condition)), count("*"))
    return zeroifnull(ceil(share * broadcast_bytes(lookup)))


def fits_broadcast(lookup: DataFrame, size: int | None = None) -> bool:
    """Whether ``lookup`` is small enough to send to every executor. Unless its ``size`` is known, a job measures it."""
    if size is None:
        [(size,)] = lookup.select(broadcast_bytes(lookup)).collect()
    return size <= MAX_BROADCAST_BYTES.of(lookup.sparkSession)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    match_nulls: bool = False,
    size: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a lookup that is usually small: broadcast if its measured size allows, else by :func:`salted_join`.

    Measuring reads the lookup, so it should be a stored or checkpointed table. Pass its :func:`broadcast_bytes` as
    ``size`` if they were taken while it was written, and ``hot`` if the hot keys of ``rows`` are already known.
    """
    if fits_broadcast(lookup, size):
        return equi_join(rows, broadcast(lookup), keys, how, match_nulls)
    return salted_join(
        rows, lookup, keys, how, spread_by=spread_by, match_nulls=match_nulls, hot=hot
    )
