"""General-purpose expressions that are independent of any specific column or format."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    get,
    log1p,
    signum,
    transform,
    try_element_at,
    when,
)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters and projections reuse the resulting column instead of recomputing it.

    Catalyst inlines an ordinary expression into every filter that references it, which would split or parse the
    same line several times. A generator acts as an optimization barrier.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return get(transform(array(value), func), 0)


def signed_log(value: Column | str) -> Column:
    """Apply a signed log transform, which preserves the order of all numbers, including zero and negatives."""
    return signum(value) * log1p(F.abs(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def lookup_number(key: Column, mapping: Mapping[int, float]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    entries = ", ".join(
        f"{map_key}, {map_value!r}D" for map_key, map_value in mapping.items()
    )
    return try_element_at(expr(f"CAST(map({entries}) AS map<int, double>)"), key)
