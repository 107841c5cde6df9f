"""Backfill missing sale attributes from other sales of the same dwelling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    isnotnull,
    last,
    struct,
    when,
)

from deedflow.scaling.hot_keys import HotKeys, find_hot_keys, get_shuffle_partitions
from deedflow.scaling.joins import broadcast_bytes, lookup_join
from deedflow.schema import DWELLING_KEY
from deedflow.sources.storage import materialize_with_metrics

# Columns that can be backfilled, mapped to the SQL predicate that holds when a value is present.
HAS_VALUE_CONDITIONS = {
    "area": "area > 0",
    "zoning": "zoning <> ''",
    "post_code": "post_code > 0",
}

_DWELLING_DAY_KEY = [*DWELLING_KEY, "contract_date"]


def _is_missing(name: str) -> Column:
    return expr(f"({HAS_VALUE_CONDITIONS[name]}) IS NOT TRUE")


def backfill_attributes(sales: DataFrame) -> DataFrame:
    """Fill a missing area, zoning or post code from the dwelling's nearest sale in time that has one (the donor).

    Ties are broken by earlier date, then by greater ``sale_id``. The ``area_from``, ``zoning_from`` and
    ``post_code_from`` columns hold the donor's id. Sales without a property id or a date are neither filled nor used
    as donors.

    Only sales with a missing value are joined to the donors; the rest pass through without a shuffle.
    """
    is_eligible = isnotnull("property_id") & isnotnull("contract_date")
    hot_keys = find_hot_keys(sales.filter(is_eligible), DWELLING_KEY)
    donors = _find_donors(sales.filter(is_eligible), hot_keys)
    donors, metrics = materialize_with_metrics(
        donors, "donors", size=broadcast_bytes(donors)
    )
    fill_exprs = {}
    for name in HAS_VALUE_CONDITIONS:
        donor = when(_is_missing(name), col(f"{name}_donor"))
        fill_exprs |= {
            name: coalesce(donor[name], name),
            f"{name}_from": donor["sale_id"],
        }
    needs_backfill = is_eligible & greatest(*map(_is_missing, HAS_VALUE_CONDITIONS))
    # If no dwelling is a hot key then no (dwelling, day) is either, so the join can skip hot key detection.
    join_hints = {"size": metrics["size"], "hot": None if hot_keys else hot_keys}
    joined = lookup_join(
        sales.filter(needs_backfill),
        donors,
        _DWELLING_DAY_KEY,
        "left",
        spread_by=["sale_id"],
        match_nulls=True,
        **join_hints,
    )
    backfilled = joined.withColumns(fill_exprs).drop(
        *(f"{name}_donor" for name in HAS_VALUE_CONDITIONS)
    )
    return backfilled.unionByName(
        sales.filter(~needs_backfill), allowMissingColumns=True
    )


def _find_donors(sales: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Run :func:`_find_donors_by_day` with a single shuffle by dwelling for both its aggregation and its windows.

    Sales of dwellings in ``hot_keys`` are shuffled by day first, so that no single task receives all of them.
    """
    non_hot_sales = sales.filter(~hot_keys.is_hot()) if hot_keys else sales
    # Fix the partition count: these rows are narrow, so coalescing by size would give each task more rows to sort.
    donors = _find_donors_by_day(
        non_hot_sales.repartition(
            get_shuffle_partitions(sales.sparkSession), *DWELLING_KEY
        )
    )
    return (
        donors.union(_find_donors_by_day(sales.filter(hot_keys.is_hot())))
        if hot_keys
        else donors
    )


def _find_donors_by_day(sales: DataFrame) -> DataFrame:
    """Return each column's donor for every dwelling and day with a missing value.

    Sales are first aggregated to one row per day, so the date range bounds the window size even for hot dwellings.
    """
    donor_aggs = (
        F.max(when(~_is_missing(name), struct("contract_date", "sale_id", name)))
        for name in HAS_VALUE_CONDITIONS
    )
    daily = (
        sales.groupBy(*_DWELLING_DAY_KEY)
        .agg(bool_or(greatest(*map(_is_missing, HAS_VALUE_CONDITIONS))), *donor_aggs)
        .toDF(*_DWELLING_DAY_KEY, "lacks_a_value", *HAS_VALUE_CONDITIONS)
    )

    def nearest_donor(name: str) -> Column:
        # Both directions reuse the sort order left by the aggregation, which avoids another sort.
        date_window = Window.partitionBy(*DWELLING_KEY).orderBy("contract_date")
        earlier = last(name, True).over(
            date_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        later = expr(f"lead({name}) IGNORE NULLS").over(date_window)
        days_before, days_after = (
            F.abs(datediff("contract_date", donor["contract_date"]))
            for donor in (earlier, later)
        )
        return (
            when(days_after < days_before, later)
            .otherwise(coalesce(earlier, later))
            .alias(f"{name}_donor")
        )

    return (
        daily.select(
            *_DWELLING_DAY_KEY,
            "lacks_a_value",
            *map(nearest_donor, HAS_VALUE_CONDITIONS),
        )
        .filter("lacks_a_value")
        .drop("lacks_a_value")
    )
