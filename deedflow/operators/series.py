"""Price and volume time series. Undated sales are excluded, and null prices must already be filled.

Functions that accept ``keys`` compute one series per key, or a single series for the whole table if it is empty.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    expr,
    lag,
    last_day,
    sort_array,
    struct,
    when,
)

from deedflow.functions.calendar import REPORTING_DELAY_DAYS, get_provisional_cutoff
from deedflow.scaling.ordered import with_trailing_window
from deedflow.scaling.quantiles import Quantile, FrequencyTable, median, summarise

# Window sizes: number of sales in the trailing mean, and number of months in the rolling median.
TREND_WINDOW_SALES = 45
TREND_WINDOW_MONTHS = 6


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that have a contract date."""
    return sales.filter("contract_date IS NOT NULL")


def with_price_trend(
    sales: DataFrame, keys: Sequence[str] = (), length: int = TREND_WINDOW_SALES
) -> DataFrame:
    """Add ``trend_price``, the mean price of the last ``length`` sales, and ``window_days``, the days they span.

    Sales are ordered by date and ``sale_id``. Both columns are null until the window is full.
    """

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        window_start = lag("contract_date", length - 1).over(window)
        trailing_mean = avg("purchase_price").over(window.rowsBetween(1 - length, 0))
        return {
            "trend_price": when(window_start.isNotNull(), trailing_mean),
            "window_days": datediff("contract_date", window_start),
        }

    return with_trailing_window(
        filter_dated_sales(sales),
        keys,
        ["contract_date", "sale_id"],
        length - 1,
        build_trend_columns,
    )


def month_end() -> Column:
    """Return the last day of the contract month."""
    return last_day("contract_date").alias("month_end")


def count_price_frequencies(
    sales: DataFrame, keys: Sequence[str], finer: Sequence[str] = ()
) -> FrequencyTable:
    """Count each ``purchase_price`` by ``keys`` and any ``finer`` grouping columns. Both may include ``month_end``."""
    return FrequencyTable.count(
        filter_dated_sales(sales).withColumn("month_end", month_end()),
        keys,
        [*finer, "purchase_price"],
    )


def compute_price_stats(
    price_frequencies: FrequencyTable, keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_sales`` and ``median_price`` per key."""
    return price_frequencies.summarise(
        keys, n_sales=F.sum("repeats"), median_price=median("purchase_price")
    )


def daily_medians(sales: DataFrame) -> DataFrame:
    """Compute ``n_sales`` and ``median_price`` for each contract date with sales."""
    return compute_price_stats(
        count_price_frequencies(sales, ["contract_date"]), ["contract_date"]
    )


def compute_monthly_stats(
    sales: DataFrame, keys: Sequence[str] = (), **aggregates: Column | Quantile
) -> DataFrame:
    """Compute the named aggregates per key and ``month_end``, for months with sales."""
    return summarise(
        filter_dated_sales(sales).withColumn("month_end", month_end()),
        [*keys, "month_end"],
        **aggregates,
    )


def compute_monthly_medians(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_sales`` and ``median_price`` per key and ``month_end``, for months with sales."""
    return compute_price_stats(
        count_price_frequencies(sales, [*keys, "month_end"]), [*keys, "month_end"]
    )


def fill_missing_months(
    monthly_stats: DataFrame,
    keys: Sequence[str] = (),
    length: int = TREND_WINDOW_MONTHS,
    **rolling_medians: str,
) -> DataFrame:
    """Fill the gaps between the first and last month of each series, and add the named rolling medians.

    In filled months, count columns (prefixed ``n_``) are 0 and other metrics are null. ``rolling_medians`` maps each
    output column to its source metric. A median covers the last ``length`` months and is null unless all have a value.

    A series has only twelve entries per year regardless of sales volume, so it is processed as a single row of arrays.
    """
    metrics = [
        name for name in monthly_stats.columns if name not in (*keys, "month_end")
    ]

    def gap_fill_sql(metric: str) -> str:
        gap_length = "coalesce(int(months_between(month.month_end, get(known, i - 1).month_end)) - 1, 0)"
        padding = (
            f"array_repeat({0 if metric.startswith('n_') else 'NULL'}, {gap_length})"
        )
        return f"flatten(transform(known, (month, i) -> concat({padding}, array(month.{metric})))) AS {metric}"

    def sorted_window_sql(metric: str) -> str:
        return f"IF(place + 1 >= {length}, sort_array(slice({metric}, place + 2 - {length}, {length})), NULL)"

    def median_sql(sorted_values: str) -> str:
        midpoint = f"(get({sorted_values}, {(length - 1) // 2}) + get({sorted_values}, {length // 2})) / 2"
        # Nulls sort first, so checking the first element detects any missing value.
        return f"IF(get({sorted_values}, 0) IS NULL, NULL, {midpoint})"

    return (
        monthly_stats.groupBy(*keys)
        .agg(sort_array(collect_list(struct("month_end", *metrics))).alias("known"))
        .selectExpr(
            *keys, "get(known, 0).month_end AS first_month", *map(gap_fill_sql, metrics)
        )
        .selectExpr("*", f"posexplode({metrics[0]}) AS (place, _figure)")
        .selectExpr(
            *keys,
            "last_day(add_months(first_month, place)) AS month_end",
            *(f"{metric}[place] AS {metric}" for metric in metrics),
            *(
                f"{sorted_window_sql(metric)} AS {name}"
                for name, metric in rolling_medians.items()
            ),
        )
        .withColumns({name: expr(median_sql(name)) for name in rolling_medians})
    )


def with_trends(monthly_stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Gap-fill the monthly output of :func:`compute_price_stats` and add rolling medians of price and volume."""
    return fill_missing_months(
        monthly_stats,
        keys,
        rolling_median_price="median_price",
        rolling_median_sales="n_sales",
    )


def monthly_trend(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_sales`` and ``median_price`` for every month, with the rolling median of each."""
    return with_trends(compute_monthly_medians(sales, keys), keys)


def compute_monthly_volume(sales: DataFrame) -> DataFrame:
    """Compute ``n_sales`` and its rolling median for every month, with the table-wide ``data_cutoff`` on each row."""
    monthly_volume = fill_missing_months(
        compute_monthly_stats(sales, n_sales=count("*")), rolling_median_sales="n_sales"
    )
    return monthly_volume.withColumn("data_cutoff", sales.agg(data_cutoff()).scalar())


def monthly_median_and_mean(sales: DataFrame) -> DataFrame:
    """Compute ``median_price`` and ``mean_price`` for every month."""
    frequencies = count_price_frequencies(sales, ["month_end"])
    mean = expr("sum(purchase_price * repeats) / sum(repeats)")
    return fill_missing_months(
        frequencies.summarise(
            ["month_end"], median_price=median("purchase_price"), mean_price=mean
        )
    )


def data_cutoff() -> Column:
    """Return an aggregate for the last date with reliable counts, based on the latest contract date rather than today."""
    return date_sub(F.max("contract_date"), REPORTING_DELAY_DAYS)


def mark_provisional(monthly_stats: DataFrame, run_date: date) -> DataFrame:
    """Add a ``provisional`` flag for months that may still have unpublished sales as of ``run_date``."""
    return monthly_stats.withColumn(
        "provisional", col("month_end") > get_provisional_cutoff(run_date)
    )
