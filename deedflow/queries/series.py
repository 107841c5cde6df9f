"""Price and volume time series for the whole market, the buyer's area, each locality and each saved search."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.saved_searches import compute_trend_per_search
from deedflow.operators.series import (
    daily_medians,
    data_cutoff,
    mark_provisional,
    monthly_median_and_mean,
    monthly_trend,
    compute_monthly_volume,
    with_price_trend,
)
from deedflow.queries.presets import RUN_DATE
from deedflow.queries.searches import (
    AREA_SEARCH_SQL,
    FILLED_SALES_SQL,
    SEARCH_MATCHES_SQL,
    area_search,
    filled_sales,
)
from deedflow.sources.tables import read_table, read_table_repartitioned


def _trend_per_key_sql(sales_sql: str, key: str) -> str:
    return f"""
        WITH months AS (
            SELECT {key}, date_trunc('month', contract_date) AS month, count(*) AS n,
                median(purchase_price) AS median_price
            FROM ({sales_sql}) WHERE contract_date IS NOT NULL AND {key} IS NOT NULL GROUP BY ALL
        ), calendar AS (
            SELECT {key}, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
            FROM months GROUP BY 1
        )
        SELECT {key}, last_day(month) AS month_end, coalesce(n, 0) AS n_sales, median_price,
            if(count(median_price) OVER recent = 6, median(median_price) OVER recent, NULL) AS rolling_median_price,
            if(count(*) OVER recent = 6, median(coalesce(n, 0)) OVER recent, NULL) AS rolling_median_sales
        FROM calendar LEFT JOIN months USING ({key}, month)
        WINDOW recent AS (PARTITION BY {key} ORDER BY month ROWS 5 PRECEDING)
    """


def monthly_trend_sql(sales_sql: str) -> str:
    """Build the DuckDB query for the monthly series over ``sales_sql``, with provisional months flagged."""
    series_sql = _trend_per_key_sql(f"SELECT *, 0 AS whole FROM ({sales_sql})", "whole")
    return f"SELECT * EXCLUDE (whole), month_end > DATE '2023-11-28' AS provisional FROM ({series_sql})"


PRICE_TREND_SQL = f"""
    SELECT sale_id, contract_date, purchase_price,
        if(count(*) OVER recent = 45, avg(purchase_price) OVER recent, NULL) AS trend_price
    FROM ({FILLED_SALES_SQL}) WHERE contract_date IS NOT NULL
    WINDOW recent AS (ORDER BY contract_date, sale_id ROWS 44 PRECEDING)
"""


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing mean price over a 45-sale window ordered by contract date."""
    prices = filled_sales(spark, data_dir).select(
        "sale_id", "contract_date", "purchase_price"
    )
    return with_price_trend(prices).drop("window_days")


LOCALITY_PRICE_TREND_SQL = f"""
    SELECT sale_id, locality, contract_date, purchase_price,
        if(count(*) OVER recent = 45, avg(purchase_price) OVER recent, NULL) AS trend_price,
        if(count(*) OVER recent = 45, contract_date - min(contract_date) OVER recent, NULL)::INT AS window_days
    FROM ({FILLED_SALES_SQL}) WHERE contract_date IS NOT NULL AND locality IS NOT NULL
    WINDOW recent AS (PARTITION BY locality ORDER BY contract_date, sale_id ROWS 44 PRECEDING)
"""


def locality_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 45-sale trailing mean price per locality, with the window's span in days to indicate staleness."""
    sales_with_locality = filled_sales(spark, data_dir).filter("locality IS NOT NULL")
    return with_price_trend(
        sales_with_locality.select(
            "sale_id", "locality", "contract_date", "purchase_price"
        ),
        ["locality"],
    )


_DAILY_SQL = """
    SELECT contract_date, count(*) AS n_sales, median(purchase_price) AS median_price
    FROM sales WHERE contract_date IS NOT NULL GROUP BY ALL
"""
DAILY_MEDIAN_PRICE_SQL = f"WITH sales AS ({FILLED_SALES_SQL}) {_DAILY_SQL}"


def daily_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per contract date."""
    return daily_medians(filled_sales(spark, data_dir))


MONTHLY_MEDIAN_PRICE_SQL = f"""
    SELECT month_end, median_price, rolling_median_price, provisional FROM ({monthly_trend_sql(FILLED_SALES_SQL)})
"""


def monthly_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly median price and its six-month rolling median, flagging incomplete months as provisional."""
    monthly_stats = mark_provisional(
        monthly_trend(filled_sales(spark, data_dir)), RUN_DATE
    )
    return monthly_stats.select(
        "month_end", "median_price", "rolling_median_price", "provisional"
    )


MONTHLY_SALES_VOLUME_SQL = f"""
    SELECT month_end, n_sales, rolling_median_sales, provisional,
        (SELECT max(contract_date) - 90 FROM sale_history) AS data_cutoff
    FROM ({monthly_trend_sql(FILLED_SALES_SQL)})
"""


def monthly_sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sale counts, their six-month rolling median and the cutoff after which they are unreliable."""
    monthly_counts = mark_provisional(
        compute_monthly_volume(read_table(spark, data_dir, "sale_history")), RUN_DATE
    )
    return monthly_counts.select(
        "month_end", "n_sales", "rolling_median_sales", "provisional", "data_cutoff"
    )


MONTHLY_MEDIAN_MEAN_SQL = f"""
    SELECT month_end, median_price, mean_price FROM ({monthly_trend_sql(FILLED_SALES_SQL)})
    LEFT JOIN (
        SELECT last_day(contract_date) AS month_end, avg(purchase_price) AS mean_price
        FROM ({FILLED_SALES_SQL}) GROUP BY ALL
    ) USING (month_end)
"""


def monthly_median_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly median and mean price to show where high-priced sales skew the mean."""
    return monthly_median_and_mean(filled_sales(spark, data_dir))


LOCALITY_MONTHLY_TREND_SQL = _trend_per_key_sql(FILLED_SALES_SQL, "locality")


def locality_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly price and volume series, with six-month rolling medians, for each locality."""
    return monthly_trend(
        filled_sales(spark, data_dir).filter("locality IS NOT NULL"), ["locality"]
    )


SAVED_SEARCH_MONTHLY_TREND_SQL = _trend_per_key_sql(SEARCH_MATCHES_SQL, "search_id")


def saved_search_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly price and volume series, with six-month rolling medians, for each saved search."""
    history = read_table_repartitioned(spark, data_dir, "sale_history")
    return compute_trend_per_search(
        history, read_table(spark, data_dir, "saved_searches")
    )


AREA_MONTHLY_TREND_SQL = monthly_trend_sql(AREA_SEARCH_SQL)


def area_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly price and volume series for the buyer's area, with provisional months flagged."""
    return mark_provisional(monthly_trend(area_search(spark, data_dir)), RUN_DATE)


AREA_DAILY_MEDIAN_SQL = f"WITH sales AS ({AREA_SEARCH_SQL}) {_DAILY_SQL}"


def area_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per contract date in the buyer's area."""
    return daily_medians(area_search(spark, data_dir))


AREA_MONTHLY_MEDIAN_SQL = (
    f"SELECT month_end, median_price FROM ({AREA_MONTHLY_TREND_SQL})"
)


def area_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly median price in the buyer's area; null for months with no sales."""
    return area_monthly_trend(spark, data_dir).select("month_end", "median_price")


AREA_ROLLING_PRICE_SQL = (
    f"SELECT month_end, rolling_median_price FROM ({AREA_MONTHLY_TREND_SQL})"
)


def area_rolling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six-month rolling median of monthly median prices in the buyer's area."""
    return area_monthly_trend(spark, data_dir).select(
        "month_end", "rolling_median_price"
    )


AREA_MONTHLY_VOLUME_SQL = f"SELECT month_end, n_sales FROM ({AREA_MONTHLY_TREND_SQL})"


def area_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per month in the buyer's area; 0 for months with no sales."""
    return compute_monthly_volume(area_search(spark, data_dir)).select(
        "month_end", "n_sales"
    )


AREA_ROLLING_VOLUME_SQL = (
    f"SELECT month_end, rolling_median_sales FROM ({AREA_MONTHLY_TREND_SQL})"
)


def area_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six-month rolling median of monthly sale counts in the buyer's area."""
    return compute_monthly_volume(area_search(spark, data_dir)).select(
        "month_end", "rolling_median_sales"
    )


AREA_DATA_CUTOFF_SQL = (
    f"SELECT max(contract_date) - 90 AS data_cutoff FROM ({AREA_SEARCH_SQL})"
)


def area_data_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff after which data for the buyer's area is unreliable, based on its latest contract date."""
    return area_search(spark, data_dir).agg(data_cutoff().alias("data_cutoff"))
