"""Queries that compare localities, zones, districts and years."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.cleaning import filter_dates, parse_dates, type_numbers
from deedflow.operators.markets import (
    fit_growth,
    find_local_outliers,
    rank_growth,
    compute_reporting_lags,
    roll_up_districts,
    compute_zone_price_per_sqm,
)
from deedflow.queries.cleaning import build_cleaning_sql, compact_date_sql
from deedflow.queries.presets import DATE_RULES
from deedflow.queries.records import UNION_LAYOUTS_SQL, union_layouts
from deedflow.sources.tables import read_table

PRICED_SALES_SQL = """
    SELECT *, year(contract_date)::INT AS contract_year
    FROM sale_history WHERE purchase_price > 0 AND contract_date IS NOT NULL
"""

LOCALITY_PRICE_OUTLIERS_SQL = f"""
    SELECT *, (relative_price - avg(relative_price) OVER here) / stddev_pop(relative_price) OVER here AS z_score
    FROM (
        SELECT sale_id, locality, contract_date, purchase_price,
            purchase_price / median(purchase_price) OVER (PARTITION BY contract_year) AS relative_price
        FROM ({PRICED_SALES_SQL}) WHERE locality IS NOT NULL
    )
    WINDOW here AS (PARTITION BY locality)
    QUALIFY min(relative_price) OVER here < max(relative_price) OVER here AND abs(z_score) >= 3
"""


def locality_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each locality, normalised by the yearly median, that a market-wide test misses."""
    sales_df = read_table(spark, data_dir, "sale_history")
    return find_local_outliers(
        sales_df.select("sale_id", "locality", "contract_date", "purchase_price")
    )


LOCALITY_GROWTH_RANKING_SQL = f"""
    WITH years AS (
        SELECT locality, contract_year, count(*) AS n_sales, median(purchase_price) AS median_price
        FROM ({PRICED_SALES_SQL}) GROUP BY ALL HAVING count(*) >= 5
    )
    SELECT this.*, previous.median_price AS previous_median, this.median_price / previous.median_price AS growth_ratio,
        (rank() OVER (PARTITION BY this.contract_year ORDER BY growth_ratio DESC))::INT AS growth_rank
    FROM years AS this
    JOIN years AS previous ON previous.locality = this.locality AND previous.contract_year = this.contract_year - 1
"""


def locality_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank localities within each year by year-over-year growth in median price."""
    return rank_growth(read_table(spark, data_dir, "sale_history"))


LOCALITY_GROWTH_FIT_SQL = f"""
    SELECT locality, count(*) AS n_sales, exp(regr_slope(level, years)) AS annual_factor,
        max(contract_date) AS last_contract, exp(regr_intercept(level, years)) AS fitted_price
    FROM (
        SELECT *, ln(purchase_price) AS level,
            (contract_date - max(contract_date) OVER (PARTITION BY locality)) / 365.25 AS years
        FROM ({PRICED_SALES_SQL}) WHERE locality IS NOT NULL
    )
    GROUP BY ALL HAVING max(contract_date) - min(contract_date) >= 365
"""


def locality_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-run growth rate and a trend price for every locality."""
    return fit_growth(read_table(spark, data_dir, "sale_history"))


ZONE_PRICE_PER_SQM_SQL = f"""
    SELECT coalesce(zone_group, 'unknown') AS zone_group, contract_year, count(*) AS n_sales,
        quantile_cont(purchase_price / area, 0.25) AS rate_p25, median(purchase_price / area) AS rate_median,
        quantile_cont(purchase_price / area, 0.75) AS rate_p75
    FROM ({PRICED_SALES_SQL}) LEFT JOIN zone_codes USING (zoning) WHERE area > 0 GROUP BY ALL
"""


def zone_price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of price per square metre by zone group and year."""
    return compute_zone_price_per_sqm(
        read_table(spark, data_dir, "sale_history"),
        read_table(spark, data_dir, "zone_codes"),
    )


DISTRICT_YEAR_ROLLUP_SQL = f"""
    SELECT level, district_code, contract_year, district_name, n_sales, total_price, median_price
    FROM (
        SELECT ['district_year', 'district', NULL, 'total'][grouping(district_code, contract_year) + 1] AS level,
            district_code, contract_year, count(*) AS n_sales, sum(purchase_price) AS total_price,
            median(purchase_price) AS median_price
        FROM (SELECT *, year(contract_date)::INT AS contract_year FROM ({build_cleaning_sql(UNION_LAYOUTS_SQL)}))
        GROUP BY ROLLUP (district_code, contract_year) HAVING count(*) > 0
    )
    LEFT JOIN districts USING (district_code)
"""


def district_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by district and year, reading the raw lines because the clean table has no district column."""
    sales_df = type_numbers(
        filter_dates(parse_dates(union_layouts(spark, data_dir)), DATE_RULES)
    )
    return roll_up_districts(sales_df, read_table(spark, data_dir, "districts"))


PUBLISHED_SALES_SQL = f"""
    SELECT *, {compact_date_sql("download_datetime[:8]")} AS published
    FROM sale_history WHERE contract_date IS NOT NULL AND published IS NOT NULL
"""
REPORTING_LAG_PROFILE_SQL = f"""
    SELECT year(contract_date)::INT AS contract_year, count(*) AS n_sales,
        median(published - contract_date) AS lag_median, quantile_cont(published - contract_date, 0.9) AS lag_p90,
        count(*) FILTER (published - contract_date > 90) AS n_late,
        median(settlement_date - contract_date) AS settlement_median
    FROM ({PUBLISHED_SALES_SQL}) GROUP BY ALL
"""


def reporting_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from contract to publication, to test the assumption that sales arrive within 90 days."""
    return compute_reporting_lags(read_table(spark, data_dir, "sale_history"))
