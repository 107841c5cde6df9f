"""Queries on individual sale prices: outliers, missing values, distribution and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from deedflow.functions.text import address_label
from deedflow.operators.cleaning import conform_to_schema
from deedflow.operators.clipping import clip_outliers_by_year
from deedflow.operators.prices import (
    with_chart_columns,
    count_price_bands,
    get_most_expensive_sales,
    find_outliers,
    remove_outliers,
    with_scaled_area,
    filter_zero_priced,
)
from deedflow.operators.search import fill_missing
from deedflow.queries.searches import (
    AREA_SEARCH_SQL,
    FILLED_COLUMNS_SQL,
    FILLED_SALES_SQL,
    Z_SCORE_SQL,
    area_search,
    filled_sales,
)
from deedflow.sources.storage import report_metrics, new_scratch_path
from deedflow.sources.tables import read_table

PRICE_OUTLIERS_SQL = f"""
    SELECT sale_id, locality, contract_date, purchase_price, {Z_SCORE_SQL} AS z_score
    FROM ({FILLED_SALES_SQL}) QUALIFY abs(z_score) >= 3
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales priced three or more standard deviations from the mean."""
    outliers_df = find_outliers(filled_sales(spark, data_dir))
    return outliers_df.select(
        "sale_id", "locality", "contract_date", "purchase_price", "z_score"
    )


def _filter_price_outliers(sales_df: DataFrame) -> DataFrame:
    inliers_df, n_removed = remove_outliers(sales_df)
    report_metrics(
        sales_df.sparkSession,
        f"{new_scratch_path(sales_df.sparkSession, 'outliers')}.json",
        {"n_removed": n_removed},
    )
    return inliers_df


DROP_PRICE_OUTLIERS_SQL = (
    f"SELECT * FROM ({FILLED_SALES_SQL}) QUALIFY coalesce(abs({Z_SCORE_SQL}) < 3, true)"
)


def drop_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values, remove price outliers from all sales, and report the number removed as a metric."""
    return _filter_price_outliers(filled_sales(spark, data_dir))


AREA_WITHOUT_OUTLIERS_SQL = (
    f"SELECT * FROM ({AREA_SEARCH_SQL}) QUALIFY coalesce(abs({Z_SCORE_SQL}) < 3, true)"
)


def area_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the buyer's area, remove that area's price outliers, and report the number removed as a metric."""
    return _filter_price_outliers(area_search(spark, data_dir))


ITERATIVE_OUTLIER_CLIPPING_SQL = f"""
    WITH RECURSIVE years(contract_year, n_sales, n_rounds, prices) AS (
        SELECT year(contract_date)::INT, count(*), 0, list(purchase_price)
        FROM ({FILLED_SALES_SQL}) WHERE contract_date IS NOT NULL GROUP BY 1
        UNION ALL
        SELECT contract_year, n_sales, n_rounds + 1, kept
        FROM (
            SELECT *, list_filter(prices, lambda price: abs(price - mean) < 3 * deviation) AS kept
            FROM (SELECT *, list_avg(prices) AS mean, list_stddev_pop(prices) AS deviation FROM years)
        )
        WHERE len(kept) < len(prices) AND list_min(prices) < list_max(prices)
    )
    SELECT contract_year, n_sales, len(prices) AS n_kept, n_rounds, list_avg(prices) AS mean_price,
        list_min(prices) AS min_price, list_max(prices) AS max_price
    FROM years QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY contract_year)
"""


def iterative_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sigma clipping to each year's prices until convergence and summarise the remaining prices."""
    return clip_outliers_by_year(filled_sales(spark, data_dir))


PRICE_HISTOGRAM_SQL = f"""
    SELECT band_start, band_start + 50000 AS band_end, count(*) AS n_sales
    FROM (SELECT floor(purchase_price / 50000)::BIGINT * 50000 AS band_start FROM ({FILLED_SALES_SQL})) GROUP BY ALL
"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales in price bands of 50,000."""
    return count_price_bands(filled_sales(spark, data_dir))


TOP_SALES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY purchase_price DESC, sale_id))::INT AS position, *
    FROM ({FILLED_SALES_SQL}) QUALIFY position <= 5
"""


def top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive sales."""
    return get_most_expensive_sales(filled_sales(spark, data_dir))


ZERO_PRICE_SALES_SQL = f"""
    SELECT {FILLED_COLUMNS_SQL}
    FROM (SELECT sale_id, purchase_price IS NULL AS price_was_missing, * EXCLUDE (sale_id) FROM sale_history)
    WHERE price_was_missing OR purchase_price = 0
"""


def zero_price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales with a zero or null price, which probably indicates missing source data."""
    sales_df = read_table(spark, data_dir, "sale_history").withColumn(
        "price_was_missing", isnull("purchase_price")
    )
    return conform_to_schema(
        filter_zero_priced(fill_missing(sales_df)), "sale_id", "price_was_missing"
    )


SCALED_AREA_SQL = (
    "(area - median(area) OVER ()) / 1000 + median(area) OVER () AS area_scaled"
)
ADDRESS_SQL = "house_number || ' ' || street_name || ', ' || locality AS address_label"

PRICE_SIZE_POINTS_SQL = f"""
    SELECT sale_id, contract_date, purchase_price, zoning, area, {SCALED_AREA_SQL}, {ADDRESS_SQL}
    FROM ({FILLED_SALES_SQL})
"""


def price_size_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare sales for a scatter plot of price by date, with a scaled area for marker size and an address label."""
    points_df = with_chart_columns(filled_sales(spark, data_dir))
    return points_df.select(
        "sale_id",
        "contract_date",
        "purchase_price",
        "zoning",
        "area",
        "area_scaled",
        "address_label",
    )


AREA_POINT_SIZES_SQL = (
    f"SELECT sale_id, area, {SCALED_AREA_SQL} FROM ({AREA_SEARCH_SQL})"
)


def area_point_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the lot sizes in the buyer's area towards that area's median lot size."""
    return with_scaled_area(area_search(spark, data_dir)).select(
        "sale_id", "area", "area_scaled"
    )


ADDRESS_LABELS_SQL = f"SELECT sale_id, {ADDRESS_SQL} FROM sale_history"


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sale's address as a single-line label."""
    return read_table(spark, data_dir, "sale_history").select(
        "sale_id", address_label().alias("address_label")
    )
