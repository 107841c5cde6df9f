"""Sale search queries for a single buyer and for all saved searches in one batch."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.prices import with_outlier_count
from deedflow.operators.saved_searches import (
    get_most_expensive_per_search,
    compute_filter_funnel,
    summarise_searches,
)
from deedflow.operators.search import (
    Search,
    count_categories,
    fill_missing,
    build_search_count_aggregates,
    search_sales,
)
from deedflow.queries.presets import BUYER_SEARCH
from deedflow.sources.tables import read_table, read_table_repartitioned

_PLACES_SQL = """locality IN (
    'Quillmere', 'Brannowick', 'Tarnleigh Heights', 'Velmoor', 'Ashkettle', 'Merrowgate', 'Dunmarrow', 'Pellowfield')"""
_RANGES_SQL = (
    "area >= 100 AND post_code BETWEEN 2750 AND 2800 AND purchase_price <= 5000000"
)
_PERIOD_SQL = "contract_date BETWEEN DATE '1990-01-01' AND DATE '2100-01-01'"
_EXCLUSIONS_SQL = """
    coalesce(zoning NOT IN ('IN1', 'IN2', 'I', 'B', 'B1', 'B2', 'B7'), true) AND coalesce(primary_purpose NOT IN (
        'Service stations', 'Service stati', 'Service statio', 'Shop', 'Hall', 'Commercial'), true)"""

BUYER_CONDITION_SQL = " AND ".join(
    (_PLACES_SQL, _RANGES_SQL, _PERIOD_SQL, _EXCLUSIONS_SQL)
)
FILLED_COLUMNS_SQL = """
    * REPLACE (
        coalesce(zoning, 'None') AS zoning, coalesce(area, 0) AS area, coalesce(purchase_price, 0) AS purchase_price)
"""


def _apply_partial_search(
    spark: SparkSession, data_dir: str, *filter_names: str
) -> DataFrame:
    partial_search = Search(
        **{name: getattr(BUYER_SEARCH, name) for name in filter_names}
    )
    return search_sales(read_table(spark, data_dir, "sale_history"), partial_search)


SEARCH_INCLUDE_SQL = f"SELECT * FROM sale_history WHERE {_PLACES_SQL}"


def search_include(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the buyer's include filters on locality, street and purpose."""
    return _apply_partial_search(
        spark, data_dir, "localities", "street_names", "include_purposes"
    )


SEARCH_RANGE_SQL = f"SELECT * FROM sale_history WHERE {_RANGES_SQL}"


def search_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the buyer's range filters on area, post code and price."""
    range_filters = (
        "area_min",
        "area_max",
        "post_code_min",
        "post_code_max",
        "price_min",
        "price_max",
    )
    return _apply_partial_search(spark, data_dir, *range_filters)


SEARCH_DATES_SQL = f"SELECT * FROM sale_history WHERE {_PERIOD_SQL}"


def search_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the buyer's contract date range filter."""
    return _apply_partial_search(spark, data_dir, "start_date", "end_date")


SEARCH_EXCLUDE_SQL = f"SELECT * FROM sale_history WHERE {_EXCLUSIONS_SQL}"


def search_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the buyer's zoning and purpose exclusions. Archived sales have a null purpose and pass that filter."""
    return _apply_partial_search(spark, data_dir, "exclude_zonings", "exclude_purposes")


BUYER_SALES_SQL = f"SELECT * FROM sale_history WHERE {BUYER_CONDITION_SQL}"


def buyer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that match all of the buyer's filters, without filling nulls."""
    return search_sales(read_table(spark, data_dir, "sale_history"), BUYER_SEARCH)


FILLED_SALES_SQL = f"SELECT {FILLED_COLUMNS_SQL} FROM sale_history"


def filled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales, with null zonings, areas and prices filled with defaults for analysis."""
    return fill_missing(read_table(spark, data_dir, "sale_history"))


AREA_SEARCH_SQL = f"SELECT {FILLED_COLUMNS_SQL} FROM ({BUYER_SALES_SQL})"


def area_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sales by the buyer's area and criteria, then fill missing values for analysis."""
    return fill_missing(buyer_sales(spark, data_dir))


Z_SCORE_SQL = "(purchase_price - avg(purchase_price) OVER ()) / nullif(stddev_pop(purchase_price) OVER (), 0)"
TABLE_COUNTS_SQL = f"""
    SELECT count(*) AS n_rows, count(*) * 20 AS n_cells, count(*) FILTER ({BUYER_CONDITION_SQL}) AS n_kept,
        (SELECT count(*) FROM (FROM ({AREA_SEARCH_SQL}) QUALIFY abs({Z_SCORE_SQL}) >= 3)) AS n_outliers
    FROM sale_history
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the table's rows and cells, the sales matching the buyer's search, and the outliers among the matches."""
    counts = read_table(spark, data_dir, "sale_history").agg(
        *build_search_count_aggregates(BUYER_SEARCH)
    )
    return with_outlier_count(counts, area_search(spark, data_dir))


_CATEGORIES_SQL = """
    SELECT 'zoning' AS field, zoning AS value, count(*) AS n_sales FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'primary_purpose', primary_purpose, count(*) FROM sales GROUP BY ALL
"""
CATEGORY_VALUES_SQL = f"WITH sales AS (FROM sale_history) {_CATEGORIES_SQL}"


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all sales per zoning and per purpose, so a user can choose which values to include or exclude."""
    return count_categories(read_table(spark, data_dir, "sale_history"))


AREA_CATEGORIES_SQL = f"WITH sales AS ({BUYER_SALES_SQL}) {_CATEGORIES_SQL}"


def area_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyer's matching sales per zoning and per purpose, to identify further values to exclude."""
    return count_categories(buyer_sales(spark, data_dir))


_SETTINGS_SQL = {
    "localities": "coalesce(len(localities), 0) = 0 OR list_contains(localities, locality)",
    "street_names": "coalesce(len(street_names), 0) = 0 OR list_contains(street_names, street_name)",
    "area_min": "coalesce(area_min, 0) = 0 OR area >= area_min",
    "area_max": "coalesce(area_max, 0) = 0 OR area <= area_max",
    "post_code_min": "coalesce(post_code_min, 0) = 0 OR post_code >= post_code_min",
    "post_code_max": "coalesce(post_code_max, 0) = 0 OR post_code <= post_code_max",
    "price_min": "coalesce(price_min, 0) = 0 OR purchase_price >= price_min",
    "price_max": "coalesce(price_max, 0) = 0 OR purchase_price <= price_max",
    "exclude_zonings": "list_contains(exclude_zonings, zoning) IS NOT TRUE",
    "start_date": "start_date IS NULL OR contract_date >= start_date",
    "end_date": "end_date IS NULL OR contract_date <= end_date",
    "exclude_purposes": "list_contains(exclude_purposes, primary_purpose) IS NOT TRUE",
    "include_purposes": "coalesce(len(include_purposes), 0) = 0 OR list_contains(include_purposes, primary_purpose)",
}
MEETS_SEARCH_SQL = " AND ".join(
    f"({condition})" for condition in _SETTINGS_SQL.values()
)
SEARCH_MATCHES_SQL = f"""
    SELECT {FILLED_COLUMNS_SQL} FROM (FROM sale_history JOIN saved_searches ON {MEETS_SEARCH_SQL})
"""

_FAILED_STEP_SQL = " ".join(
    f"WHEN ({condition}) IS NOT TRUE THEN {step}"
    for step, condition in enumerate(_SETTINGS_SQL.values(), 1)
)
SEARCH_FILTER_FUNNEL_SQL = f"""
    WITH steps AS (
        SELECT search_id, unnest(range(14))::INT AS step_no, unnest({["all", *_SETTINGS_SQL]}) AS setting,
            (SELECT histogram(CASE {_FAILED_STEP_SQL} END) FROM sale_history) AS failures
        FROM saved_searches
    ), removed AS (
        SELECT *, coalesce(failures[step_no], 0)::BIGINT AS n_removed, (SELECT count(*) FROM sale_history) AS n_rows
        FROM steps
    )
    SELECT search_id, step_no, setting,
        (n_rows - sum(n_removed) OVER (PARTITION BY search_id ORDER BY step_no))::BIGINT AS n_kept,
        n_removed, n_kept * 20 AS n_cells
    FROM removed
"""


def _read_history_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table_repartitioned(spark, data_dir, "sale_history"), read_table(
        spark, data_dir, "saved_searches"
    )


def search_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales removed by each filter of each saved search, to identify overly restrictive filters."""
    return compute_filter_funnel(*_read_history_and_searches(spark, data_dir))


SAVED_SEARCH_SUMMARY_SQL = f"""
    SELECT search_id, count(sale_id) AS n_sales, count(*) FILTER (purchase_price = 0) AS n_zero_price,
        median(purchase_price) AS median_price, median(area) AS median_area, avg(purchase_price) AS mean_price,
        max(contract_date) AS last_contract
    FROM saved_searches LEFT JOIN ({SEARCH_MATCHES_SQL}) USING (search_id) GROUP BY ALL
"""


def saved_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches against the full sale history in one batch and compute summary statistics for each."""
    return summarise_searches(*_read_history_and_searches(spark, data_dir))


SAVED_SEARCH_TOP_SALES_SQL = f"""
    SELECT search_id,
        (row_number() OVER (PARTITION BY search_id ORDER BY purchase_price DESC, sale_id))::INT AS position,
        sale_id, locality, contract_date, purchase_price
    FROM ({SEARCH_MATCHES_SQL}) QUALIFY position <= 5
"""


def saved_search_top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive sales for each saved search."""
    top_sales = get_most_expensive_per_search(
        *_read_history_and_searches(spark, data_dir)
    )
    return top_sales.select(
        "search_id",
        "position",
        "sale_id",
        "locality",
        "contract_date",
        "purchase_price",
    )
