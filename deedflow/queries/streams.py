"""Streaming queries. Each runs a job over all available input and returns its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedflow.queries.presets import DATE_RULES
from deedflow.queries.records import CURRENT_SALES_SQL, LEGAL_LAST_WINS_SQL
from deedflow.queries.searches import (
    FILLED_COLUMNS_SQL,
    FILLED_SALES_SQL,
    MEETS_SEARCH_SQL,
)
from deedflow.queries.stored import (
    FEED_ROWS_SQL,
    locality_monthly_stats_sql,
    latest_sale_versions_sql,
)
from deedflow.sources.storage import new_scratch_path
from deedflow.sources.tables import read_table, stream_table
from deedflow.streaming.alerts import OutlierAlerts, SearchAlerts
from deedflow.streaming.ingest import ArchiveIngest, FeedIngest, LegalDescriptionJoin
from deedflow.streaming.markets import (
    LateReportCounts,
    LocalityTrend,
    MonthlyMarketStream,
)

BASELINE_START = date(2021, 1, 1)

_DELIVERED_SQL = "SELECT DISTINCT * FROM weekly_feed"


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archives as they arrive and append the cleaned sales to a table."""
    job = ArchiveIngest(spark, new_scratch_path(spark, "archive_ingest"), DATE_RULES)
    return job.catch_up(stream_table(spark, data_dir, "release_archives"))


STREAM_LEGAL_JOIN_SQL = f"""
    SELECT sale.line_id, district_code, property_id, sale_counter, legal.line_id AS legal_line_id,
        legal.legal_description
    FROM ({CURRENT_SALES_SQL}) AS sale
    LEFT JOIN ({LEGAL_LAST_WINS_SQL}) AS legal USING (district_code, property_id, sale_counter)
"""


def stream_legal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to legal descriptions in a stream of raw lines, where either side may arrive first."""
    return LegalDescriptionJoin(spark, new_scratch_path(spark, "legal_join")).catch_up(
        stream_table(spark, data_dir, "dat_lines")
    )


STREAM_DEDUPE_FEED_SQL = f"""
    SELECT feed_id, release_date,
        CASE
            WHEN contract_date IS NULL THEN 'no_date'
            WHEN contract_date > release_date THEN 'future_date'
            WHEN contract_date < DATE '1990-01-01' THEN 'early_date'
            ELSE 'accepted'
        END AS status,
        * EXCLUDE (feed_id, release_date)
    FROM ({_DELIVERED_SQL})
"""


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weekly feed exactly once, deduplicating redelivered rows and quarantining invalid ones."""
    return FeedIngest(spark, new_scratch_path(spark, "feed")).catch_up(
        stream_table(spark, data_dir, "weekly_feed")
    )


STREAM_MONTHLY_MARKET_SQL = locality_monthly_stats_sql(
    latest_sale_versions_sql(FEED_ROWS_SQL)
)


def stream_monthly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each locality's monthly sale count and median price as new sales and corrections arrive."""
    return MonthlyMarketStream(spark, new_scratch_path(spark, "market")).catch_up(
        stream_table(spark, data_dir, "weekly_feed")
    )


STREAM_SEARCH_ALERTS_SQL = f"""
    SELECT search_id, feed_id, release_date, locality, contract_date, purchase_price
    FROM ({_DELIVERED_SQL}) JOIN saved_searches ON {MEETS_SEARCH_SQL}
"""


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each saved search that a newly published sale matches."""
    job = SearchAlerts(
        spark,
        new_scratch_path(spark, "search_alerts"),
        read_table(spark, data_dir, "saved_searches"),
    )
    return job.catch_up(stream_table(spark, data_dir, "weekly_feed"))


STREAM_OUTLIER_ALERTS_SQL = f"""
    SELECT feed_id, locality, purchase_price, baseline_sales, (purchase_price - mean) / deviation AS z_score
    FROM (SELECT {FILLED_COLUMNS_SQL} FROM ({_DELIVERED_SQL}))
    JOIN (
        SELECT locality, count(*) AS baseline_sales, avg(purchase_price) AS mean,
            stddev_pop(purchase_price) AS deviation
        FROM ({FILLED_SALES_SQL}) WHERE contract_date >= DATE '2021-01-01'
        GROUP BY ALL HAVING min(purchase_price) < max(purchase_price)
    ) USING (locality)
    WHERE abs(z_score) >= 3
"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming sales whose price is a z-score outlier against their locality's history since 2021."""
    history_df = read_table(spark, data_dir, "sale_history")
    job = OutlierAlerts(
        spark, new_scratch_path(spark, "outlier_alerts"), history_df, BASELINE_START
    )
    return job.catch_up(stream_table(spark, data_dir, "weekly_feed"))


STREAM_LOCALITY_TREND_SQL = f"""
    SELECT locality, count(*)::INT AS n_window, min(contract_date) AS window_start, max(contract_date) AS window_end,
        last(feed_id ORDER BY contract_date, feed_id) AS latest_feed_id,
        if(count(*) = 45, avg(coalesce(purchase_price, 0)), NULL) AS trend_price
    FROM (
        FROM ({_DELIVERED_SQL}) WHERE locality IS NOT NULL AND contract_date <= release_date
        QUALIFY row_number() OVER (PARTITION BY locality ORDER BY contract_date DESC, feed_id DESC) <= 45
    )
    GROUP BY ALL
"""


def stream_locality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each locality's 45-sale moving average price as sales arrive out of date order."""
    return LocalityTrend(spark, new_scratch_path(spark, "trends")).catch_up(
        stream_table(spark, data_dir, "weekly_feed")
    )


STREAM_LATE_REPORTS_SQL = f"""
    SELECT window_start, window_start + 28 AS window_end, count(*) AS n_rows, count(*) - count(lag_days) AS n_undated,
        count(*) FILTER (lag_days > 90) AS n_late, max(lag_days)::INT AS max_lag_days
    FROM (
        SELECT date_trunc('week', release_date)::DATE - unnest([0, 7, 14, 21]) AS window_start,
            release_date - contract_date AS lag_days
        FROM ({_DELIVERED_SQL})
    )
    GROUP BY ALL
"""


def stream_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published sales, and those reported over 90 days late, in sliding four-week windows."""
    job = LateReportCounts(spark, new_scratch_path(spark, "late_reports"))
    return job.catch_up(stream_table(spark, data_dir, "weekly_feed"))
