"""Queries over persisted sales data: CSV exports, snapshots, year partitions and incrementally updated tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from deedflow.operators.cleaning import conform_to_schema
from deedflow.operators.series import mark_provisional
from deedflow.operators.versions import CONTENT_COLUMNS, build_version_history
from deedflow.plans.described_sales import DescribedLinesStore
from deedflow.plans.merged_sales import (
    MARKET_COLUMNS,
    MergedSalesStore,
    split_into_release_batches,
)
from deedflow.plans.monthly_market import MonthlyMarketStore
from deedflow.plans.snapshot_changes import compare_snapshots
from deedflow.queries.cleaning import BLANKS_AS_NULL_SQL, number_sql, whole_number_sql
from deedflow.queries.presets import BUYER_SEARCH, RUN_DATE
from deedflow.queries.records import CURRENT_SALES_SQL, LEGAL_LAST_WINS_SQL
from deedflow.queries.series import monthly_trend_sql
from deedflow.schema import SALE_COLUMNS, SALE_SCHEMA
from deedflow.session import run_concurrently
from deedflow.sources.sales_csv import (
    export_sales,
    load_export,
    read_sales_csv,
    write_export_lines,
)
from deedflow.sources.snapshots import (
    describe_snapshots,
    publish_snapshot,
    publish_snapshots,
    read_latest_snapshot,
)
from deedflow.sources.storage import empty_dataframe, new_scratch_path, materialize
from deedflow.sources.tables import read_table, read_table_repartitioned
from deedflow.sources.yearly_store import YearPartitionedStore

# The run preceding the preset RUN_DATE, and the run following the last weekly feed release.
EARLIER_RUN_DATE = date(2023, 9, 4)
LATER_RUN_DATE = date(2027, 1, 4)
RELEASE_BATCHES = 3

CSV_EXPORT_SQL = (
    f"SELECT * EXCLUDE (sale_id) REPLACE ({BLANKS_AS_NULL_SQL}) FROM sale_history"
)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sale history as fully quoted CSV with the published header, then read the files back."""
    path = new_scratch_path(spark, "export")
    has_rows = not read_table(spark, data_dir, "sale_history").isEmpty()
    export_sales(
        read_table_repartitioned(spark, data_dir, "sale_history"),
        path,
        has_rows=has_rows,
    )
    return (
        read_sales_csv(spark, [path])
        if has_rows
        else empty_dataframe(spark, SALE_SCHEMA)
    )


def export_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the ``export_lines`` table as CSV files and return the output directory."""
    path = new_scratch_path(spark, "export")
    write_export_lines(read_table_repartitioned(spark, data_dir, "export_lines"), path)
    return path


_UNQUOTED_SQL = ", ".join(
    f"""nullif(replace(f[{index}][2:-2], '""', '"'), '') AS {name}"""
    for index, name in enumerate(SALE_COLUMNS, 1)
)
_ISO_DATES_SQL = ", ".join(rf"""
    if(regexp_full_match({name}, '\d{{4}}-\d\d-\d\d') AND {name} >= '0001', try_cast({name} AS DATE), NULL) AS {name}
    """ for name in ("contract_date", "settlement_date"))
LOAD_EXPORT_CSV_SQL = f"""
    SELECT * REPLACE (
        {_ISO_DATES_SQL}, {whole_number_sql("post_code")} AS post_code, {number_sql("area")} AS area,
        {number_sql("purchase_price")} AS purchase_price)
    FROM (
        SELECT {_UNQUOTED_SQL} FROM (SELECT line, regexp_extract_all(line, '"(?:[^"]|"")*"') AS f FROM export_lines)
        WHERE len(f) = 20 AND array_to_string(f, ',') = line AND f[1] <> '"Property ID"'
    )
"""


def load_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exported CSV files into the typed sales table and quarantine malformed lines."""
    export = load_export(spark, export_folder(spark, data_dir))
    materialize(export.malformed, "malformed_lines")
    return export.sales


def _read_history_and_all_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    history_df = conform_to_schema(
        read_table_repartitioned(spark, data_dir, "sale_history")
    )
    return history_df, history_df.union(
        conform_to_schema(read_table(spark, data_dir, "weekly_feed"))
    )


LATEST_SNAPSHOT_SQL = f"""
    SELECT DATE '2027-01-04' AS snapshot_date, * REPLACE ({BLANKS_AS_NULL_SQL})
    FROM (
        SELECT * EXCLUDE (sale_id) FROM sale_history UNION ALL SELECT * EXCLUDE (feed_id, release_date) FROM weekly_feed
    )
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history and feed, backfill an earlier history snapshot, and read the latest snapshot by date."""
    history_df, all_sales_df = _read_history_and_all_sales(spark, data_dir)
    location = new_scratch_path(spark, "snapshots")
    publish_snapshot(all_sales_df, location, LATER_RUN_DATE)
    publish_snapshot(history_df, location, RUN_DATE)
    return read_latest_snapshot(spark, location)


PUBLISH_DATED_SNAPSHOT_SQL = f"""
    SELECT snapshot_date, snapshot_date = DATE '2027-01-04' AS is_latest, count(*) AS n_rows,
        count(DISTINCT property_id) AS n_properties, sum(purchase_price) AS total_price,
        min(contract_date) AS first_contract, max(contract_date) AS last_contract
    FROM ({LATEST_SNAPSHOT_SQL} UNION ALL SELECT DATE '2024-03-04', * FROM ({CSV_EXPORT_SQL})) GROUP BY ALL
"""


def publish_dated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history for two run dates, republish the later one with the feed, and summarize the snapshots."""
    history_df, all_sales_df = _read_history_and_all_sales(spark, data_dir)
    location = new_scratch_path(spark, "snapshots")
    run_concurrently(
        spark,
        [
            partial(publish_snapshot, history_df, location, run_date)
            for run_date in (RUN_DATE, LATER_RUN_DATE)
        ],
    )
    publish_snapshot(all_sales_df, location, LATER_RUN_DATE)
    return describe_snapshots(spark, location)


def snapshot_location(spark: SparkSession, data_dir: str) -> str:
    """Publish the ``snapshot_rows`` table as one snapshot per date and return their location."""
    location = new_scratch_path(spark, "snapshots")
    publish_snapshots(
        read_table_repartitioned(spark, data_dir, "snapshot_rows"), location
    )
    return location


def _snapshot_versions_sql(snapshot_date: date) -> str:
    return f"""
        FROM (
            SELECT * EXCLUDE (row_id, snapshot_date), if(
                property_id IS NULL OR dealing_number IS NULL,
                json_array({", ".join(CONTENT_COLUMNS)}), json_array(property_id, unit_number, dealing_number)) AS sale
            FROM (SELECT * REPLACE ({BLANKS_AS_NULL_SQL}) FROM snapshot_rows WHERE snapshot_date = DATE '{snapshot_date}')
        )
        QUALIFY 1 = row_number() OVER (
            PARTITION BY sale
            ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ("download_datetime", *SALE_COLUMNS))})
    """


_DIFFERING_SQL = ", ".join(
    f"if(was.{name} IS DISTINCT FROM now.{name}, '{name}', NULL)"
    for name in CONTENT_COLUMNS
)
SNAPSHOT_CHANGES_SQL = f"""
    SELECT if(was.sale IS NULL, 'added', if(now.sale IS NULL, 'withdrawn', 'corrected')) AS change,
        if(change = 'corrected', concat_ws(',', {_DIFFERING_SQL}), NULL) AS changed_columns,
        if(change = 'corrected', was.purchase_price, NULL) AS previous_price,
        {", ".join(f"if(now.sale IS NULL, was.{name}, now.{name}) AS {name}" for name in SALE_COLUMNS)}
    FROM ({_snapshot_versions_sql(EARLIER_RUN_DATE)}) AS was
    FULL JOIN ({_snapshot_versions_sql(RUN_DATE)}) AS now ON was.sale = now.sale
    WHERE changed_columns IS DISTINCT FROM ''
"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the snapshots of the last two runs and return the added, corrected and withdrawn sales."""
    return compare_snapshots(
        spark, snapshot_location(spark, data_dir), EARLIER_RUN_DATE, RUN_DATE
    )


STORE_SALES_BY_YEAR_SQL = """
    SELECT year(contract_date)::INT AS contract_year, count(*) AS n_sales, count(DISTINCT property_id) AS n_properties,
        sum(purchase_price) AS total_price
    FROM sale_history GROUP BY ALL
"""


def store_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by contract year, overwrite the last full year, and summarize the partitions."""
    history_df = read_table(spark, data_dir, "sale_history")
    store = YearPartitionedStore(spark, new_scratch_path(spark, "sales_by_year"))
    store.create(history_df)
    store.replace_year(history_df, RUN_DATE.year - 1)
    return store.describe()


_SALE_SQL = """
    PARTITION BY property_id, unit_number, dealing_number,
        if(property_id IS NULL OR dealing_number IS NULL, row(from_feed, row_id), NULL)
"""
_HISTORY_ROWS_SQL = (
    "SELECT false AS from_feed, * RENAME (sale_id AS row_id) FROM sale_history"
)
FEED_ROWS_SQL = """
    SELECT DISTINCT true AS from_feed, * EXCLUDE (release_date) RENAME (feed_id AS row_id) FROM weekly_feed
"""


def latest_sale_versions_sql(source_sql: str) -> str:
    """Build DuckDB SQL that selects the latest version of each sale from the history and feed rows in ``source_sql``."""
    return f"""
        SELECT if(from_feed, if(bool_and(from_feed) OVER ({_SALE_SQL}), 'inserted', 'updated'), 'kept') AS action,
            * EXCLUDE (from_feed)
        FROM ({source_sql}) QUALIFY row_number() OVER ({_SALE_SQL} ORDER BY from_feed DESC, row_id DESC) = 1
    """


def locality_monthly_stats_sql(sales_sql: str) -> str:
    """Build DuckDB SQL that aggregates ``sales_sql`` to the sale count and median price per locality and month."""
    return f"""
        SELECT locality, last_day(contract_date) AS month_end, count(*) AS n_sales,
            median(coalesce(purchase_price, 0)) AS median_price
        FROM ({sales_sql}) WHERE locality IS NOT NULL AND contract_date IS NOT NULL GROUP BY ALL
    """


UPSERT_WEEKLY_FEED_SQL = latest_sale_versions_sql(
    f"{_HISTORY_ROWS_SQL} UNION ALL {FEED_ROWS_SQL}"
)


def _split_feed_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_release_batches(
        read_table(spark, data_dir, "weekly_feed"), RELEASE_BATCHES
    )


def _merge_feed_batches(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> MergedSalesStore:
    sales_store = MergedSalesStore(spark, new_scratch_path(spark, "sales"), columns)
    sales_store.load_history(read_table(spark, data_dir, "sale_history"))
    for batch_df in _split_feed_batches(spark, data_dir):
        sales_store.merge(batch_df)
    return sales_store


def upsert_weekly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and upsert the weekly releases, so that corrections replace earlier versions."""
    return _merge_feed_batches(spark, data_dir, SALE_COLUMNS).read()


def _batch_numbers_sql(release_expr: str, table: str) -> str:
    return f"""
        SELECT release, ntile({RELEASE_BATCHES}) OVER (ORDER BY release) AS batch
        FROM (SELECT DISTINCT {release_expr} AS release FROM {table})
    """


SALE_CHANGE_FEED_SQL = f"""
    WITH offered AS (
        SELECT 0::BIGINT AS batch, * FROM ({_HISTORY_ROWS_SQL})
        UNION ALL BY NAME
        SELECT DISTINCT true AS from_feed, * RENAME (feed_id AS row_id)
        FROM weekly_feed JOIN ({_batch_numbers_sql("release_date", "weekly_feed")}) ON release = release_date
    ), in_force AS (
        FROM offered QUALIFY row(from_feed, row_id) = max(row(from_feed, row_id)) OVER ({_SALE_SQL} ORDER BY batch)
    )
    SELECT batch, row_id, property_id, unit_number, dealing_number, {", ".join(MARKET_COLUMNS)},
        {", ".join(f"lag({name}) OVER sale AS previous_{name}" for name in ("row_id", *MARKET_COLUMNS))}
    FROM in_force WINDOW sale AS ({_SALE_SQL} ORDER BY batch) QUALIFY batch > 0
"""


def sale_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version upserted by a release batch, with the previous locality, date and price."""
    sales_store = _merge_feed_batches(spark, data_dir, MARKET_COLUMNS)
    return sales_store.changes(sales_store.table.log.batches()[1:])


_FILE_NAME_SQL = "split_part(source_path, '/', -1)"
INCREMENTAL_LEGAL_JOIN_SQL = f"""
    WITH arrivals AS (
        SELECT line_id, batch
        FROM dat_lines JOIN ({_batch_numbers_sql(_FILE_NAME_SQL, "dat_lines")}) ON release = {_FILE_NAME_SQL}
    )
    SELECT sale.line_id, district_code, property_id, sale_counter, legal.line_id AS legal_line_id,
        legal.legal_description, greatest(sale.batch, legal.batch) AS batch
    FROM (FROM ({CURRENT_SALES_SQL}) JOIN arrivals USING (line_id)) AS sale
    LEFT JOIN (FROM ({LEGAL_LAST_WINS_SQL}) JOIN arrivals USING (line_id)) AS legal
        USING (district_code, property_id, sale_counter)
"""


def incremental_legal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally join sales to their legal descriptions, recording the batch that last updated each row."""
    store = DescribedLinesStore(spark, new_scratch_path(spark, "described"))
    lines_df = read_table(spark, data_dir, "dat_lines")
    release_col = substring_index("source_path", "/", -1)
    for batch_id, batch_df in enumerate(
        split_into_release_batches(lines_df, RELEASE_BATCHES, release_col), 1
    ):
        store.add(batch_id, batch_df)
    return store.read()


REFRESH_MONTHLY_MEDIANS_SQL = f"""
    SELECT locality, month_end, coalesce(earlier.n_sales, 0) AS n_before, coalesce(later.n_sales, 0) AS n_after,
        earlier.median_price AS median_before, later.median_price AS median_after
    FROM ({locality_monthly_stats_sql(latest_sale_versions_sql(_HISTORY_ROWS_SQL))}) AS earlier
    FULL JOIN ({locality_monthly_stats_sql(UPSERT_WEEKLY_FEED_SQL)}) AS later USING (locality, month_end)
    WHERE n_before <> n_after OR median_before IS DISTINCT FROM median_after
"""


def refresh_monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history's medians per locality and month, refresh them with the feed, and return the changed rows."""
    sales_store = MergedSalesStore(
        spark, new_scratch_path(spark, "sales"), MARKET_COLUMNS
    )
    market_store = MonthlyMarketStore(
        spark, new_scratch_path(spark, "months"), sales_store
    )
    sales_store.load_history(read_table(spark, data_dir, "sale_history"))
    market_store.refresh()
    sales_store.merge(read_table(spark, data_dir, "weekly_feed"))
    market_store.refresh()
    return market_store.last_changes()


_MERGED_AREA_SQL = f"""
    SELECT contract_date, coalesce(purchase_price, 0) AS purchase_price
    FROM ({UPSERT_WEEKLY_FEED_SQL}) WHERE locality IN {BUYER_SEARCH.localities}
"""
MERGED_AREA_TREND_SQL = f"""
    SELECT * REPLACE (month_end > DATE '2026-09-29' AS provisional) FROM ({monthly_trend_sql(_MERGED_AREA_SQL)})
"""


def merged_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all releases and compute the monthly trend for the buyer's localities from the stored price counts."""
    sales_store = MergedSalesStore(
        spark, new_scratch_path(spark, "sales"), MARKET_COLUMNS
    )
    market_store = MonthlyMarketStore(
        spark, new_scratch_path(spark, "months"), sales_store
    )
    sales_store.load_history(read_table(spark, data_dir, "sale_history"))
    market_store.refresh()
    for batch_df in _split_feed_batches(spark, data_dir):
        sales_store.merge(batch_df)
        market_store.refresh()
    return mark_provisional(market_store.trend(BUYER_SEARCH.localities), LATER_RUN_DATE)


SALE_REVISION_HISTORY_SQL = """
    SELECT feed_id, property_id, unit_number, dealing_number, (row_number() OVER sale)::INT AS version_no,
        purchase_price, area, contract_date, settlement_date, release_date AS valid_from,
        lead(release_date) OVER sale AS valid_to
    FROM (
        SELECT *, row(purchase_price, area, contract_date, settlement_date) AS content
        FROM (SELECT DISTINCT * FROM weekly_feed WHERE property_id IS NOT NULL AND dealing_number IS NOT NULL)
        QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY property_id, unit_number, dealing_number ORDER BY feed_id)
    )
    WINDOW sale AS (PARTITION BY property_id, unit_number, dealing_number ORDER BY feed_id)
"""


def sale_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each sale with its validity period (SCD Type 2), so past reports can be reproduced."""
    return materialize(
        build_version_history(read_table(spark, data_dir, "weekly_feed")),
        "sale_versions",
    )
