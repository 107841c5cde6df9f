"""End-to-end jobs that turn archives or exports into clean sales and reports."""

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from deedflow.operators.cleaning import clean_records, conform_to_schema
from deedflow.operators.legal import extract_records_with_descriptions
from deedflow.operators.series import month_end
from deedflow.plans.area_report import (
    report_export,
    report_latest_snapshot,
    report_yearly_store,
)
from deedflow.plans.curation import curate_archives
from deedflow.plans.extraction import Extraction
from deedflow.plans.incremental import IncrementalExtraction
from deedflow.plans.refresh import refresh
from deedflow.queries.cleaning import BLANKS_AS_NULL_SQL
from deedflow.queries.presets import BUYER_SEARCH, DATE_RULES, RUN_DATE
from deedflow.queries.prices import ADDRESS_SQL, SCALED_AREA_SQL
from deedflow.queries.searches import (
    AREA_SEARCH_SQL,
    BUYER_CONDITION_SQL,
    FILLED_COLUMNS_SQL,
    Z_SCORE_SQL,
)
from deedflow.queries.series import monthly_trend_sql
from deedflow.queries.stored import (
    LOAD_EXPORT_CSV_SQL,
    export_folder,
    snapshot_location,
)
from deedflow.schema import LINE_ORIGIN_COLUMNS
from deedflow.sources.archives import get_archive_lines, is_archive, unpack
from deedflow.sources.raw_files import copy_files, list_files
from deedflow.sources.storage import new_scratch_path
from deedflow.sources.tables import read_table, read_table_repartitioned
from deedflow.sources.yearly_store import YearPartitionedStore

FIRST_INCREMENTAL_RUN = datetime(2024, 1, 1, tzinfo=UTC)
# The buyer's search, restricted to nine financial years.
PERIOD_SEARCH = replace(
    BUYER_SEARCH, start_date=date(2014, 7, 1), end_date=date(2023, 6, 30)
)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean sales table directly from the archives table, for downstream processing in Spark."""
    lines_df = get_archive_lines(
        unpack(read_table_repartitioned(spark, data_dir, "release_archives"), keep=True)
    )
    return conform_to_schema(
        clean_records(
            extract_records_with_descriptions(lines_df, LINE_ORIGIN_COLUMNS), DATE_RULES
        )
    )


def _stage_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archives from the table into staging folders and return the file listing."""
    staging_dir = new_scratch_path(spark, "data")
    copy_files(
        read_table_repartitioned(spark, data_dir, "release_archives").filter(
            is_archive()
        ),
        staging_dir,
    )
    return list_files(spark, staging_dir)


def extract_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archives, extract them to CSV, and return the exported sales."""
    extraction = Extraction(spark, new_scratch_path(spark, "extract"))
    extraction.run(_stage_archive_files(spark, data_dir), DATE_RULES)
    return extraction.sales()


def curate_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a curated sales table from the archives: deduplicate, fill missing values and split multi-property prices."""
    return curate_archives(
        _stage_archive_files(spark, data_dir),
        new_scratch_path(spark, "curated"),
        DATE_RULES,
    )


AREA_MARKET_REPORT_SQL = monthly_trend_sql(
    f"SELECT {FILLED_COLUMNS_SQL} FROM (FROM ({LOAD_EXPORT_CSV_SQL}) WHERE {BUYER_CONDITION_SQL})"
)


def area_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the exported CSV to the buyer's area, write all price views, and return the monthly series."""
    views = report_export(
        spark,
        export_folder(spark, data_dir),
        new_scratch_path(spark, "report"),
        BUYER_SEARCH,
        RUN_DATE,
    )
    return views["monthly"]


LATEST_SNAPSHOT_REPORT_SQL = f"""
    WITH newest AS (
        SELECT * REPLACE ({BLANKS_AS_NULL_SQL}) FROM snapshot_rows QUALIFY snapshot_date = max(snapshot_date) OVER ()
    ), kept AS (SELECT {FILLED_COLUMNS_SQL} FROM (FROM newest WHERE {BUYER_CONDITION_SQL})),
    outliers AS (FROM kept QUALIFY abs({Z_SCORE_SQL}) >= 3)
    SELECT (SELECT max(snapshot_date) FROM newest) AS snapshot_date, month_end, n_sales,
        (SELECT count(*) FROM outliers WHERE last_day(contract_date) = month_end) AS n_outliers,
        * EXCLUDE (month_end, n_sales)
    FROM ({monthly_trend_sql("FROM kept")})
"""


def latest_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the buyer's area in the latest published snapshot and return its monthly series with outlier counts."""
    snapshot_path = snapshot_location(spark, data_dir)
    views = report_latest_snapshot(
        spark, snapshot_path, new_scratch_path(spark, "report"), BUYER_SEARCH, RUN_DATE
    )
    monthly_df = views["monthly"].join(
        views["outliers"].groupBy(month_end()).count(), "month_end", "left"
    )
    return monthly_df.select(
        views["snapshot"].scalar().alias("snapshot_date"),
        "month_end",
        "n_sales",
        zeroifnull("count").alias("n_outliers"),
        *(
            "median_price",
            "rolling_median_price",
            "rolling_median_sales",
            "provisional",
        ),
    )


YEARLY_STORE_REPORT_SQL = f"""
    SELECT sale_id, contract_date, purchase_price, zoning, area, {SCALED_AREA_SQL}, {ADDRESS_SQL},
        if(count(*) OVER recent = 45, avg(purchase_price) OVER recent, NULL) AS trend_price,
        coalesce(abs({Z_SCORE_SQL}) >= 3, false) AS is_outlier
    FROM (FROM ({AREA_SEARCH_SQL}) WHERE contract_date BETWEEN DATE '2014-07-01' AND DATE '2023-06-30')
    WINDOW recent AS (ORDER BY contract_date, sale_id ROWS 44 PRECEDING)
"""


def yearly_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the history by year and return the buyer's area sales for a period, reading only those partitions."""
    store = YearPartitionedStore(spark, new_scratch_path(spark, "sales_by_year"))
    store.create(read_table(spark, data_dir, "sale_history"))
    views = report_yearly_store(
        spark, store.path, new_scratch_path(spark, "report"), PERIOD_SEARCH, RUN_DATE
    )
    source_columns = "sale_id", "contract_date", "purchase_price", "zoning", "area"
    return views["sales"].select(
        *source_columns, "area_scaled", "address_label", "trend_price", "is_outlier"
    )


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, extract, publish and analyse in one resumable run, and return the monthly series of the buyer's area."""
    files_df = read_table(spark, data_dir, "release_archives")
    return refresh(
        files_df, new_scratch_path(spark, "refresh"), BUYER_SEARCH, DATE_RULES
    )


def incremental_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives modified before 2024, ingest the rest incrementally, and summarise the output per archive."""
    files_df = read_table_repartitioned(spark, data_dir, "release_archives")
    extraction = IncrementalExtraction(spark, new_scratch_path(spark, "incremental"))
    extraction.run(
        files_df.filter(col("modified_at") < FIRST_INCREMENTAL_RUN), DATE_RULES
    )
    extraction.run(files_df, DATE_RULES)
    return extraction.describe()
