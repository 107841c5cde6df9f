"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.schema import SALE_SCHEMA
from deedflow.sources.storage import get_path_size

TABLE_SCHEMAS = {
    "release_archives": "source_path string, modified_at timestamp, size_bytes bigint, content binary",
    "dat_lines": "line_id bigint, source_path string, member_no bigint, line_no int, line string",
    "export_lines": "line_id bigint, file_name string, line_no int, line string",
    "sale_history": f"sale_id bigint, {SALE_SCHEMA}",
    "weekly_feed": f"feed_id bigint, release_date date, {SALE_SCHEMA}",
    "snapshot_rows": f"row_id bigint, snapshot_date date, {SALE_SCHEMA}",
    "plan_notices": "notice_id bigint, registered_on date, legal_description string",
    "lot_sales": (
        "lot_sale_id bigint, locality string, area double, contract_date date, purchase_price double, "
        "legal_description string"
    ),
    "saved_searches": (
        "search_id bigint, localities array<string>, street_names array<string>, include_purposes array<string>, "
        "exclude_zonings array<string>, exclude_purposes array<string>, post_code_min int, post_code_max int, "
        "price_min double, price_max double, area_min double, area_max double, start_date date, end_date date"
    ),
    "districts": "district_code string, district_name string",
    "zone_codes": "zoning string, zone_name string, zone_group string",
}

# Spark's minimum file split size. Small tables produce too few splits and leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 256 << 10
_STREAM_BYTES_PER_CORE = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table for expensive per-row work, repartitioning only if it is too small to use every core."""
    table = read_table(spark, data_dir, name)
    size_bytes = get_path_size(spark, f"{data_dir}/{name}.parquet")
    num_partitions = min(
        size_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    if num_partitions < 2 * (size_bytes // _MIN_SPLIT_BYTES + 1):
        return table
    return table.repartition(num_partitions, table.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, sizing micro-batches by ``files_per_batch`` or cluster parallelism."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader.option(
            "maxBytesPerTrigger",
            _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # By default, Spark skips late-arriving files whose timestamp is over a week older than the newest file's.
    reader.option("maxFileAge", "36500d")
    # A file stream requires a folder or a glob. Using a glob also supports tables stored as a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
