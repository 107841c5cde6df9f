"""Deduplication and change tracking for sales that are republished, either unchanged or corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from deedflow.scaling.ordered import collapse_runs, get_latest_rows
from deedflow.scaling.ranges import explode_range
from deedflow.schema import HAS_SALE_KEY, SALE_COLUMNS, SALE_KEY
from deedflow.sources.storage import checkpoint_dataframe, materialize_with_metrics

# These columns are publication metadata rather than sale attributes, so they differ between duplicates.
_PUBLICATION_COLUMNS = ("sale_counter", "download_datetime")
CONTENT_COLUMNS = tuple(
    name for name in SALE_COLUMNS if name not in _PUBLICATION_COLUMNS
)

# A change in any of these columns creates a new version of a sale.
VERSIONED_COLUMNS = ("purchase_price", "area", "contract_date", "settlement_date")


def with_content_ids(sales: DataFrame) -> DataFrame:
    """Prepend a ``sale_id`` to the 20 sale columns: the row hash plus a sequence number for exact duplicates.

    The ids are deterministic regardless of storage, row order or partitioning. ``sales`` is scanned once: distinct rows
    are materialized with their counts, and the numbered duplicates are regenerated whenever the result is read.
    """
    row_hash = shiftrightunsigned(xxhash64(to_json(struct(*SALE_COLUMNS))), 2)
    row_counts = sales.groupBy(*SALE_COLUMNS).count().withColumn("content", row_hash)
    distinct_sales, metrics = materialize_with_metrics(
        row_counts, "distinct-sales", most=zeroifnull(F.max("count"))
    )
    exploded = explode_range(
        distinct_sales, lit(1), col("count"), "copy", metrics["most"]
    )
    return exploded.selectExpr("content + copy AS sale_id", *SALE_COLUMNS)


def diff_sales(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Return the sales that were ``added``, ``corrected`` or ``withdrawn`` between two snapshots of the table.

    Each snapshot is deduplicated to the latest published row per sale. The result holds the new version, or the old one
    for a withdrawn sale, plus ``changed_columns`` and ``previous_price`` for corrections. Rows without a sale key are
    matched on content alone, so a change to one appears as a withdrawal and an addition.
    """
    key_exprs = [
        name if name in SALE_KEY else f"IF({HAS_SALE_KEY}, NULL, {name})"
        for name in CONTENT_COLUMNS
    ]
    version_sql = f"struct(download_datetime AS published, {', '.join(SALE_COLUMNS)})"
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in CONTENT_COLUMNS
    )
    combined = old_sales.selectExpr("false AS is_new", *SALE_COLUMNS).union(
        new_sales.selectExpr("true AS is_new", *SALE_COLUMNS)
    )
    return (
        combined.groupBy(*map(expr, key_exprs))
        .agg(
            expr(f"max(IF(is_new, NULL, {version_sql})) AS old"),
            expr(f"max(IF(is_new, {version_sql}, NULL)) AS new"),
        )
        .selectExpr(
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' ELSE 'corrected' END AS change",
            f"IF(change = 'corrected', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
            "IF(change = 'corrected', old.purchase_price, NULL) AS previous_price",
            *(f"coalesce(new, old).{name} AS {name}" for name in SALE_COLUMNS),
        )
        .filter("NOT changed_columns <=> ''")
    )


def get_latest_versions(sales: DataFrame) -> DataFrame:
    """Deduplicate sales, keeping the row with the highest ``sale_id`` and adding the row count as ``n_copies``.

    Rows without a sale key are duplicates only if all columns other than the publication metadata are equal.
    """
    n_copies = count("*").alias("n_copies")
    latest_keyed = get_latest_rows(
        sales.filter(HAS_SALE_KEY), SALE_KEY, ["sale_id"], n_copies
    )
    return latest_keyed.unionByName(
        get_latest_rows(
            sales.filter(f"NOT {HAS_SALE_KEY}"), CONTENT_COLUMNS, ["sale_id"], n_copies
        )
    )


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the feed's keyed sales. Each version is valid from its release until the next."""
    publications = (
        feed.filter(HAS_SALE_KEY)
        .select("feed_id", "release_date", *SALE_KEY, *VERSIONED_COLUMNS)
        .distinct()
    )
    versions = collapse_runs(
        checkpoint_dataframe(publications),
        SALE_KEY,
        ["feed_id"],
        VERSIONED_COLUMNS,
        F.min("feed_id").alias("feed_id"),
        min_by("release_date", "feed_id").alias("valid_from"),
        next_start="release_date",
    )
    return versions.selectExpr(
        "feed_id",
        *SALE_KEY,
        "int(run_no) AS version_no",
        *VERSIONED_COLUMNS,
        "valid_from",
        "next_start AS valid_to",
    )
