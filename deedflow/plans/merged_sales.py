"""A sales table into which weekly releases are upserted, so that a correction replaces the previous version."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, sort_array, struct

from deedflow.scaling.hot_keys import find_hot_keys
from deedflow.scaling.ordered import get_latest_rows
from deedflow.schema import HAS_SALE_KEY, SALE_COLUMNS, SALE_FIELDS, SALE_KEY
from deedflow.sources.batch_tables import MergeOnReadTable
from deedflow.sources.key_lookup import LOOKUP_KEY, KeyLookup
from deedflow.sources.storage import ScratchFolder

# Sale columns used to compute market statistics. Each version also stores their values from the version it replaces.
MARKET_COLUMNS = ("locality", "contract_date", "purchase_price")

# The merge key is the sale key, falling back to the row's origin and id when it has none. Dealing numbers are
# sequential, so the new sales of a release are clustered together. The length suffixes prevent key collisions.
_MERGE_KEY_SQL = f"""IF(
    {HAS_SALE_KEY},
    concat_ws(';', dealing_number, property_id, unit_number, length(dealing_number), length(property_id)),
    concat(action, row_id)
)"""


def _build_schema_ddl(columns: Sequence[str]) -> str:
    return ", ".join(
        f"{field.name} {field.type}" for field in SALE_FIELDS if field.name in columns
    )


def _newest(sales: DataFrame) -> DataFrame:
    return get_latest_rows(sales, [LOOKUP_KEY], ["row_id"])


class MergedSalesStore:
    """Stores the latest version of each sale. Feed rows take precedence over history rows, then higher ids over lower.

    Each row has a ``row_id`` (its ``sale_id`` or ``feed_id``) and an ``action``: ``kept`` for a history row,
    ``updated`` for a feed row that replaces one, and ``inserted`` otherwise. The stored sale columns are the sale key,
    the ``MARKET_COLUMNS`` and ``columns``.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = SALE_COLUMNS
    ) -> None:
        self._columns = [
            name
            for name in SALE_COLUMNS
            if name in (*SALE_KEY, *MARKET_COLUMNS, *columns)
        ]
        previous_ddl = f"previous struct<{_build_schema_ddl(MARKET_COLUMNS)}>"
        schema = f"action string, row_id bigint, {_build_schema_ddl(self._columns)}, {previous_ddl}"
        self.table = MergeOnReadTable(spark, path, schema, "row_id bigint", LOOKUP_KEY)

    def _labelled(self, df: DataFrame, action: str, id_column: str) -> DataFrame:
        labelled = df.selectExpr(
            f"'{action}' AS action", f"{id_column} AS row_id", *self._columns
        )
        return labelled.withColumn(LOOKUP_KEY, expr(_MERGE_KEY_SQL))

    def load_history(self, history: DataFrame) -> None:
        """Initialize the table with ``history``. This is a no-op if the table is already initialized."""
        if self.table.log.batches():
            return
        sales = self._labelled(history, "kept", "sale_id")
        if not find_hot_keys(sales, [LOOKUP_KEY]):
            # Range partitioning lets deduplication and the table sort share a single shuffle.
            sales = sales.repartitionByRange(LOOKUP_KEY)
        self.table.write(0, _newest(sales))

    def merge(self, feed: DataFrame) -> None:
        """Atomically upsert the feed rows.

        Only the pages that contain the incoming keys are read, and only inserted or updated rows are written.
        """
        batch_ids = self.table.log.batches()
        incoming = _newest(self._labelled(feed, "inserted", "feed_id"))
        if not batch_ids:
            self.table.write(0, incoming)
            return
        with ScratchFolder(feed.sparkSession, "merge"):
            lookup = KeyLookup(incoming)
            self.table.write(
                batch_ids[-1] + 1, self._winners(lookup), drawn_from=lookup.rows
            )

    def _winners(self, lookup: KeyLookup) -> DataFrame:
        existing = lookup.find(
            self.table.versions().select(
                LOOKUP_KEY, "batch", "row_id", "action", *MARKET_COLUMNS
            )
        )
        current_versions = get_latest_rows(existing, [LOOKUP_KEY], ["batch"]).select(
            LOOKUP_KEY,
            col("action").alias("stored_action"),
            struct(*MARKET_COLUMNS).alias("previous"),
            self.table.address().alias("replaces"),
        )
        return (
            lookup.rows.join(current_versions, LOOKUP_KEY, "left")
            .filter(
                "stored_action IS NULL OR stored_action = 'kept' OR row_id > replaces.row_id"
            )
            .withColumn(
                "action",
                expr("IF(stored_action IN ('kept', 'updated'), 'updated', 'inserted')"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self.table.read().select("action", "row_id", *self._columns)

    def changes(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the change feed: each version written by the given batches, with ``batch`` as the first column.

        ``previous_row_id`` and a ``previous_`` copy of each of the ``MARKET_COLUMNS`` describe the replaced version,
        and are null for a new sale. No other batches are read.
        """
        previous_exprs = (
            f"previous.{name} AS previous_{name}" for name in MARKET_COLUMNS
        )
        return self.table.log.read(batch_ids).selectExpr(
            "batch",
            "row_id",
            *SALE_KEY,
            *MARKET_COLUMNS,
            "replaces.row_id AS previous_row_id",
            *previous_exprs,
        )


def split_into_release_batches(
    df: DataFrame, max_batches: int, release_col: Column | None = None
) -> list[DataFrame]:
    """Split a backlog into at most ``max_batches`` batches of whole, consecutive releases, by default by release date."""
    release_col = col("release_date") if release_col is None else release_col
    [(releases,)] = df.agg(sort_array(collect_set(release_col))).collect()
    chunks = [
        chunk
        for chunk in np.array_split(np.array(releases, object), max_batches)
        if len(chunk)
    ]
    return [df.filter(release_col.between(chunk[0], chunk[-1])) for chunk in chunks]
