"""Sales volumes and median prices per locality and month, maintained incrementally from a merged sales table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deedflow.operators.search import fill_missing
from deedflow.operators.series import month_end, compute_price_stats, with_trends
from deedflow.plans.merged_sales import MARKET_COLUMNS, MergedSalesStore
from deedflow.scaling.ordered import get_latest_rows
from deedflow.scaling.quantiles import FrequencyTable
from deedflow.sources.batch_tables import BatchLog, BatchTable, MergeOnReadTable
from deedflow.sources.key_lookup import LOOKUP_KEY, KeyLookup
from deedflow.sources.storage import ScratchFolder

_GROUP_COLUMNS = ["locality", "month_end"]
_GROUP_SCHEMA = "locality string, month_end date"
# The key starts with the month because most sales in a release fall in the last few months.
_GROUP_KEY_SQL = "concat(month_end, locality)"
_PRICES_SCHEMA = f"{_GROUP_SCHEMA}, purchase_price double, repeats bigint"
_STATS_SCHEMA = f"{_GROUP_SCHEMA}, n_sales bigint, median_price double, n_before bigint, median_before double"


def _get_pending_batches(source: BatchTable, target: BatchTable) -> list[int]:
    """Return the batches of ``source`` that are newer than the last one processed into ``target``."""
    last_processed = max(target.batches(), default=-1)
    return [batch_id for batch_id in source.batches() if batch_id > last_processed]


def _net_price_counts(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        prices.groupBy(*keys, "purchase_price")
        .agg(F.sum("repeats").alias("repeats"))
        .filter("repeats <> 0")
    )


def _compute_net_price_stats(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    return compute_price_stats(
        FrequencyTable(_net_price_counts(prices, keys), keys), keys
    )


class MonthlyMarketStore:
    """Stores ``n_sales`` and ``median_price`` per locality and month, treating a missing price as 0.

    The statistics are backed by a log of count deltas per price and month, derived solely from the sales change feed.
    A refresh therefore reads no earlier sales, looks up prices only for the affected months, and writes only the
    statistics that changed. Each write uses the id of the latest sales batch that it covers.
    """

    def __init__(self, spark: SparkSession, path: str, sales: MergedSalesStore) -> None:
        self._spark, self._sales = spark, sales
        self._prices = BatchLog(
            spark, f"{path}/prices", _PRICES_SCHEMA, _GROUP_KEY_SQL, ["purchase_price"]
        )
        self._figures = MergeOnReadTable(
            spark, f"{path}/figures", _STATS_SCHEMA, _GROUP_SCHEMA, _GROUP_KEY_SQL
        )

    def refresh(self) -> None:
        """Update the statistics from new sales batches. This is a no-op if there are none."""
        with ScratchFolder(self._spark, "market"):
            if batch_ids := _get_pending_batches(
                self._sales.table.log, self._prices.log
            ):
                self._prices.write(batch_ids[-1], self._price_changes(batch_ids))
            if batch_ids := _get_pending_batches(self._prices.log, self._figures.log):
                self._figures.write(batch_ids[-1], self._moved_figures(batch_ids))

    def compact(self) -> None:
        """Compact the price log to net counts per price, and the statistics to their current versions."""
        self._prices.condense(
            lambda: _net_price_counts(self._prices.versions(), _GROUP_COLUMNS)
        )
        self._figures.compact()

    def _price_changes(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return net count deltas per price: +1 for each sale the batches added and -1 for each they replaced."""
        new_cols, old_cols = (
            ", ".join(prefix + name for name in MARKET_COLUMNS)
            for prefix in ("", "previous_")
        )
        deltas = self._sales.changes(batch_ids).selectExpr(
            f"stack(2, 1, {new_cols}, -1, {old_cols}) AS (repeats, {new_cols})"
        )
        prices = fill_missing(deltas).select(
            "locality", month_end(), "purchase_price", "repeats"
        )
        return _net_price_counts(prices.dropna(), _GROUP_COLUMNS)

    def _moved_figures(self, batch_ids: Sequence[int]) -> DataFrame:
        if not self._figures.log.batches():
            return _compute_net_price_stats(
                self._prices.versions(), _GROUP_COLUMNS
            ).withColumn("n_before", lit(0))

        affected_keys = KeyLookup(
            self._prices.log.read(batch_ids).select(LOOKUP_KEY).distinct()
        )
        new_stats = _compute_net_price_stats(
            affected_keys.find(self._prices.versions()), _GROUP_COLUMNS
        )
        old_stats = get_latest_rows(
            affected_keys.find(self._figures.versions()), _GROUP_COLUMNS, ["batch"]
        ).select(
            *_GROUP_COLUMNS,
            col("n_sales").alias("n_before"),
            col("median_price").alias("median_before"),
            self._figures.address().alias("replaces"),
        )
        # A month with no remaining sales is written with a count of 0, which acts as a tombstone for readers.
        joined = new_stats.join(old_stats, _GROUP_COLUMNS, "full").fillna(
            0, ["n_sales", "n_before"]
        )
        return joined.filter(
            "n_sales <> n_before OR NOT median_price <=> median_before"
        )

    def read(self) -> DataFrame:
        """Return the statistics for every locality and month with at least one sale."""
        return (
            self._figures.read()
            .filter("n_sales > 0")
            .select(*_GROUP_COLUMNS, "n_sales", "median_price")
        )

    def last_changes(self) -> DataFrame:
        """Return the before and after values of the statistics changed by the last refresh."""
        return self._figures.log.read_last().selectExpr(
            *_GROUP_COLUMNS,
            "n_before",
            "n_sales AS n_after",
            "median_before",
            "median_price AS median_after",
        )

    def trend(self, localities: Sequence[str] = ()) -> DataFrame:
        """Return the exact monthly series across ``localities`` (all by default), without reading the sales table."""
        prices = self._prices.versions()
        prices = (
            prices.filter(col("locality").isin(*localities)) if localities else prices
        )
        return with_trends(_compute_net_price_stats(prices, ["month_end"]))
