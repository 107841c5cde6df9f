"""Streaming jobs that emit exactly-once alerts for newly published sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from deedflow.operators.prices import is_outlier, spread_of, z_score
from deedflow.operators.saved_searches import match_searches
from deedflow.operators.search import CRITERIA, fill_missing
from deedflow.scaling.joins import lookup_join
from deedflow.sources.batch_tables import BatchTable
from deedflow.streaming.job import StreamJob, filter_new_feed_rows

_SEARCH_ALERT_SCHEMA = "search_id bigint, feed_id bigint, release_date date, locality string, contract_date date, purchase_price double"
_OUTLIER_ALERT_SCHEMA = "feed_id bigint, locality string, purchase_price double, baseline_sales bigint, z_score double"
_BASELINE_SCHEMA = "locality string, baseline_sales bigint, spread struct<mean double, deviation double>"


class SearchAlerts(StreamJob):
    """Appends one alert for each saved search that a feed row matches."""

    def __init__(
        self, spark: SparkSession, folder: str, searches_df: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._searches = searches_df
        self.alerts = BatchTable(spark, f"{folder}/alerts", _SEARCH_ALERT_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        search_columns = dict.fromkeys(criterion.column for criterion in CRITERIA)
        return stream_df.select("feed_id", "release_date", *search_columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = filter_new_feed_rows(batch_df, batch_id, self.alerts)
        self.alerts.write(
            batch_id, match_searches(new_df, self._searches, sale_id="feed_id")
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")


class OutlierAlerts(StreamJob):
    """Appends an alert for each feed row whose price is an outlier against its locality's sales from ``since`` onward.

    The baseline is persisted on the first start, so rows are scored consistently across restarts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, since: date
    ) -> None:
        super().__init__(spark, folder)
        self.alerts = BatchTable(spark, f"{folder}/alerts", _OUTLIER_ALERT_SCHEMA)
        self._baselines = BatchTable(spark, f"{folder}/baselines", _BASELINE_SCHEMA)
        self._recent_sales = fill_missing(history.filter(col("contract_date") >= since))

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self._baselines.batches():
            agg_exprs = count("*").alias("baseline_sales"), spread_of(
                "purchase_price"
            ).alias("spread")
            self._baselines.write(
                0, self._recent_sales.groupBy("locality").agg(*agg_exprs)
            )
        return super().start(stream_df, every)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return fill_missing(stream_df.select("feed_id", "locality", "purchase_price"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        joined_df = lookup_join(
            batch_df,
            self._baselines.read_last(),
            ["locality"],
            "inner",
            spread_by=["feed_id"],
        )
        scored_df = joined_df.withColumn(
            "z_score", z_score("purchase_price", col("spread"))
        ).drop("spread")
        self.alerts.write(
            batch_id,
            filter_new_feed_rows(scored_df.filter(is_outlier()), batch_id, self.alerts),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")
