"""Streaming jobs that update market metrics from the weekly feed, including late data and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, window

from deedflow.functions.calendar import REPORTING_DELAY_DAYS
from deedflow.operators.search import fill_missing
from deedflow.operators.series import TREND_WINDOW_SALES
from deedflow.plans.merged_sales import MARKET_COLUMNS, MergedSalesStore
from deedflow.plans.monthly_market import MonthlyMarketStore
from deedflow.scaling.ordered import top_n_per_key
from deedflow.sources.batch_tables import BatchTable
from deedflow.streaming.job import StreamJob, filter_new_feed_rows


class MonthlyMarketStream(StreamJob):
    """Maintains monthly volume and median price per locality. A correction retracts the version it replaces."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._sales = MergedSalesStore(spark, f"{folder}/sales", MARKET_COLUMNS)
        self._market = MonthlyMarketStore(spark, f"{folder}/months", self._sales)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sales.merge(batch_df)
        self._market.refresh()

    def compact(self) -> None:
        self._sales.table.compact()
        self._market.compact()

    def result(self) -> DataFrame:
        return self._market.read()


class LocalityTrend(StreamJob):
    """Maintains the moving average price of each locality's latest ``length`` sales by contract date.

    Only the sales in the window are stored. This is sufficient because an evicted sale can never re-enter the window,
    even if it is redelivered.
    """

    def __init__(
        self, spark: SparkSession, folder: str, length: int = TREND_WINDOW_SALES
    ) -> None:
        super().__init__(spark, folder)
        self._length = length
        self._trends = BatchTable(
            spark,
            f"{folder}/trends",
            """locality string, n_window int, window_start date, window_end date, latest_feed_id bigint,
            trend_price double, sales array<struct<contract_date date, feed_id bigint, purchase_price double>>""",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            "locality IS NOT NULL AND contract_date <= release_date"
        )
        return fill_missing(
            valid_df.select("locality", "contract_date", "feed_id", "purchase_price")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self._trends.read_last(before=batch_id).select(
            "locality", inline("sales")
        )
        newest_first = [desc("contract_date"), desc("feed_id")]
        latest_df = top_n_per_key(
            state_df.unionByName(batch_df).distinct(),
            ["locality"],
            newest_first,
            self._length,
        )
        trends_df = latest_df.groupBy("locality").agg(
            expr("int(count(*)) AS n_window"),
            expr("min(contract_date) AS window_start"),
            expr("max(contract_date) AS window_end"),
            expr("min_by(feed_id, position) AS latest_feed_id"),
            expr(
                f"IF(count(*) = {self._length}, avg(purchase_price), NULL) AS trend_price"
            ),
            expr(
                "collect_list(struct(contract_date, feed_id, purchase_price)) AS sales"
            ),
        )
        self._trends.write(batch_id, trends_df)

    def result(self) -> DataFrame:
        return self._trends.read_last().drop("sales")


class LateReportCounts(StreamJob):
    """Counts published and late-published rows in four-week sliding windows that start every Monday.

    There is no watermark, so all windows stay open for late data. Counted rows are tracked in a table rather than a
    state store. With only 52 windows a year, each micro-batch adds its counts and rewrites every window.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counted = BatchTable(
            spark,
            f"{folder}/counted",
            "feed_id bigint, release_date date, lag_days int",
        )
        self._windows = BatchTable(
            spark,
            f"{folder}/windows",
            "window_start date, window_end date, n_rows bigint, n_undated bigint, n_late bigint, max_lag_days int",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "feed_id",
            "release_date",
            "datediff(release_date, contract_date) AS lag_days",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counted.write(
            batch_id, filter_new_feed_rows(batch_df, batch_id, self._counted)
        )
        # Windows are aligned to 1970-01-01, a Thursday, so offset by 4 days to start on Monday.
        sliding_window = window(
            col("release_date").cast("timestamp_ntz"),
            "28 days",
            "7 days",
            startTime="4 days",
        )
        windowed_df = self._counted.read([batch_id]).withColumn(
            "window", sliding_window
        )
        increments_df = windowed_df.selectExpr(
            "date(window.start) AS window_start",
            "date(window.end) AS window_end",
            "1 AS n_rows",
            "int(lag_days IS NULL) AS n_undated",
            f"IF(lag_days > {REPORTING_DELAY_DAYS}, 1, 0) AS n_late",
            "lag_days AS max_lag_days",
        )
        grouped = (
            self._windows.read_last(before=batch_id)
            .unionByName(increments_df)
            .groupBy("window_start", "window_end")
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("n_rows", "n_undated", "n_late")
        )
        self._windows.write(
            batch_id,
            grouped.agg(*sum_exprs, F.max("max_lag_days").alias("max_lag_days")),
        )

    def result(self) -> DataFrame:
        return self._windows.read_last()
