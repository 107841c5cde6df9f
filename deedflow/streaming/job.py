"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from deedflow.scaling.joins import lookup_join
from deedflow.sources.batch_tables import BatchTable
from deedflow.sources.storage import ScratchFolder, checkpoint_dataframe


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``folder``.

    Spark replays the unfinished micro-batch after a restart, so :meth:`process` must be idempotent. Scratch space
    used by a micro-batch is released when it ends.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations before :meth:`process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def compact(self) -> None:
        """Compact the tables used for key lookups. Call between runs; a no-op for most jobs."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 minutes"``, or process available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchFolder(self.spark, f"batch-{batch_id}"):
                self.process(batch_df, batch_id)

        writer = self.transform(stream_df).writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the :meth:`result`."""
        self.start(stream_df).awaitTermination()
        return self.result()


def filter_new_feed_rows(
    batch_df: DataFrame, batch_id: int, *tables: BatchTable
) -> DataFrame:
    """Deduplicate a micro-batch and drop rows whose ``feed_id`` appears in an earlier batch of ``tables``.

    A row can be redelivered at any time, so no watermark could safely evict ids from a state store. The tables
    already contain those ids, and only the data within the micro-batch's id range is scanned.
    """
    incoming_df = batch_df.distinct()
    prior_id_dfs = [
        table.read(batch_ids).select("feed_id")
        for table in tables
        if (batch_ids := table.batches(before=batch_id))
    ]
    if not prior_id_dfs:
        return incoming_df
    incoming_df = checkpoint_dataframe(incoming_df)
    [(min_id, max_id)] = incoming_df.agg(F.min("feed_id"), F.max("feed_id")).collect()
    in_range_df = reduce(DataFrame.union, prior_id_dfs).filter(
        col("feed_id").between(min_id, max_id)
    )
    seen_ids_df = lookup_join(
        in_range_df,
        incoming_df.select("feed_id"),
        ["feed_id"],
        "left_semi",
        spread_by=["feed_id"],
    )
    return incoming_df.join(seen_ids_df, "feed_id", "left_anti")
