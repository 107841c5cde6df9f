"""Streaming jobs that ingest archives, raw lines and the weekly feed into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from deedflow.operators.cleaning import DateRules, clean_records
from deedflow.operators.legal import select_records_with_descriptions, parse_lines
from deedflow.plans.described_sales import DescribedLinesStore
from deedflow.schema import LINE_ORIGIN_COLUMNS, LINE_ORIGIN_SCHEMA, SALE_SCHEMA
from deedflow.session import run_concurrently
from deedflow.sources.archives import (
    REJECTS_SCHEMA,
    get_archive_lines,
    get_archive_rejects,
    unpack,
)
from deedflow.sources.batch_tables import BatchTable
from deedflow.sources.storage import checkpoint_dataframe
from deedflow.streaming.job import StreamJob, filter_new_feed_rows


class ArchiveIngest(StreamJob):
    """Appends the cleaned sales from each new archive. Legal descriptions are joined only within the same archive."""

    def __init__(self, spark: SparkSession, folder: str, rules: DateRules) -> None:
        super().__init__(spark, folder)
        self._rules = rules
        self.sales = BatchTable(
            spark, f"{folder}/sales", f"{LINE_ORIGIN_SCHEMA}, {SALE_SCHEMA}"
        )
        self.rejects = BatchTable(spark, f"{folder}/rejects", REJECTS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        unpacked = unpack(batch_df, parse=parse_lines)

        def write_sales() -> None:
            records_df = select_records_with_descriptions(
                get_archive_lines(unpacked), LINE_ORIGIN_COLUMNS, within=["source_path"]
            )
            self.sales.write(batch_id, clean_records(records_df, self._rules))

        run_concurrently(
            self.spark,
            [
                write_sales,
                lambda: self.rejects.write(batch_id, get_archive_rejects(unpacked)),
            ],
        )

    def result(self) -> DataFrame:
        return self.sales.read().drop("batch")


class LegalDescriptionJoin(StreamJob):
    """Joins each current-layout sale in a raw line stream to its last legal description line, in any arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._sales = DescribedLinesStore(spark, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sales.add(batch_id, batch_df)

    def compact(self) -> None:
        self._sales.compact()

    def result(self) -> DataFrame:
        return self._sales.read().drop("batch")


class FeedIngest(StreamJob):
    """Writes each feed row once: to ``accepted``, or to ``quarantine`` if its contract date is missing or invalid."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"feed_id bigint, release_date date, status string, {SALE_SCHEMA}"
        self.accepted = BatchTable(spark, f"{folder}/accepted", schema)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reject_reason = DateRules(run_date=col("release_date")).fault()
        return stream_df.withColumn("status", coalesce(reject_reason, lit("accepted")))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint_dataframe(
            filter_new_feed_rows(batch_df, batch_id, self.accepted, self.quarantine)
        )
        self.accepted.write(batch_id, new_df.filter("status = 'accepted'"))
        self.quarantine.write(batch_id, new_df.filter("status <> 'accepted'"))

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read()).drop("batch")
