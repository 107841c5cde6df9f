"""Incremental extraction that processes each archive once, and reprocesses it only if it is downloaded again."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from deedflow.functions.text import blank_to_null
from deedflow.operators.cleaning import DateRules, clean_records, conform_to_schema
from deedflow.operators.legal import parse_lines
from deedflow.plans.described_sales import DescribedSalesStore
from deedflow.scaling.joins import lookup_join
from deedflow.scaling.ordered import get_latest_rows
from deedflow.schema import LINE_ORIGIN_COLUMNS, LINE_ORIGIN_SCHEMA, SALE_SCHEMA
from deedflow.session import run_concurrently
from deedflow.sources.archives import (
    REJECTS_SCHEMA,
    get_archive_lines,
    get_archive_rejects,
    is_archive,
    unpack,
)
from deedflow.sources.batch_tables import BatchTable
from deedflow.sources.storage import ScratchFolder, materialize

log = logging.getLogger(__name__)

# Columns that uniquely identify a download of an archive.
_DOWNLOAD = ["source_path", "size_bytes", "modified_at"]
_MANIFEST_SCHEMA = (
    "source_path string, size_bytes bigint, modified_at timestamp, n_lines bigint"
)


class IncrementalExtraction:
    """Maintains a sales table equivalent to a full extraction of all archives ingested so far.

    A run commits by writing its archives to the manifest as its last step. An uncommitted run is invisible to readers,
    and the next run reuses its run number and overwrites its batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.manifest = BatchTable(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)
        self._rejects = BatchTable(spark, f"{folder}/rejects", REJECTS_SCHEMA)
        sale_schema = f"district_code string, {SALE_SCHEMA}"
        self._sales = DescribedSalesStore(
            spark, folder, LINE_ORIGIN_SCHEMA, sale_schema, source="source_path"
        )

    def _next_run(self) -> int:
        return max(self.manifest.batches(), default=0) + 1

    def _taken(self) -> DataFrame:
        """Return the latest manifest entry for each archive."""
        return get_latest_rows(self.manifest.read(), ["source_path"], ["batch"])

    def run(self, files: DataFrame, rules: DateRules) -> int:
        """Ingest the new archives in ``files`` and return their count.

        An archive whose size or modification time differs from its manifest entry also counts as new, and replaces all
        data previously ingested from it.
        """
        with ScratchFolder(files.sparkSession, "ingest"):
            run_no, superseded_sources = self._next_run(), None
            archives = files.filter(is_archive())
            if run_no > 1:
                ingested = materialize(self._taken().select(*_DOWNLOAD), "taken")
                archives = lookup_join(
                    archives,
                    ingested,
                    _DOWNLOAD,
                    "left_anti",
                    spread_by=_DOWNLOAD,
                    match_nulls=True,
                )
                superseded_sources = materialize(
                    archives.select("source_path").join(
                        ingested, "source_path", "semi"
                    ),
                    "again",
                )
            n_archives = archives.count()
            log.info("Run %d has %d new archives", run_no, n_archives)
            # The first run initializes the tables even with no input; later runs without new archives write nothing.
            if n_archives or run_no == 1:
                self._take(run_no, archives, superseded_sources, rules)
            return n_archives

    def _take(
        self,
        run_no: int,
        archives: DataFrame,
        superseded_sources: DataFrame | None,
        rules: DateRules,
    ) -> None:
        unpacked = unpack(archives, parse=parse_lines)
        lines = get_archive_lines(unpacked)
        run_concurrently(
            archives.sparkSession,
            [
                lambda: self._rejects.write(run_no, get_archive_rejects(unpacked)),
                lambda: self._sales.add(
                    run_no,
                    lines,
                    lambda records: clean_records(records, rules),
                    superseded_sources,
                ),
            ],
        )
        line_counts = lines.groupBy("source_path").agg(count("*").alias("n_lines"))
        self.manifest.write(
            run_no,
            archives.select(*_DOWNLOAD)
            .join(line_counts, "source_path", "left")
            .fillna(0, "n_lines"),
        )

    def compact(self) -> None:
        """Compact the batches of all committed runs, so that later runs and readers scan a single batch instead."""
        self._sales.compact(before=self._next_run())

    def sales(self) -> DataFrame:
        """Return the clean sales of all committed runs, with the line origin columns first."""
        sales = conform_to_schema(
            self._sales.read(before=self._next_run()), *LINE_ORIGIN_COLUMNS
        )
        return sales.withColumn("legal_description", blank_to_null("legal_description"))

    def rejects(self) -> DataFrame:
        """Return the skipped members and corruption errors from the latest download of each archive."""
        latest_rejects = self._rejects.read().join(
            self._taken(), ["source_path", "batch"], "semi"
        )
        return latest_rejects.withColumnRenamed("batch", "run_no")

    def describe(self) -> DataFrame:
        """Return one row per ingested archive, with its run number and its line, sale and description counts."""
        sale_stats = (
            self.sales()
            .groupBy("source_path")
            .agg(
                count("*").alias("n_sales"),
                count("legal_description").alias("n_described"),
                F.sum(length("legal_description")).alias("legal_chars"),
            )
        )
        archives = self._taken().selectExpr(
            "source_path", "int(batch) AS run_no", "n_lines"
        )
        return archives.join(sale_stats, "source_path", "left").fillna(0)
