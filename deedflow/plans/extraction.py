"""Extract release archives into a clean sales table in CSV format, with audit tables of skipped and dropped data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deedflow.operators.audits import count_stages
from deedflow.operators.cleaning import DateRules, clean_records
from deedflow.operators.legal import select_records_with_descriptions, parse_lines
from deedflow.operators.records import LETTER_TAG_PATTERN
from deedflow.schema import LINE_ORIGIN_COLUMNS, SALE_SCHEMA
from deedflow.session import run_concurrently
from deedflow.sources.archives import get_archive_lines, get_archive_rejects, unpack
from deedflow.sources.sales_csv import export_sales, read_sales_csv
from deedflow.sources.storage import (
    ScratchFolder,
    empty_dataframe,
    read_text_file,
    write_text_file,
    write_table,
)

log = logging.getLogger(__name__)

_SUCCESS_MARKER_CONTENT = "finished\n"


@dataclass(frozen=True)
class Extraction:
    """An extraction job and the outputs it writes to ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def sales_path(self) -> str:
        """Path to the CSV files of the clean sales table."""
        return f"{self.folder}/sales"

    @property
    def rejects_path(self) -> str:
        """Path to the Parquet table of skipped members and corrupt archives."""
        return f"{self.folder}/rejects"

    @property
    def counts_path(self) -> str:
        """Path to the Parquet table of line, record and row counts per archive."""
        return f"{self.folder}/stage_counts"

    @property
    def status_path(self) -> str:
        """Path to the marker file that records whether the last run completed."""
        return f"{self.folder}/status.txt"

    def run(
        self, files: DataFrame, rules: DateRules, archived_tag: str = LETTER_TAG_PATTERN
    ) -> None:
        """Extract the archives in ``files``, overwriting any previous run. No CSV is written if no rows remain."""
        with ScratchFolder(self.spark, "extraction"):
            unpacked = unpack(
                files, parse=lambda lines: parse_lines(lines, archived_tag)
            )
            parsed = get_archive_lines(unpacked)
            write_text_file(self.spark, self.status_path, "running\n")
            *_, records = run_concurrently(
                self.spark,
                [
                    lambda: write_table(
                        get_archive_rejects(unpacked), self.rejects_path
                    ),
                    lambda: write_table(count_stages(parsed, rules), self.counts_path),
                    lambda: select_records_with_descriptions(
                        parsed, LINE_ORIGIN_COLUMNS
                    ),
                ],
            )
            totals = self._summed_counts()
            log.info("Extraction counts: %s", totals)
            if not export_sales(
                clean_records(records, rules),
                self.sales_path,
                has_rows=totals["n_exported"] > 0,
            ):
                log.warning("No sale survived, so %s holds no CSV", self.sales_path)
        write_text_file(self.spark, self.status_path, _SUCCESS_MARKER_CONTENT)

    def totals(self) -> dict[str, int]:
        """Return the last run's counts, summed across archives.

        Raises ``RuntimeError`` if the run did not complete, because its outputs may be inconsistent.
        """
        if read_text_file(self.spark, self.status_path) != _SUCCESS_MARKER_CONTENT:
            raise RuntimeError(
                f"No extraction has finished in {self.folder} since the last one began."
            )
        return self._summed_counts()

    def sales(self) -> DataFrame:
        """Read the last run's sales from its CSV output."""
        if not self.totals()["n_exported"]:
            return empty_dataframe(self.spark, SALE_SCHEMA)
        return read_sales_csv(self.spark, [self.sales_path])

    def _summed_counts(self) -> dict[str, int]:
        counts = self.spark.read.parquet(self.counts_path).drop("source_path")
        return (
            counts.agg(
                *(
                    expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in counts.columns
                )
            )
            .first()
            .asDict()
        )
