"""A sales table whose legal descriptions are updated incrementally, regardless of the order in which lines arrive."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import StructType

from deedflow.operators.legal import (
    get_latest_legal_lines,
    parse_lines,
    select_legal_lines,
    select_sale_records,
)
from deedflow.scaling.joins import lookup_join
from deedflow.scaling.ordered import get_latest_rows
from deedflow.schema import LEGAL_KEY
from deedflow.sources.batch_tables import BatchLog, BatchTable, MergeOnReadTable
from deedflow.sources.key_lookup import LOOKUP_KEY, KeyLookup
from deedflow.sources.storage import ScratchFolder, materialize


def _with_legal_key(df: DataFrame) -> DataFrame:
    """Add the legal key from the parsed values, before cleaning nulls out empty ids. It is null for archived sales.

    The semicolon is a safe delimiter because no field contains one. The district comes first, so the archives of one
    office map to a contiguous key range.
    """
    return df.withColumn(LOOKUP_KEY, expr(" || ';' || ".join(LEGAL_KEY)))


class DescribedSalesStore:
    """Stores sales, each joined to the latest legal description for its key across all ingested batches.

    ``order_schema`` declares the columns that identify a line and define the read order. ``sale_schema`` declares the
    remaining sale columns, including ``legal_description``. The table adds ``legal_line``, which holds the order
    columns of the matched legal line, and the ``batch`` that last wrote the row.

    If ``source`` names one of the order columns, a batch can supersede all earlier lines for given values of that
    column. Sales and legal lines are sorted by key, and a batch reads only the pages that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order_schema: str,
        sale_schema: str,
        source: str | None = None,
    ) -> None:
        self._order = StructType.fromDDL(order_schema).names
        self._source = [source] if source else []
        legal_schema = f"{order_schema}, legal_description string"
        sale_schema = (
            f"{order_schema}, {sale_schema}, legal_line struct<{order_schema}>"
        )
        self._legal = BatchLog(
            spark, f"{folder}/legal_lines", legal_schema, LOOKUP_KEY, self._order
        )
        self._sales = MergeOnReadTable(
            spark, f"{folder}/sales", sale_schema, order_schema, LOOKUP_KEY
        )
        self._superseded = BatchTable(spark, f"{folder}/superseded", f"{source} string")

    def add(
        self,
        batch_id: int,
        parsed_lines: DataFrame,
        to_sales: Callable[[DataFrame], DataFrame],
        superseded_sources: DataFrame | None = None,
    ) -> None:
        """Write the sales in a batch of lines, and update existing sales whose description the batch changes.

        ``parsed_lines`` is a materialized result of :func:`parse_lines`, and ``to_sales`` transforms its records into
        the rows to store. Sale and legal lines that earlier batches ingested from ``superseded_sources`` are
        invalidated.
        """
        legal_lines = _with_legal_key(select_legal_lines(parsed_lines, self._order))
        records = _with_legal_key(select_sale_records(parsed_lines))
        self._legal.write(
            batch_id,
            get_latest_legal_lines(
                legal_lines, self._order, [LOOKUP_KEY, *self._source]
            ),
        )
        new_legal = self._legal.log.read([batch_id])

        with ScratchFolder(parsed_lines.sparkSession, "descriptions"):
            if not self._legal.log.batches(before=batch_id):
                self._sales.write(
                    batch_id,
                    self._describe(to_sales(records), self._winners(new_legal)),
                )
                return
            existing_legal = self._legal.versions(before=batch_id)
            existing_sales = self._sales.versions(before=batch_id)
            affected_keys = new_legal.select(LOOKUP_KEY).union(
                records.select(LOOKUP_KEY)
            )
            if superseded_sources is not None:
                self._superseded.write(batch_id, superseded_sources)
                superseded_legal = KeyLookup(superseded_sources, *self._source).find(
                    existing_legal
                )
                affected_keys = affected_keys.union(superseded_legal.select(LOOKUP_KEY))
            key_lookup = KeyLookup(affected_keys.distinct())

            def find_active_rows(df: DataFrame) -> DataFrame:
                return self._not_superseded(
                    key_lookup.find(df), self._superseded.batches(before=batch_id + 1)
                )

            latest_legal = self._winners(
                find_active_rows(existing_legal).unionByName(new_legal)
            )
            updated_sales = self._revise(find_active_rows(existing_sales), latest_legal)
            new_sales = self._describe(to_sales(records), latest_legal)
            self._sales.write(
                batch_id, new_sales.unionByName(updated_sales, allowMissingColumns=True)
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current sales, or their state just before batch ``before``."""
        return self._sales_in_force(before).drop(LOOKUP_KEY)

    def compact(self, before: int | None = None) -> None:
        """Compact all batches, or those below ``before``, so a lookup reads one page per key however often it occurred.

        Replaced and superseded rows are dropped. The latest legal line per key and source is retained, because it takes
        effect if the later sources are superseded.
        """

        def get_retained_legal_lines() -> DataFrame:
            active_lines = self._not_superseded(
                self._legal.versions(before), self._legal.recent_batches(before)
            )
            return get_latest_rows(
                active_lines, [LOOKUP_KEY, *self._source], [*self._order, "batch"]
            )

        self._legal.condense(get_retained_legal_lines, before)
        self._sales.condense(lambda: self._sales_in_force(before), before)

    def _sales_in_force(self, before: int | None) -> DataFrame:
        return self._not_superseded(
            self._sales.read(before), self._sales.recent_batches(before)
        )

    def _not_superseded(self, df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        """Filter out rows whose source was re-ingested by a later batch in ``batch_ids``."""
        superseded_sources = self._superseded.read(
            sorted(set(batch_ids).intersection(self._superseded.batches()))
        )
        if superseded_sources.isEmpty():
            return df
        cutoffs = superseded_sources.groupBy(*self._source).agg(
            F.max("batch").alias("since")
        )
        joined = lookup_join(df, cutoffs, self._source, "left", spread_by=self._order)
        return joined.filter("since IS NULL OR batch >= since").drop("since")

    def _winners(self, legal_lines: DataFrame) -> DataFrame:
        latest_legal = get_latest_legal_lines(legal_lines, self._order, [LOOKUP_KEY])
        line_expr = f"struct({', '.join(self._order)}) AS found_line"
        return materialize(
            latest_legal.selectExpr(
                LOOKUP_KEY, line_expr, "legal_description AS found"
            ),
            "winners",
        )

    def _describe(self, sales: DataFrame, latest_legal: DataFrame) -> DataFrame:
        joined = lookup_join(
            sales, latest_legal, [LOOKUP_KEY], "left", spread_by=self._order
        )
        return joined.withColumns(
            {
                "legal_description": coalesce("found", "legal_description"),
                "legal_line": col("found_line"),
            }
        )

    def _revise(self, existing_sales: DataFrame, latest_legal: DataFrame) -> DataFrame:
        current_sales = get_latest_rows(existing_sales, self._order, ["batch"])
        joined = lookup_join(
            current_sales, latest_legal, [LOOKUP_KEY], "left", spread_by=self._order
        )
        return joined.filter(
            "NOT (legal_line <=> found_line AND legal_description <=> found)"
        ).withColumns(
            {
                "legal_description": col("found"),
                "legal_line": col("found_line"),
                "replaces": self._sales.address(),
            }
        )


class DescribedLinesStore:
    """A :class:`DescribedSalesStore` wrapper for lines with a ``line_id``.

    Stores the key of each current-layout sale with its latest legal line.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = ", ".join(
            f"{name} string" for name in (*LEGAL_KEY, "legal_description")
        )
        self._sales = DescribedSalesStore(spark, folder, "line_id bigint", schema)

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Ingest a batch of raw lines."""
        parsed = parse_lines(lines).select(
            "line_id", "layout", "is_complete", *LEGAL_KEY, "legal_description", "legal"
        )
        with ScratchFolder(lines.sparkSession, "lines"):
            relevant_lines = materialize(
                parsed.filter("layout = 'current' OR legal IS NOT NULL"), "parsed"
            )
            self._sales.add(batch_id, relevant_lines, lambda records: records)

    def compact(self) -> None:
        """Compact all batches, retaining the latest version of each sale and the latest legal line per key."""
        self._sales.compact()

    def read(self) -> DataFrame:
        """Return the latest version of each sale, with the ``batch`` that inserted it or last updated its description."""
        legal_line_id = "legal_line.line_id AS legal_line_id"
        return self._sales.read().selectExpr(
            "line_id", *LEGAL_KEY, legal_line_id, "legal_description", "batch"
        )
