"""Parquet tables partitioned by batch ID, for incremental and streaming jobs.

Each batch is a ``batch=N`` partition that becomes visible to readers only once it is complete. An interrupted write
leaves the table unchanged, and rewriting a batch is idempotent. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct
from pyspark.sql.types import StructType

from deedflow.scaling.joins import fits_broadcast
from deedflow.sources.key_lookup import LOOKUP_KEY, get_lookup_write_options
from deedflow.sources.storage import (
    empty_dataframe,
    list_completed_partitions,
    estimate_input_bytes,
    overwrite_writer,
)

# Approximate on-disk size of one row group.
_SINGLE_FILE_MAX_BYTES = 2 << 20


@dataclass
class BatchTable:
    """A Parquet table with one partition per batch. Reads include the ``batch`` partition column.

    ``key`` is an optional string-valued SQL expression. It is stored as ``LOOKUP_KEY`` and each batch is sorted by it, so
    a :class:`KeyLookup` can skip most non-matching data. The secondary sort columns ``ties`` spread a hot key across files.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str | None = None
    ties: Sequence[str] = ()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of completed batches in ascending order, optionally only those less than ``before``."""
        batch_ids = sorted(
            int(batch_id)
            for (batch_id,) in list_completed_partitions(self.spark, self.path, "batch")
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def write(
        self, batch_id: int, df: DataFrame, drawn_from: DataFrame | None = None
    ) -> None:
        """Cast ``df`` to the table schema and write it as one batch. Missing columns are filled with null.

        A small batch is sorted into a single file, avoiding range sampling and a shuffle. Its size is estimated from all
        its inputs, or from ``drawn_from``, a stored table of which ``df`` is a subset.
        """
        source_cols = {name: name for name in df.columns}
        cast_exprs = [
            f"CAST({source_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(self.schema)
        ]
        output_df = df.selectExpr(*cast_exprs)
        if self.key:
            keyed_df = df.selectExpr(*cast_exprs, f"{self.key} AS {LOOKUP_KEY}")
            sort_cols = [LOOKUP_KEY, *self.ties]
            is_small = (
                estimate_input_bytes(df if drawn_from is None else drawn_from)
                <= _SINGLE_FILE_MAX_BYTES
            )
            output_df = (
                keyed_df.coalesce(1).sortWithinPartitions(sort_cols)
                if is_small
                else keyed_df.orderBy(sort_cols)
            )
        write_options = get_lookup_write_options(self.spark) if self.key else {}
        overwrite_writer(output_df, f"{self.path}/batch={batch_id}").options(
            **write_options
        ).save(format="parquet")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        schema = (
            self.schema
            + (f", {LOOKUP_KEY} string" if self.key else "")
            + ", batch bigint"
        )
        partition_paths = [
            f"{self.path}/batch={batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not partition_paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch without its ``batch`` column, for small tables where each batch is a full snapshot."""
        return self.read(self.batches(before)[-1:]).drop("batch")


class BatchLog:
    """A :class:`BatchTable` whose existing batches can be compacted into one.

    A lookup opens every batch and reads a page from each one that contains the key. After compaction, it opens the
    compacted batch instead of the batches it covers. Those remain in ``log``, so earlier versions can still be read.
    If they have columns that compaction drops, pass their full schema as ``log_schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str | None,
        tie_breakers: Sequence[str],
        log_schema: str = "",
    ) -> None:
        self.log = BatchTable(spark, path, log_schema or schema, key, tie_breakers)
        self._compacted = BatchTable(
            spark,
            f"{path}/compacted",
            f"{schema}, written_in bigint",
            key,
            tie_breakers,
        )

    def write(
        self, batch_id: int, df: DataFrame, drawn_from: DataFrame | None = None
    ) -> None:
        """Write a batch to the log. See :meth:`BatchTable.write`."""
        self.log.write(batch_id, df, drawn_from)

    def recent_batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of batches not covered by the latest compaction."""
        last_compacted_id = max(self._compacted.batches(before), default=-1)
        return [
            batch_id
            for batch_id in self.log.batches(before)
            if batch_id > last_compacted_id
        ]

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the rows of the latest compaction and all later batches, each with the ``batch`` that wrote it."""
        recent_df = self.log.read(self.recent_batches(before))
        if not (base_batch_ids := self._compacted.batches(before)[-1:]):
            return recent_df
        compacted_df = (
            self._compacted.read(base_batch_ids)
            .drop("batch")
            .withColumnRenamed("written_in", "batch")
        )
        return recent_df.unionByName(compacted_df, allowMissingColumns=True)

    def condense(
        self, build_snapshot: Callable[[], DataFrame], before: int | None = None
    ) -> None:
        """Write ``build_snapshot()`` as the compaction of all batches, or those below ``before``, if any are uncompacted."""
        if recent_ids := self.recent_batches(before):
            self._compacted.write(
                recent_ids[-1],
                build_snapshot().withColumnRenamed("batch", "written_in"),
            )


class MergeOnReadTable(BatchLog):
    """A table whose batches can supersede earlier rows, so an update writes only the changed rows.

    ``id_schema`` declares the columns of ``schema`` that identify a row within its batch. An updated row stores the
    :meth:`address` of the row it supersedes in its ``replaces`` column, and has the same ``key``. A batch without
    that column is insert-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        id_schema: str,
        key: str | None = None,
    ) -> None:
        self._ids = StructType.fromDDL(id_schema).names
        super().__init__(
            spark,
            path,
            schema,
            key,
            self._ids,
            f"{schema}, replaces struct<batch bigint, {id_schema}>",
        )

    def address(self) -> Column:
        """Return a struct of ``batch`` and the ID columns, which uniquely identifies a row read from the table."""
        return struct("batch", *self._ids)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows with their ``batch``, or the table state just prior to batch ``before``."""
        versions_df = self.versions(before)
        first_batch_ids = self.log.batches()[:1]
        delta_batch_ids = [
            batch_id
            for batch_id in self.recent_batches(before)
            if batch_id not in first_batch_ids
        ]
        if not delta_batch_ids:
            return versions_df
        superseded_df = (
            self.log.read(delta_batch_ids)
            .select("replaces")
            .filter("replaces.batch IS NOT NULL")
        )
        superseded_df = (
            broadcast(superseded_df) if fits_broadcast(superseded_df) else superseded_df
        )
        return versions_df.join(
            superseded_df, self.address() == col("replaces"), "left_anti"
        )

    def versions(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but may include superseded rows.

        To look up a few rows, it is cheaper to filter this result and keep the latest ``batch`` of each.
        """
        return super().versions(before).drop("replaces")

    def compact(self) -> None:
        """Rewrite the current rows as a single batch, so that readers no longer need to merge earlier updates.

        Run this between jobs, once the set of superseded rows is too large to broadcast.
        """
        self.condense(self.read)
