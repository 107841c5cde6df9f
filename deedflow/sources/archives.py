"""Read release archives into DataFrames of lines and rejects.

An archive is a file ``folder/name.zip``. Its members are its ``.dat`` entries and those of ZIPs nested one level
deep. Unpacking produces one row per line, empty member and error, so lines, rejects and counts can all be derived
without unpacking again.

A small archive is read by one task. Large archives and large nested ZIPs are divided into splits across tasks.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from deedflow.scaling.joins import lookup_join
from deedflow.schema import LINE_ORIGIN_COLUMNS
from deedflow.settings import ARCHIVE_SPLIT_BYTES
from deedflow.sources.raw_files import (
    repartition_listing,
    iter_files,
    open_file,
    write_new_file,
)
from deedflow.sources.storage import (
    checkpoint_dataframe,
    qualify_path,
    new_scratch_path,
    materialize_with_cleanup,
    materialize,
)
from deedflow.sources.zip_reader import (
    BAD_ARCHIVE,
    BAD_ENCODING,
    BAD_ENTRY,
    Block,
    extract_inner_zips,
    read_archive,
)

REJECTS_SCHEMA = "source_path string, members_before int, reason string, entry_name string, detail string"

_LINES_PER_BATCH = 20_000
_BLOCK_SCHEMA = pa.schema(
    {
        "source_path": pa.string(),
        "piece": pa.int32(),
        "member_no": pa.int32(),
        "first_line_no": pa.int32(),
        "lines": pa.list_(pa.string()),
        "reason": pa.string(),
        "entry_name": pa.string(),
        "detail": pa.string(),
    }
)


def is_archive() -> Column:
    """Return a predicate for files to ingest: those directly under a folder that end in ``.zip`` (case-insensitive)."""
    return col("source_path").rlike(r"^[^/]*/[^/]*\.(?i:zip)\z")


def _is_corrupt() -> Column:
    return col("reason").isin(BAD_ARCHIVE, BAD_ENTRY)


def _read_split(split: dict[str, Any]) -> Iterator[Block]:
    extracted_paths = dict(split.get("lifted") or ())
    with ExitStack() as stack, open_file(split) as stream:

        def open_extracted(entry: int) -> pa.NativeFile | None:
            return (
                stack.enter_context(open_file({"location": extracted_paths[entry]}))
                if entry in extracted_paths
                else None
            )

        yield from read_archive(
            stream, stream.size(), split["piece"], split["pieces"], open_extracted
        )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_size = [], 0
    for split in iter_files(batches):
        for block in _read_split(split):
            rows.append((split["source_path"], split["piece"], *block))
            buffered_size += 1 + len(block.lines or ())
            if buffered_size >= _LINES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=_BLOCK_SCHEMA)
                rows, buffered_size = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_BLOCK_SCHEMA)


def _unpack_splits(splits_df: DataFrame) -> DataFrame:
    return (
        splits_df.mapInArrow(_read_blocks, from_arrow_schema(_BLOCK_SCHEMA))
        .selectExpr("*", "posexplode_outer(lines) AS (offset, line)")
        .withColumn("line_no", expr("first_line_no + offset"))
        .select(*LINE_ORIGIN_COLUMNS, "line", "reason", "entry_name", "detail", "piece")
    )


def unpack(
    files_df: DataFrame,
    *,
    keep: bool = False,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Unpack the archives in ``files_df``. Set ``keep`` to materialize a result that will be read more than once.

    ``parse`` replaces the ``line`` column with parsed columns. Its output is materialized instead of the raw lines.
    """
    spark = files_df.sparkSession
    archives_df = files_df.where(is_archive())
    is_large = (col("size_bytes") > ARCHIVE_SPLIT_BYTES.of(spark)).eqNullSafe(True)
    bytes_by_is_large = dict(archives_df.groupBy(is_large).sum("size_bytes").collect())
    source_col = "content" if "content" in files_df.columns else "location"

    def unpack_archives() -> DataFrame:
        small_df = archives_df.where(~is_large).selectExpr(
            "source_path", source_col, "0 AS piece", "1 AS pieces"
        )
        unpacked_df = _unpack_splits(
            small_df
            if source_col == "content"
            else repartition_listing(
                small_df, bytes_by_is_large.get(False, 0), source_col
            )
        )
        if True in bytes_by_is_large:
            large_df = archives_df.where(is_large).select(
                "source_path", "size_bytes", source_col
            )
            unpacked_df = unpacked_df.union(
                _unpack_splits(_plan_splits(large_df, bytes_by_is_large[True]))
            )
        return parse(unpacked_df) if parse else unpacked_df

    if True in bytes_by_is_large:
        return _merge_splits(
            materialize_with_cleanup(spark, "unpacked", unpack_archives)
        ).drop("piece")
    # Without materializing, the planner would estimate the unpacked lines to be as small as the file listing.
    keep = keep or parse or source_col == "location"
    return (
        materialize(unpack_archives(), "unpacked") if keep else unpack_archives()
    ).drop("piece")


def _plan_splits(archives_df: DataFrame, total_bytes: int) -> DataFrame:
    """Return one row per archive split, with the locations of the archive and its extracted nested ZIPs (``lifted``).

    Tasks can only share data through files, so archives held in a binary column and large nested ZIPs go to scratch storage.
    """
    spark = archives_df.sparkSession
    write_scratch_file = partial(
        write_new_file, qualify_path(spark, new_scratch_path(spark, "archives"))
    )

    def write_content_to_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = pa.array(
                [
                    write_scratch_file([content.as_buffer()])
                    for content in batch["content"]
                ],
                pa.string(),
            )
            yield batch.drop_columns("content").append_column("location", locations)

    def extract_nested_zips(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in iter_files(batches):
            with open_file(split) as stream:
                for entry, extracted_path in extract_inner_zips(
                    stream, split["piece"], split["pieces"], write_scratch_file
                ):
                    yield pa.record_batch(
                        {
                            "location": [split["location"]],
                            "entry": [entry],
                            "copy": [extracted_path],
                        }
                    )

    if "content" in archives_df.columns:
        listing_df = archives_df.mapInArrow(
            write_content_to_files,
            "source_path string, size_bytes bigint, location string",
        )
        archives_df = materialize(listing_df, "listing")
    split_counts_df = archives_df.withColumn(
        "pieces", expr(f"int(ceil(size_bytes / {ARCHIVE_SPLIT_BYTES.of(spark)}))")
    )
    splits_df = split_counts_df.withColumn(
        "piece", expr("explode(sequence(0, pieces - 1))")
    )
    repartitioned_df = repartition_listing(
        splits_df, total_bytes, "source_path", "piece"
    )
    extracted_df = materialize(
        repartitioned_df.mapInArrow(
            extract_nested_zips, "location string, entry bigint, copy string"
        ),
        "lifted",
    )
    extracted_paths_df = extracted_df.groupBy("location").agg(
        expr("map_from_entries(collect_list(struct(entry, copy))) AS lifted")
    )
    return repartition_listing(
        splits_df.join(extracted_paths_df, "location", "left"),
        total_bytes,
        "source_path",
        "piece",
    )


def _merge_splits(unpacked_df: DataFrame) -> DataFrame:
    """Renumber members across the splits of each archive, and drop all splits after the first corrupt one."""
    split_stats_df = unpacked_df.groupBy("source_path", "piece").agg(
        F.max("member_no").alias("members"), count_if(_is_corrupt()).alias("damage")
    )
    preceding_window = (
        Window.partitionBy("source_path")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = split_stats_df.select(
        "source_path",
        "piece",
        coalesce(F.sum("members").over(preceding_window), lit(0))
        .cast("int")
        .alias("members_before"),
        coalesce(F.sum("damage").over(preceding_window), lit(0)).alias("damage_before"),
    ).where("damage_before = 0")
    joined_df = lookup_join(
        unpacked_df,
        checkpoint_dataframe(offsets_df),
        ["source_path", "piece"],
        "inner",
        spread_by=LINE_ORIGIN_COLUMNS,
    )
    return joined_df.withColumn("member_no", expr("member_no + members_before")).select(
        *unpacked_df.columns
    )


def get_archive_lines(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per line: ``source_path``, ``member_no``, ``line_no``, and ``line`` (no newline) or its parsed columns."""
    return unpacked_df.where("line_no IS NOT NULL").drop(
        "reason", "entry_name", "detail"
    )


def get_archive_rejects(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per non-UTF-8 member and per corrupt archive, so that they can be downloaded again."""
    rejects_df = unpacked_df.where("reason IS NOT NULL")
    return rejects_df.selectExpr(
        "source_path",
        "member_no - 1 AS members_before",
        "reason",
        "entry_name",
        "detail",
    )


def build_file_inventory(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its status (ignored, damaged, partial or ok), size, and member and line counts."""
    status = (
        when(~is_archive(), "ignored")
        .when(bool_or(_is_corrupt()), "damaged")
        .when(bool_or(col("reason") == BAD_ENCODING), "partial")
        .otherwise("ok")
    )
    combined_df = files_df.select("source_path", "size_bytes").unionByName(
        unpack(files_df), allowMissingColumns=True
    )
    return combined_df.groupBy("source_path").agg(
        status.alias("status"),
        expr("max(size_bytes) AS size_bytes"),
        expr(
            "count(member_no) FILTER (WHERE reason IS NULL AND coalesce(line_no, 1) = 1) AS n_members"
        ),
        expr("count(line) AS n_lines"),
        expr("count_if(startswith(line, 'B;')) AS n_sale_lines"),
        expr("count_if(startswith(line, 'C;')) AS n_legal_lines"),
    )
