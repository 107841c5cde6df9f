"""Read CSV files in parallel as complete records, even when quoted fields contain line breaks.

Spark's built-in reader either splits at every line break or reads each file in a single task. This reader first
determines whether each split starts inside quotes: tasks compute each split's effect on the quote state, usually from
its last few lines, and a window function propagates that state through the file. Records are never shuffled.
"""

import io
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, explode, lit, rtrim, sequence, when

from deedflow.settings import CSV_SPLIT_BYTES
from deedflow.sources.csv_reader import ends_in_quotes, read_records
from deedflow.sources.raw_files import repartition_listing, iter_files, open_file

_GZIP_SUFFIX = ".gz"
_END_OF_FILE = 2**63 - 1


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path`` and ``line``, a complete record without its trailing LF or CRLF. Empty lines are skipped.

    Files must be UTF-8, with or without a byte-order mark. Each ``.gz`` file is read by a single task.
    """
    split_bytes = CSV_SPLIT_BYTES.of(spark)
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS location", "length")
    )
    [(total_bytes, max_file_bytes)] = files.selectExpr(
        "coalesce(sum(length), 0)", "coalesce(max(length), 0)"
    ).collect()
    last_byte = when(col("location").endswith(_GZIP_SUFFIX), 0).otherwise(
        col("length") - 1
    )
    next_start = col("start") + split_bytes
    splits = files.withColumn(
        "start", explode(sequence(lit(0), last_byte, lit(split_bytes)))
    ).select(
        "location",
        "start",
        when(next_start <= last_byte, next_start).otherwise(_END_OF_FILE).alias("stop"),
    )

    def repartition_splits(splits: DataFrame) -> DataFrame:
        return repartition_listing(
            splits, total_bytes, "location", "start", task_bytes=CSV_SPLIT_BYTES
        )

    if max_file_bytes > split_bytes:
        splits = _with_quote_state(repartition_splits(splits), split_bytes)
    else:
        splits = splits.withColumn("quoted", lit(False))
    records = repartition_splits(splits).mapInArrow(
        _read_splits, "file_path string, record binary"
    )
    line = rtrim(col("record").cast("string"), lit("\r\n"))
    return records.select("file_path", line.alias("line")).filter("line <> ''")


def _open(split: dict[str, Any]) -> BinaryIO:
    file = open_file(split)
    is_compressed = split["location"].endswith(_GZIP_SUFFIX)
    return io.BufferedReader(
        pa.CompressedInputStream(file, "gzip") if is_compressed else file
    )


def _with_quote_state(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Add a ``quoted`` column indicating whether each split starts inside quotes."""

    def scan_previous_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in iter_files(batches):
            with _open(split) as file:
                if_outside, if_inside = ends_in_quotes(
                    file, max(split["start"] - split_bytes, 0), split["start"]
                )
            yield pa.RecordBatch.from_pylist(
                [split | {"flips": if_outside, "settles": if_outside == if_inside}]
            )

    transitions = splits.mapInArrow(
        scan_previous_splits, f"{splits.schema.toDDL()}, flips boolean, settles boolean"
    )
    segment_id = count_if("settles").over(
        Window.partitionBy("location").orderBy("start")
    )
    flip_count = count_if("flips").over(
        Window.partitionBy("location", "stretch").orderBy("start")
    )
    return transitions.withColumn("stretch", segment_id).select(
        *splits.columns, (flip_count % 2 == 1).alias("quoted")
    )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in iter_files(batches):
        with _open(split) as file:
            for records in read_records(
                file, split["start"], split["stop"], split["quoted"]
            ):
                yield pa.record_batch(
                    {
                        "file_path": pa.repeat(split["location"], len(records)),
                        "record": records,
                    }
                )
