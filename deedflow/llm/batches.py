"""Helpers for passing text to Python workers in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deedflow.llm.words import BLOCK_BYTES, iter_text_blocks

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB unless the session already configures a size.

    Spark's default suits short rows. With documents, both the JVM and Python hold several copies of batches that are
    tens of megabytes each, off-heap and in every worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def map_text_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``df`` in blocks containing roughly ``block_bytes`` of ``text`` each."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], block_bytes):
                yield from func(batch[block])

    set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)
