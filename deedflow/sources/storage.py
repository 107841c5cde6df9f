"""Utilities for the cluster's shared storage and the scratch space in its checkpoint folder.

Intermediate results are always written to shared storage rather than kept on executors, so they survive executor loss.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any, Self

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
# Everything that Spark's writers create in an output folder.
_OUTPUT_FILE_PATTERNS = (
    "part-*",
    ".part-*.crc",
    _SUCCESS_MARKER,
    f".{_SUCCESS_MARKER}.crc",
    "_temporary",
)
# Row groups of this size let multiple tasks read a single task's output in parallel.
_ROW_GROUP_BYTES = 16 << 20
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_active_scratch_folder: ContextVar[str | None] = ContextVar(
    "open_scratch_folder", default=None
)


def _resolve_hadoop_path(
    context: SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, resolved the same way as in Spark's readers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_path_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from query plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, pattern)
    return bool(file_system.globStatus(hadoop_path))


def overwrite_writer(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer whose ``save`` overwrites previous output at ``path`` and adds a ``_SUCCESS`` marker when done.

    Raises ``FileExistsError`` if the path contains anything other than Spark output files or ``partition_by`` folders.
    """
    context = rows.sparkSession.sparkContext
    file_system, hadoop_path = _resolve_hadoop_path(context, path)
    if file_system.exists(hadoop_path):
        allowed_patterns = (
            [*_OUTPUT_FILE_PATTERNS, f"{partition_by}=*"]
            if partition_by
            else _OUTPUT_FILE_PATTERNS
        )
        _, output_glob = _resolve_hadoop_path(
            context, f"{path}/{{{','.join(allowed_patterns)}}}"
        )
        if len(file_system.listStatus(hadoop_path)) > len(
            file_system.globStatus(output_glob)
        ):
            raise FileExistsError(
                f"{path} holds files that no earlier run wrote, so it is not replaced."
            )
    options = {"path": path, "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    writer = rows.write.mode("overwrite").options(**options)
    return writer.partitionBy(partition_by) if partition_by else writer


def list_completed_partitions(
    spark: SparkSession, root: str, *columns: str
) -> list[list[str]]:
    """Return the partition values of each ``root/column=value/...`` folder completed by :func:`overwrite_writer`."""
    partition_glob = "/".join(f"{column}=*" for column in columns)
    file_system, marker_glob = _resolve_hadoop_path(
        spark.sparkContext, f"{root}/{partition_glob}/{_SUCCESS_MARKER}"
    )
    paths = [
        marker.getPath().getParent().toString()
        for marker in file_system.globStatus(marker_glob) or ()
    ]
    return [
        [folder.partition("=")[2] for folder in path.split("/")[-len(columns) :]]
        for path in paths
    ]


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def report_metrics(
    spark: SparkSession, path: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a run's metrics and write them to a JSON file."""
    text = json.dumps(dict(metrics))
    log.info("%s: %s", path, text)
    write_text_file(spark, path, text + "\n")


@cache
def _create_app_folder(context: SparkContext, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent}/deedflow-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(context, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(
            configured_dir
            or _create_app_folder(context, f"file:{tempfile.gettempdir()}")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, scoped to the active :class:`ScratchFolder` or else the application."""
    parent = _active_scratch_folder.get() or _create_app_folder(
        spark.sparkContext, _get_checkpoint_folder(spark)
    )
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"


class ScratchFolder:
    """A temporary folder that can be deleted before the application exits.

    As a context manager, it holds every scratch table created in the ``with`` block and is deleted on exit.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._context = spark.sparkContext
        self._path = new_scratch_path(spark, label)

    def path_for(self, name: str) -> str:
        """Return the path of table ``name`` in this folder."""
        return f"{self._path}/{name}"

    def table(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` to this folder and return the stored table."""
        return write_table(rows, f"{self._path}/{name}")

    def release(self) -> None:
        """Delete the folder. Its tables must not be read afterwards."""
        file_system, hadoop_path = _resolve_hadoop_path(self._context, self._path)
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        self._outer = _active_scratch_folder.set(self._path)
        return self

    def __exit__(self, *_) -> None:
        _active_scratch_folder.reset(self._outer)
        self.release()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage. Use for results that are read more than once."""
    if _active_scratch_folder.get():
        # A Spark checkpoint is only cleaned up on garbage collection, so it would outlive the active scratch folder.
        return materialize(rows, "checkpoint")
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any previous output, and return the stored table."""
    overwrite_writer(rows, path).option("parquet.block.size", _ROW_GROUP_BYTES).save(
        format="parquet"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table. Unlike a checkpoint, it is splittable and supports column pruning."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics, observed during the write with no extra job."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        label,
    )
    return table, observation.get


def materialize_partitioned(
    rows: DataFrame,
    label: str,
    flag_columns: Sequence[str],
    within: ScratchFolder | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize_with_metrics`, but partition by ``flag_columns``, which each have two possible values.

    Filters on these columns then use partition pruning. If ``within`` is given, the table is deleted with that folder.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = within.path_for(label) if within else new_scratch_path(spark, label)
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    with _use_concurrent_writers(spark, 2 ** len(flag_columns)):
        overwrite_writer(rows, path).partitionBy(*flag_columns).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).save(format="parquet")
    return spark.read.schema(rows.schema).parquet(path), (
        observation.get if metrics else {}
    )


@contextmanager
def _use_concurrent_writers(spark: SparkSession, num_partitions: int) -> Iterator[None]:
    """Let each task write to ``num_partitions`` output partitions at once, avoiding the default sort by partition."""
    previous_limit = spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY, None)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, num_partitions + 1)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_MAX_CONCURRENT_WRITERS_KEY)
        else:
            spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, previous_limit)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, label)
    with ScratchFolder(spark, f"{label}-steps"):
        return write_table(build(), path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows to be empty."""
    return spark.createDataFrame([], schema).limit(0)
