"""List the files in download folders and copy files into them byte for byte.

A file listing has ``source_path`` (``folder/name``), ``size_bytes``, ``modified_at``, and either the bytes in
``content`` or a URI in ``location``. Tasks access files through Arrow file systems. Spark's ``binaryFile`` format is
unsuitable: it is read-only, skips empty files and names starting with ``_``, and fails at 2 GiB.
"""

import math
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.settings import ARCHIVE_SPLIT_BYTES, Setting
from deedflow.sources.storage import checkpoint_dataframe, qualify_path

_LISTING_SCHEMA = (
    "source_path string, size_bytes bigint, modified_at timestamp, location string"
)
_COPY_BUFFER_BYTES = 8 << 20

# In-progress copies are staged here, so a data folder never exposes a partially written file.
_STAGING_FOLDER = "_incoming"

# Escape folder names that are reserved or would allow path traversal.
_ESCAPED_FOLDER_NAMES = {
    "": "%",
    ".": "%2E",
    "..": "%2E%2E",
    _STAGING_FOLDER: "%5Fincoming",
}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Iterate over the rows in one partition of a file listing."""
    return (file for batch in batches for file in batch.to_pylist())


def open_file(file: dict[str, Any]) -> pa.NativeFile:
    """Open the file described by a listing row for random-access reads."""
    if "content" in file:
        return pa.BufferReader(file["content"])
    file_system, path = _resolve_filesystem(file["location"])
    return file_system.open_input_file(path)


def write_new_file(folder_uri: str, chunks: Iterable[bytes]) -> str:
    """Write a file and return its URI. The name is unique, so task attempts never write to the same file."""
    file_system, folder = _resolve_filesystem(folder_uri)
    name = uuid.uuid4().hex
    file_system.create_dir(folder)
    with file_system.open_output_stream(f"{folder}/{name}") as target:
        for chunk in chunks:
            target.write(chunk)
    return f"{folder_uri}/{name}"


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """List the files directly inside the given subfolders of ``root`` (all subfolders by default).

    The listing is checkpointed, so a retried task sees the same files.
    """
    uri = qualify_path(spark, root).rstrip("/")
    if folders is None:
        file_system, path = _resolve_filesystem(uri)
        children = file_system.get_file_info(fs.FileSelector(path))
        folders = [
            child.base_name
            for child in children
            if not child.is_file and child.base_name != _STAGING_FOLDER
        ]
    original_names = {
        escaped: original for original, escaped in _ESCAPED_FOLDER_NAMES.items()
    }

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(uri)
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            files = [
                {
                    "source_path": f"{original_names.get(folder, folder)}/{child.base_name}",
                    "size_bytes": child.size,
                    "modified_at": child.mtime,
                    "location": f"{uri}/{quote(folder)}/{quote(child.base_name)}",
                }
                for child in file_system.get_file_info(
                    fs.FileSelector(f"{path}/{folder}")
                )
                if child.is_file
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files)

    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    return checkpoint_dataframe(folders_df.mapInArrow(list_folders, _LISTING_SCHEMA))


def repartition_listing(
    files: DataFrame,
    total_bytes: int,
    *keys: str,
    task_bytes: Setting = ARCHIVE_SPLIT_BYTES,
) -> DataFrame:
    """Repartition a listing based on the total size of its files, since Spark only sees the size of the listing."""
    spark = files.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / task_bytes.of(spark)),
    )
    return files.repartition(num_partitions, *keys)


def copy_files(files: DataFrame, root: str) -> None:
    """Copy each file to ``root/source_path``, overwriting any existing copy. Paths must have exactly one slash."""
    uri = qualify_path(files.sparkSession, root).rstrip("/")
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(f"{path}/{_STAGING_FOLDER}")

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(uri)
        for batch in batches:
            for file in batch.to_pylist():
                folder, name = file["source_path"].split("/")
                folder = f"{path}/{_ESCAPED_FOLDER_NAMES.get(folder, folder)}"
                staging_path = f"{path}/{_STAGING_FOLDER}/{uuid.uuid4().hex}"
                with open_file(file) as source, file_system.open_output_stream(
                    staging_path
                ) as target:
                    shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)
                file_system.create_dir(folder)
                file_system.move(staging_path, f"{folder}/{name}")
            yield batch.select(["source_path"])

    if "content" in files.columns:
        files = files.select("source_path", "content")
    else:
        [(total_bytes,)] = files.agg(F.sum("size_bytes")).collect()
        files = repartition_listing(files, total_bytes or 0, "source_path")
    files.mapInArrow(copy_partition, "source_path string").write.format("noop").mode(
        "append"
    ).save()
