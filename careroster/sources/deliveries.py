"""Read delivered CSV files as one row per file, with the full text in `content`.

An input folder uses one of two layouts:

* individual files at `csv_files/<facility>/<kind>/<file_id>_<name>`, where a lower ID means an
  earlier delivery and the file's modification time is the time it was received;
* a compacted `csv_files.parquet` table, which avoids storing millions of small files.

Individual files are listed and read on the executors using Arrow file systems, because Spark's
built-in file source would hold the entire listing in one process and skip empty files. Listings
and contents are passed to Spark in small batches, and large files are read in chunks, so Python
worker memory stays low regardless of file count or size.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    sequence,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from careroster import filesystem
from careroster.operators.deliveries import validate_file_numbers
from careroster.operators.frames import inline_table
from careroster.workspace import checkpoint_frame

DELIVERIES_TABLE = "csv_files"
TASK_BYTES = 16 * 1024 * 1024

# A Python worker flushes a batch after listing this many files or reading this many bytes.
BATCH_ENTRIES = 1_000
BATCH_BYTES = 256 * 1024

# Larger files are read in chunks of this size, which Spark reassembles in a shuffle.
CHUNK_BYTES = 1024 * 1024

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DELIVERY_PATH_PATTERN = r"([^/]+)/([^/]+)/(-?[0-9]+|)_?([^/]*)\z"


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the individual delivery files in a folder.

    Files are listed eagerly, but only those that pass the job's filters are opened. The result has
    the compacted table's columns, plus `length` and any file ID validation error in `fault`.
    """
    uri = quote(filesystem.qualified(spark, folder), safe=":/@").replace(
        "s3a://", "s3://"
    )
    subfolders = [
        {"folder": "/".join(path.split("/")[-2:])}
        for path in filesystem.glob(spark, f"{folder}/*/*", only_folders=True)
    ]
    listing_df = inline_table(spark, subfolders, "folder string").mapInArrow(
        make_file_lister(uri), "path string, modified bigint, length bigint"
    )
    listing_df = checkpoint_frame(
        listing_df.withColumn("modificationTime", timestamp_millis("modified"))
    )
    length = col("length")
    is_large = length > CHUNK_BYTES
    total_bytes, large_file_bytes = listing_df.agg(
        F.sum(length), F.sum(when(is_large, length))
    ).first()
    files_df = checkpoint_frame(
        _repartition_by_path(
            validate_file_numbers(_with_file_metadata(listing_df)), total_bytes or 0
        )
    )
    read_udf = arrow_udf(make_file_reader(uri), "binary")
    contents_df = files_df.withColumn("content", read_udf("path"))
    if large_file_bytes:
        large_files_df = _read_in_chunks(
            files_df.where(is_large), large_file_bytes, uri
        )
        contents_df = contents_df.where(~is_large).unionByName(large_files_df)
    return contents_df.withColumn("content", col("content").cast("string")).drop(
        "path", "modified"
    )


def make_file_lister(
    uri: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return an executor-side function that lists the files in each `folder` under `uri`.

    Arrow materializes a folder's entire listing, so local or mounted folders use `os.scandir`.
    """

    def scan_folder(fs: FileSystem, folder: str) -> Iterator[tuple[str, int, int]]:
        hidden_prefixes = (".", "_")
        if isinstance(fs, LocalFileSystem):
            with os.scandir(folder) as entries:
                for entry in entries:
                    if not entry.name.startswith(hidden_prefixes) and entry.is_file():
                        with suppress(FileNotFoundError):
                            yield entry.name, entry.stat().st_mtime_ns, entry.stat().st_size
        else:
            for entry in fs.get_file_info(FileSelector(folder)):
                if entry.is_file and not entry.base_name.startswith(hidden_prefixes):
                    yield entry.base_name, entry.mtime_ns, entry.size

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        files = (
            {
                "path": f"{subfolder}/{name}",
                "modified": mtime_ns // 1_000_000,
                "length": length,
            }
            for batch in batches
            for subfolder in batch["folder"].to_pylist()
            for name, mtime_ns, length in scan_folder(fs, f"{root}/{subfolder}")
        )
        while file_batch := list(islice(files, BATCH_ENTRIES)):
            yield pa.RecordBatch.from_pylist(file_batch)

    return list_files


def make_file_reader(uri: str) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Return an executor-side function that reads the full content of each path under `uri`."""

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = FileSystem.from_uri(uri)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for path in paths:
                with fs.open_input_stream(
                    f"{root}/{path.as_py()}", compression=None
                ) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
            if contents:
                yield pa.array(contents, pa.binary())

    return read_files


def make_chunk_reader(
    uri: str,
) -> Callable[[Iterator[tuple[pa.Array, ...]]], Iterator[pa.Array]]:
    """Return an executor-side function that reads one chunk per (path, offset, size).

    A null size reads to the end of the file.
    """

    def read_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        fs, root = FileSystem.from_uri(uri)
        for columns in batches:
            for path, offset, size in zip(*columns):
                with fs.open_input_file(f"{root}/{path.as_py()}") as file:
                    file.seek(offset.as_py())
                    yield pa.array([file.read(size.as_py())], pa.binary())

    return read_chunks


def watch_delivery_folder(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream individual delivery files as they arrive in a folder. Spark skips empty files."""
    files_df = (
        reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(f"{folder}/*/*")
    )
    return (
        _with_file_metadata(files_df)
        .withColumn("content", col("content").cast("string"))
        .drop("path")
    )


def _repartition_by_path(df: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition by `path`, scaling the partition count with `total_bytes`."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(total_bytes / TASK_BYTES)), "path")


def _read_in_chunks(files_df: DataFrame, total_bytes: int, uri: str) -> DataFrame:
    """Add `content` by reading in chunks, so no Python worker holds an entire file in memory."""
    offset = col("start")
    length = col("length")
    chunk_size = lit(CHUNK_BYTES)
    offsets_df = files_df.withColumn(
        "start", explode(sequence(lit(0), length - 1, chunk_size))
    )
    read_udf = arrow_udf(make_chunk_reader(uri), "binary")
    # The last chunk has a null size, so a file that grew after being listed is not truncated.
    chunks_df = offsets_df.withColumn(
        "piece",
        read_udf("path", offset, when(offset + chunk_size < length, chunk_size)),
    )
    content = expr("listagg(piece) WITHIN GROUP (ORDER BY start)")
    return (
        _repartition_by_path(chunks_df, total_bytes)
        .groupBy(*files_df.columns)
        .agg(content.alias("content"))
    )


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Derive the compacted table's metadata columns from each file's path and modification time."""
    facility, kind, file_id, file_name = (
        regexp_extract("path", _DELIVERY_PATH_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return files_df.select(
        file_id.try_cast("bigint").alias("file_id"),
        facility.alias("facility"),
        kind.alias("kind"),
        file_name.alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "*",
    ).drop("modificationTime")
