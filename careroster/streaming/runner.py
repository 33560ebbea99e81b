"""Helpers for reading input tables as streams and writing streams to stored tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from careroster import filesystem
from careroster.sources.deliveries import DELIVERIES_TABLE, watch_delivery_folder
from careroster.sources.storage import KeyedTable
from careroster.sources.tables import InputFolder, Source, Tables

MAINTENANCE_INTERVAL_SECONDS = 60

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STRICT_DISTRIBUTION_SETTING = (
    "spark.sql.streaming.statefulOperator.useStrictDistribution"
)
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options for a streaming query.

    Attributes:
        files_per_batch: Maximum number of new files per input in each micro-batch.
        poll_every: Trigger interval, such as `1 minute`, for polling new files until the job is
            stopped. If unset, the job processes the available files and exits.
    """

    files_per_batch: int = 10_000
    poll_every: str | None = None


class InputStreams(InputFolder):
    """An input folder's tables as streams. New rows arrive as new files in a table's folder."""

    def __init__(self, spark: SparkSession, path: str, pace: StreamOptions):
        super().__init__(spark, path)
        self.pace = pace

    def _open(self, name: str) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.pace.files_per_batch
        )
        # By default, Spark ignores a file that is a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if name == DELIVERIES_TABLE and self.has_loose_files():
            return watch_delivery_folder(reader, f"{self.path}/{name}")
        schema = self.spark.read.parquet(f"{self.path}/{name}.parquet").schema
        # A glob pattern lets the path match either a single file or a folder.
        return reader.schema(schema).parquet(f"{self.path}/{{{name}.parquet}}")


def open_streams(spark: SparkSession, source: Source, pace: StreamOptions) -> Tables:
    """Open a folder's tables as streams. In a mapping, growing tables must already be streams."""
    return (
        source
        if isinstance(source, Mapping)
        else InputStreams(spark, str(source), pace)
    )


def partition_for_state(
    stream: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Repartition the stream checkpointed in `folder` by a subset of its state keys.

    Run the result with `partitioned=True`. Rows can then be exploded before the stateful operator
    without another shuffle. Spark no longer enforces the state's partitioning, so `keys` must
    never change for a checkpoint, and the partition count is read from that checkpoint. If the
    state uses Spark's strict distribution, the stream is returned unchanged.
    """
    spark = stream.sparkSession
    offset_files = filesystem.glob(spark, f"{folder}/checkpoint/offsets/[0-9]*")
    if offset_files:
        conf = (
            spark.read.json(offset_files[-1], "conf map<string, string>")
            .dropna()
            .first()
            .conf
        )
    else:
        conf = {
            _SHUFFLE_PARTITIONS_SETTING: spark.conf.get(_SHUFFLE_PARTITIONS_SETTING),
            _STRICT_DISTRIBUTION_SETTING: spark.conf.get(
                _STRICT_DISTRIBUTION_SETTING, "false"
            ),
        }
    if conf[_STRICT_DISTRIBUTION_SETTING] == "true":
        return stream
    return stream.repartition(int(conf[_SHUFFLE_PARTITIONS_SETTING]), *keys)


def run_stream(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, str], object],
    pace: StreamOptions,
    now_and_then: Callable[[], object] = lambda: None,
    *,
    partitioned: bool = False,
) -> None:
    """Pass each micro-batch of new or changed rows to `write_batch`, with a unique label.

    Progress is tracked in `<folder>/checkpoint`. On restart, an uncommitted batch is replayed with
    the same label and rows, so `write_batch` must be idempotent. `now_and_then` is called every
    `MAINTENANCE_INTERVAL_SECONDS` while the stream runs, and once after it ends. With
    `partitioned`, the state store uses the partitioning from `partition_for_state`.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"batch-{batch_id}"))
    )
    if pace.poll_every:
        writer = writer.trigger(processingTime=pace.poll_every)
    else:
        writer = writer.trigger(availableNow=True)
    with _QUERY_START_LOCK, _use_rocksdb_state_store(stream.sparkSession, partitioned):
        query = writer.start()
    try:
        while not query.awaitTermination(MAINTENANCE_INTERVAL_SECONDS):
            now_and_then()
    finally:
        query.stop()
    now_and_then()


def upsert_stream(
    changes: DataFrame,
    folder: str,
    keys: Sequence[str],
    pace: StreamOptions,
    *,
    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    remove_if: str | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Upsert a streaming aggregate into the keyed table `<folder>/table`, and return that table.

    `finish` transforms each batch of changed rows before the upsert. See `KeyedTable` for
    `remove_if` and `run_stream` for `partitioned`.
    """
    table = KeyedTable(changes.sparkSession, f"{folder}/table", keys)
    run_stream(
        changes,
        folder,
        lambda batch, label: table.upsert(finish(batch), label, remove_if),
        pace,
        partitioned=partitioned,
    )
    return table.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession, partitioned: bool) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, without overriding session settings."""
    defaults = _STATE_SETTINGS | (
        {_STRICT_DISTRIBUTION_SETTING: "false"} if partitioned else {}
    )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
