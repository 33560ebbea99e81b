"""Crash-safe table storage.

A table is a folder of numbered Parquet parts, such as `00000003-2024-01-31`. Every write creates a
new part, which is committed only once Spark writes its `_SUCCESS` marker. Readers therefore never
see partial writes, nothing is overwritten or deleted, and no atomic rename is needed. A table
supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from careroster import filesystem

_PART_GLOB = "[0-9]" * 8 + "-*"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Part(NamedTuple):
    """A single write to a table. The label identifies its contents so a restart can skip it."""

    number: int
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> Part:
        number, label = path.rsplit("/", 1)[1].split("-", 1)
        return cls(int(number), label, path)


class StoredTable:
    """A sequence of parts, read either as an append-only table or as versioned snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def parts(self) -> list[Part]:
        """Return the committed parts, oldest first."""
        markers = filesystem.glob(self.spark, f"{self.path}/{_PART_GLOB}/_SUCCESS")
        return [Part.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def labels(self) -> list[str]:
        """Return the labels of the committed parts, oldest first."""
        return [part.label for part in self.parts()]

    def next_part(self, label: str) -> Part:
        """Return a new part numbered after all existing parts, including uncommitted ones."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        existing_paths = filesystem.glob(self.spark, f"{self.path}/{_PART_GLOB}")
        number = Part.at(existing_paths[-1]).number + 1 if existing_paths else 1
        return Part(number, label, f"{self.path}/{number:08d}-{label}")

    def write(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a new part and return a DataFrame that reads from it."""
        return self.write_part(df, self.next_part(label), partition_by)

    def write_part(
        self, df: DataFrame, part: Part, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` to a part from `next_part` and return a DataFrame that reads from it."""
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            part.path, partitionBy=list(partition_by)
        )
        return self.spark.read.schema(df.schema).parquet(part.path)

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the given parts, or all committed parts by default."""
        parts = self.parts() if parts is None else parts
        if not parts:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return self.spark.read.parquet(*(part.path for part in parts))

    def latest(self) -> DataFrame:
        """Read the latest committed part."""
        return self.read(self.parts()[-1:])


class KeyedTable:
    """A merge-on-read table with one row per key, where write cost scales with the rows changed.

    Each part holds changed rows, and reads keep the latest row per key, so upserts are idempotent.
    Once `compact_after` parts have accumulated, they are compacted into a single part, from which
    later reads start.
    """

    _COMPACTED = "compacted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._log = StoredTable(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after

    def labels(self) -> list[str]:
        """Return the labels of all committed upserts, oldest first."""
        return [label for label in self._log.labels() if label != self._COMPACTED]

    def upsert(
        self, changes: DataFrame, label: str, remove_if: str | None = None
    ) -> DataFrame:
        """Insert or replace one row per key, and return the changes as stored.

        Rows where the boolean column `remove_if` is true are tombstones that delete their key.
        """
        if len(self._live_parts()) >= self.compact_after:
            self._append(self.read(), self._COMPACTED)
        return self._append(changes, label, remove_if)

    def read(self, through: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just after the upsert labelled `through`.

        Later upserts are not visible in the returned DataFrame.
        """
        parts = self._live_parts(through)
        df = self._log.read(parts)
        if len(parts) > 1:
            value_columns = [column for column in df.columns if column not in self.keys]
            latest_row = max_by(struct(*value_columns), "_part").alias("_newest")
            df = df.groupBy(*self.keys).agg(latest_row).select(*self.keys, "_newest.*")
        return df.where(~col("_removed")).drop("_part", "_removed")

    def _append(
        self, df: DataFrame, label: str, remove_if: str | None = None
    ) -> DataFrame:
        if remove_if:
            df = df.withColumnRenamed(remove_if, "_removed")
        else:
            df = df.withColumn("_removed", lit(False))
        part = self._log.next_part(label)
        versioned_df = df.withColumn("_part", lit(part.number))
        return self._log.write_part(versioned_df, part).drop("_part", "_removed")

    def _live_parts(self, through: str | None = None) -> list[Part]:
        parts = self._log.parts()
        if through is not None:
            parts = parts[
                : max(i for i, part in enumerate(parts) if part.label == through) + 1
            ]
        start = max(
            (part.number for part in parts if part.label == self._COMPACTED), default=0
        )
        return [part for part in parts if part.number >= start]
