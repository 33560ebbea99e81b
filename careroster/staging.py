"""Staging tables for an operator's intermediate results, stored as Parquet in the shared folder.

Materializing a step truncates its lineage and also helps with hot keys: adaptive query execution
splits the skewed partitions of a join only if neither side comes directly from an aggregation. A
per-key aggregate is therefore always materialized before it is joined back to its source rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from careroster import filesystem
from careroster.workspace import resolve_output_folder

_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Once a step is written, its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 * 1024 * 1024),
}


class Scratch:
    """A new staging folder for one run. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession, job_name: str):
        self.spark = spark
        self._folder = resolve_output_folder(spark, job_name)
        self._numbers = count(1)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = filesystem.resolve_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self, name: str) -> str:
        """Return an unused path in the staging folder."""
        return f"{self._folder}/{next(self._numbers):02d}-{name}"

    def write(self, name: str, rows: DataFrame) -> str:
        """Materialize `rows` as Parquet and return the output path."""
        path = self.new_path(name)
        with settings(self.spark, _STEP_SETTINGS):
            rows.write.options(**_FILE_OPTIONS).parquet(path)
        return path

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and return a DataFrame that reads from the written files."""
        return self.spark.read.schema(rows.schema).parquet(self.write(name, rows))


def stored(name: str, rows: DataFrame) -> DataFrame:
    """Materialize a result in its own folder, retained for the lifetime of the shared folder."""
    return Scratch(rows.sparkSession, name).table(name, rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, without overriding any already set on the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
