"""Run NumPy code over a text column on the executors, in batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from careroster import filesystem
from careroster.llm.documents import text_or_empty
from careroster.workspace import resolve_output_folder

SLICE_BYTES = 1024 * 1024
_ARCHIVE = "careroster-workers.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = filesystem.qualified(
        spark, f"{resolve_output_folder(spark, 'library')}/{_ARCHIVE}"
    )
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(path)


def map_text_batches(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    *extra_columns: Column | str,
) -> Column:
    """Apply `func` as an Arrow UDF to batches of `text` and `extra_columns`.

    Null text is passed as an empty string.
    """
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _slice_batch(
                *(batch if isinstance(batch, tuple) else [batch])
            ):
                yield func(*columns)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it during filter pushdown.
    batch_udf = arrow_udf(apply, result_type).asNondeterministic()
    return batch_udf(_valid_utf8_text(), *extra_columns)


def document_frequencies(
    docs: DataFrame, extract_features: Callable[[pa.Array], np.ndarray], width: int
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each of `width` features and the total document count.

    `extract_features` returns the distinct feature indices of each text in a batch, concatenated.
    """
    ship_library(docs.sparkSession)

    def count_partition(batches):
        counts = np.zeros(width + 1, np.int64)
        for batch in batches:
            counts[width] += batch.num_rows
            for (texts,) in _slice_batch(batch.column(0)):
                counts[:width] += np.bincount(extract_features(texts), minlength=width)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": nonzero_indices, "count": counts[nonzero_indices]}
        )

    partition_counts = docs.select(_valid_utf8_text().alias("text")).mapInArrow(
        count_partition, "feature long, count long"
    )
    feature_counts = (
        partition_counts.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(width + 1, np.int64)
    totals[feature_counts["feature"].to_numpy()] = feature_counts["count"].to_numpy()
    return totals[:width], int(totals[width])


def inverse_document_frequency(frequencies: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute smoothed IDF weights. A feature present in every document has weight 1."""
    return 1 + np.log((1 + num_docs) / (1 + frequencies))


def to_arrow_data_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL type or schema to an Arrow type. Requires an active SparkSession."""
    return to_arrow_type(DataType.fromDDL(ddl))


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _slice_batch(texts: pa.Array, *extra_columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split a batch into slices holding about `SLICE_BYTES` of text, or one oversized text."""
    if not len(texts):
        return
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        yield [column[start:stop] for column in (texts, *extra_columns)]
