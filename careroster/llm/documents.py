"""Expressions and joins shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a deduplication key from `doc_id` and a content hash. Keys sort by ID, nulls last."""
    return F.struct(
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("id"),
        xxhash64(text_or_empty(), *extra_cols).alias("content"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct expression as columns."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """Select one document for each `row` key in `keys_df` and repeat it `copies` times.

    Each task deduplicates its rows before the documents' only shuffle, so any number of duplicates
    is safe. `keys_df` grows with the corpus and is never broadcast.
    """
    key_cols = [unique_column_name(docs, name) for name in ("id", "content")]
    copies, row_num = (unique_column_name(docs, name) for name in ("copies", "number"))
    keys_df = keys_df.select("row.*", col("copies").cast("int")).toDF(*key_cols, copies)
    return (
        docs.withColumns(dict(zip(key_cols, [key["id"], key["content"]])))
        .withColumn(
            row_num, row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols))
        )
        .where(col(row_num) == 1)
        .join(keys_df.hint("merge"), key_cols)
        .withColumn(row_num, explode(array_repeat(lit(0), col(copies))))
        .drop(*key_cols, copies, row_num)
    )


def find_duplicate_keys(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each duplicated `key` with its row `count`, using map-side partial aggregation."""
    key_counts = df.groupBy("key").agg(count("*").alias("count"), *aggregates)
    return key_counts.where(col("count") > 1)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 12) / float(2**52)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without losing precision on large values."""
    return call_function("div", dividend.cast("long"), lit(divisor))
