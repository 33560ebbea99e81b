"""Parse delimited diagnosis columns into rows and arrays of codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from careroster.functions.codes import sorted_distinct, collect_sorted_set, split_codes
from careroster.functions.text import or_empty


def combine_columns(
    roster: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Concatenate code columns into one comma-separated column, treating nulls as empty."""
    return roster.withColumn(output_column, concat_ws(",", *map(or_empty, columns)))


def collapse_delimiters(df: DataFrame, column: str) -> DataFrame:
    """Replace consecutive commas in `column` with a single comma."""
    return df.withColumn(column, regexp_replace(column, ",{2,}", ","))


def normalize_codes(df: DataFrame, column: str, keep_empty: bool = False) -> DataFrame:
    """Replace `column` with an array of its distinct codes, sorted in byte order."""
    return df.withColumn(column, sorted_distinct(split_codes(column, keep_empty)))


def with_row_codes(roster: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the distinct codes in a row's code columns as the sorted array `codes`."""
    return normalize_codes(combine_columns(roster, columns, "codes"), "codes")


def explode_codes(
    df: DataFrame, column: str = "code", keep_empty: bool = False
) -> DataFrame:
    """Explode `column` to one row per code, keeping duplicates. Rows with no codes are dropped."""
    return df.withColumn(column, explode(split_codes(column, keep_empty)))


def unpivot_codes(
    roster: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot code columns to one row per roster row and distinct `code`.

    `mentions` is the code's occurrence count; `first_slot` and `last_slot` are 1-based positions in
    `columns`. Sorting each row's occurrences makes equal codes adjacent, so they can be counted
    within the row without a shuffle.
    """

    def extract_mentions(cell: Column, idx: Column) -> Column:
        slot = (idx + 1).alias("slot")
        return transform(
            split_codes(or_empty(cell)), lambda code: struct(code.alias("code"), slot)
        )

    def get_mention(idx: Column) -> Column:
        return get("mentions", idx)

    def is_group_boundary(idx: Column) -> Column:
        return ~get_mention(idx)["code"].eqNullSafe(get_mention(idx - 1)["code"])

    def summarize_group(end: Column, group_idx: Column) -> Column:
        start = get("borders", group_idx)
        return struct(
            get_mention(start)["code"].alias("code"),
            get_mention(start)["slot"].alias("first_slot"),
            (end - start).cast("bigint").alias("mentions"),
            get_mention(end - 1)["slot"].alias("last_slot"),
        )

    mentions = sort_array(flatten(transform(array(*columns), extract_mentions)))
    return (
        roster.select(*keys, mentions.alias("mentions"))
        .withColumn(
            "borders", F.filter(sequence(lit(0), size("mentions")), is_group_boundary)
        )
        .select(
            *keys,
            inline(transform(F.slice("borders", 2, size("borders")), summarize_group)),
        )
    )


def collect_distinct_codes(codes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each key's distinct `code` values into the sorted array `codes`.

    Rows are first deduplicated in a shuffle on key and code, so the task that builds an account's
    array receives each code once, however many entries the account has.
    """
    distinct_codes = codes.select(*keys, "code").distinct()
    return distinct_codes.groupBy(*keys).agg(collect_sorted_set("code").alias("codes"))


def collect_code_counts(codes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each key's codes and their occurrence counts into the sorted array `tally`.

    Storing counts accounts for duplicates without the array growing with the number of entries.
    """
    code_counts = codes.groupBy(*keys, "code").agg(count("*").alias("mentions"))
    return code_counts.groupBy(*keys).agg(
        collect_sorted_set(struct("code", "mentions")).alias("tally")
    )
