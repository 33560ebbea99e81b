"""Expressions for diagnosis codes. Code lists remain arrays until formatted for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    collect_set,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring,
    upper,
    when,
)

from careroster.functions.text import empty_to_null

CATEGORY_LENGTH = 3
LIST_SEPARATOR = ", "


def split_codes(cell: Column | str, keep_empty: bool = False) -> Column:
    """Split a comma-separated string into an array of codes, removing all spaces.

    Empty elements caused by extra commas are dropped unless `keep_empty` is set.
    """
    without_spaces = replace(cell, lit(" "))
    if keep_empty:
        return split(empty_to_null(without_spaces), ",")
    return array_remove(split(without_spaces, ","), "")


def sorted_distinct(codes: Column | str) -> Column:
    """Deduplicate an array of codes and sort it in byte order."""
    return sort_array(array_distinct(codes))


def collect_sorted_set(code: Column | str) -> Column:
    """Aggregate a group's distinct non-null codes into an array in byte order."""
    return sort_array(collect_set(code))


def code_count(codes: Column | str) -> Column:
    """Return the number of codes in an array, or 0 if it is null."""
    return coalesce(array_size(codes), lit(0)).cast("bigint")


def format_codes(codes: Column | str) -> Column:
    """Format an array of codes as a string such as `E11.9, I10`, or null if it is empty."""
    return when(array_size(codes) > 0, array_join(codes, LIST_SEPARATOR))


def formatted_codes_length(code: Column) -> Column:
    """Compute the length of the `format_codes` output for a group's non-null codes."""
    return F.sum(length(code) + len(LIST_SEPARATOR)) - len(LIST_SEPARATOR)


def category(code: Column | str) -> Column:
    """Return the ICD category of a code, such as `E11` for `E11.9`."""
    return substring(code, 1, CATEGORY_LENGTH)


def loose_code(code: Column | str) -> Column:
    """Normalize a code by keeping only ASCII letters and digits and converting to uppercase."""
    return upper(regexp_replace(code, "[^A-Za-z0-9]+", ""))
