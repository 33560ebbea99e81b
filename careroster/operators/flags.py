"""Flag rejected roster rows. Rows are kept rather than dropped so rejections can be explained."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from careroster.functions.logic import any_of, is_true
from careroster.functions.text import is_blank, is_missing
from careroster.operators.schema import FLAG_COLUMN
from careroster.operators.skew import enrich_by_key
from careroster.profiles import Gate, Profile


def fails(gate: Gate | None) -> Column:
    """Return whether the gate rejects the row. Never null; every row passes if `gate` is None."""
    if gate is None:
        return lit(False)
    value = col(gate.column)
    failures = [value.like(pattern) for pattern in gate.not_like]
    if gate.like:
        failures.append(~any_of(value.like(pattern) for pattern in gate.like))
    if gate.one_of:
        failures.append(~value.isin(*gate.one_of))
    if gate.required:
        return any_of([is_missing(value), *failures])
    return value.isNotNull() & any_of(failures)


def fails_any_gate(profile: Profile) -> Column:
    """Return whether any of a facility's insurance or site gates rejects the row."""
    return any_of(map(fails, profile.gates))


def all_missing(columns: Sequence[str]) -> Column:
    """Return whether all of the columns are null or empty."""
    return ~any_of(~is_missing(column) for column in columns)


def flag_where(roster: DataFrame, condition: Column) -> DataFrame:
    """Flag rows where the condition is true, preserving existing flags. The flag is never null."""
    already_flagged = col(FLAG_COLUMN) if FLAG_COLUMN in roster.columns else lit(False)
    return roster.withColumn(FLAG_COLUMN, already_flagged | is_true(condition))


def flag_failing(roster: DataFrame, gate: Gate) -> DataFrame:
    """Flag the rows that an insurance or site gate rejects."""
    return flag_where(roster, fails(gate))


def flag_blank(roster: DataFrame, column: str) -> DataFrame:
    """Flag the rows whose value is null, empty or all spaces."""
    return flag_where(roster, is_blank(column))


def flag_listed(
    roster: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str = "row_id"
) -> DataFrame:
    """Flag rows whose key appears in a lookup table of any size. Null keys never match."""
    marked = enrich_by_key(
        roster, keys, [salt_by], lookups=[marker(lookup, keys, "_listed")]
    )
    return flag_where(marked, col("_listed")).drop("_listed")


def flag_duplicates(
    roster: DataFrame, keys: Sequence[str], order_by: str = "row_id"
) -> DataFrame:
    """Flag all but the first row per key, even if that row is flagged. Null keys compare equal."""
    enriched = enrich_by_key(
        roster, keys, [order_by], aggregates={"_first": F.min(order_by)}
    )
    return flag_where(enriched, col(order_by) > col("_first")).drop("_first")


def marker(lookup: DataFrame, keys: Sequence[str], marker_col: str) -> DataFrame:
    """Return the distinct keys with a constant true column to detect matches after a left join."""
    return lookup.select(*keys).distinct().withColumn(marker_col, lit(True))


def reset_flags(roster: DataFrame) -> DataFrame:
    """Clear every flag."""
    return roster.withColumn(FLAG_COLUMN, lit(False))


def filter_eligible(roster: DataFrame) -> DataFrame:
    """Return the rows that no rule has flagged."""
    return roster.where(~col(FLAG_COLUMN))
