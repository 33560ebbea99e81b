"""Column updates that preserve all rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    struct,
    try_element_at,
    when,
)

from careroster.operators.frames import is_broadcastable, left_join
from careroster.operators.skew import enrich_by_key


def update_where(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Update rows where the condition is true; rows where it is false or null are unchanged.

    All expressions are evaluated against the original row. New columns are null on the other rows.
    """
    return df.withColumns(
        {
            name: when(condition, value).otherwise(
                col(name) if name in df.columns else None
            )
            for name, value in assignments.items()
        }
    )


def apply_value_mapping(
    df: DataFrame, source: str, target: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Set `target` to the mapped value of `source`, leaving it unchanged for unmapped values."""
    map_column = create_map(*(lit(text) for pair in mapping.items() for text in pair))
    mapped = try_element_at(map_column, col(source))
    return update_where(df, {target: mapped}, mapped.isNotNull())


def update_from_lookup(
    roster: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str = "row_id"
) -> DataFrame:
    """Update roster rows with the non-key columns of the matching lookup row.

    The lookup must have one row per key. A matched null overwrites; unmatched rows are unchanged.
    A lookup that is too large to broadcast is joined with hot keys salted by `salt_by`.
    """
    value_columns = [column for column in lookup.columns if column not in keys]
    updates = lookup.select(*keys, struct(*value_columns).alias("_match"))
    if is_broadcastable(updates):
        joined = left_join(roster, broadcast(updates), keys)
    else:
        joined = enrich_by_key(roster, keys, [salt_by], lookups=[updates])
    match = col("_match")
    updated = update_where(
        joined, {name: match[name] for name in value_columns}, match.isNotNull()
    )
    return updated.drop("_match")
