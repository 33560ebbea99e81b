"""Match diagnosis codes to care programs and monitoring devices.

Matching is exact: code list entries are never normalized, and prefixes do not match.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    from_json,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, StringType

from careroster.functions.codes import code_count, collect_sorted_set
from careroster.functions.logic import is_true
from careroster.operators.frames import (
    broadcast_if_small,
    left_join,
    alias_columns,
    union_all,
)
from careroster.operators.updates import apply_value_mapping, update_where

INLINE_ENTRIES = 5_000

MONITORING_REASON = "Monitoring Physiological Data"

# What each monitoring device measures.
DEVICE_TO_DATA_POINT = {
    "Blood Pressure Monitor": "Blood Pressure",
    "Glucose Meter": "Blood Glucose",
    "Pulse Oximeter": "Oxygen Saturation",
}

# The device for each measurement. Includes a misspelling known to occur in the rule lists.
DATA_POINT_TO_DEVICE = {
    "Blood Pressure": "Blood Pressure Monitor",
    "Blood Glucose": "Glucose Meter",
    "Oxygen Saturation": "Pulse Oximeter",
    "Oxygen Satuation": "Pulse Oximeter",
}


@dataclass(frozen=True)
class Program:
    """A care program and its associated column names.

    Attributes:
        codes_needed: Minimum number of distinct matching codes a patient needs to qualify.
        marker: Column indicating whether a code is on the program's list.
        codes, count: Columns holding the array of a patient's matching codes and its size.
        label: Column holding the program name if the patient qualifies, otherwise null.
    """

    name: str
    codes_needed: int
    marker: str
    codes: str
    count: str
    label: str

    def is_met(self) -> Column:
        """Return whether the row has enough matching codes to qualify. Never null."""
        return code_count(self.codes) >= self.codes_needed


CCM = Program("CCM", 2, "is_ccm", "ccm_codes", "ccm_count", "ccm_qualified")
RPM = Program("RPM", 1, "is_rpm", "rpm_codes", "rpm_count", "rpm_qualified")
PROGRAMS = (CCM, RPM)


@dataclass(frozen=True)
class CodeLists:
    """Deduplicated code lists for each program.

    Attributes:
        ccm: Chronic condition codes that apply to all facilities, as `code`.
        rpm: Monitoring codes per facility, as `facility` and `code`. After
            `with_earliest_rule` it also has a `rule` column, which propagates to every match.
    """

    ccm: DataFrame
    rpm: DataFrame

    @property
    def has_rules(self) -> bool:
        return "rule" in self.rpm.columns


def explode_programs(get_columns: Callable[[Program], Mapping[str, Column]]) -> Column:
    """Generate one row per program, with its name in `program` and the given columns."""
    structs = (
        struct(lit(program.name).alias("program"), *alias_columns(get_columns(program)))
        for program in PROGRAMS
    )
    return inline(array(*structs))


def resolve_device_rules(
    device_rules: DataFrame, data_point_facilities: Collection[str] = ()
) -> DataFrame:
    """Return device rules as `facility`, `code`, `rule_row_id`, `rpm_device` and `rpm_data_point`.

    Rules specify a device, from which the data point is derived; for `data_point_facilities` the
    mapping is reversed. An unrecognized value leaves the derived column null.
    """

    def resolve_rules(
        condition: Column,
        source_col: str,
        target_col: str,
        derived_col: str,
        mapping: Mapping,
    ):
        value = (
            col(source_col)
            if source_col in device_rules.columns
            else lit(None).cast("string")
        )
        rules = device_rules.where(condition).select(
            "facility",
            col("diagnoses").alias("code"),
            col("row_id").alias("rule_row_id"),
            value.alias(target_col),
        )
        return apply_value_mapping(rules, target_col, derived_col, mapping)

    uses_data_point = col("facility").isin(*data_point_facilities)
    rules = resolve_rules(
        ~uses_data_point,
        "devices",
        "rpm_device",
        "rpm_data_point",
        DEVICE_TO_DATA_POINT,
    )
    if not data_point_facilities:
        return rules
    return rules.unionByName(
        resolve_rules(
            uses_data_point,
            "data_point",
            "rpm_data_point",
            "rpm_device",
            DATA_POINT_TO_DEVICE,
        )
    )


def with_earliest_rule(rpm: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the earliest resolved rule for each monitoring code as the struct column `rule`.

    `rule_row_id` is the first struct field, so the minimum struct is the earliest rule.
    """
    rule = struct("rule_row_id", "code", "rpm_device", "rpm_data_point")
    earliest_rules = rules.groupBy("facility", "code").agg(F.min(rule).alias("rule"))
    return rpm.join(earliest_rules, ["facility", "code"], "left")


def filter_listed_codes(codes: DataFrame, code_list: DataFrame) -> DataFrame:
    """Keep rows whose `code` is in `code_list`, also matching on `facility` if the list has it."""
    join_keys = [
        column for column in ("facility", "code") if column in code_list.columns
    ]
    return codes.join(broadcast_if_small(code_list), join_keys, "left_semi")


def mark_listed(
    codes: DataFrame, code_list: DataFrame, marker: str, on: str = "code"
) -> DataFrame:
    """Left join `code_list` and add a `marker` column indicating whether `on` matched."""
    join_keys = [column for column in ("facility", on) if column in code_list.columns]
    lookup = broadcast_if_small(code_list.withColumn(marker, lit(True)))
    return codes.join(lookup, join_keys, "left").withColumn(marker, is_true(marker))


def mark_programs(codes: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Add `is_ccm`, `is_rpm` and, if available, `rule` to rows with a `facility` and `code`."""
    return mark_listed(
        mark_listed(codes, code_lists.ccm, CCM.marker), code_lists.rpm, RPM.marker
    )


def filter_program_codes(codes: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Apply `mark_programs` and keep the rows whose code matches at least one program."""
    return mark_programs(codes, code_lists).where(col(CCM.marker) | col(RPM.marker))


def collect_matches(
    marked: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate marked codes into sorted `ccm_codes` and `rpm_codes` arrays, plus any `rule`.

    Array sizes are bounded by the code lists, and rows are partially aggregated before the shuffle.
    """
    aggregates = {
        program.codes: collect_sorted_set(when(col(program.marker), col("code")))
        for program in PROGRAMS
    }
    if "rule" in marked.columns:
        aggregates["rule"] = F.min("rule")
    return marked.groupBy(*keys).agg(*alias_columns(aggregates), *extra_aggs)


def match_codes(
    codes: DataFrame,
    code_lists: CodeLists,
    keys: Sequence[str],
    *,
    all_codes: bool = False,
) -> DataFrame:
    """Aggregate one row per `code` into one row of matches for each key with a listed code.

    Unlisted codes are dropped before the shuffle. With `all_codes`, they are kept in an extra
    `codes` array, and rows are first deduplicated by key and code to avoid skew on hot accounts.
    """
    if not all_codes:
        return collect_matches(filter_program_codes(codes, code_lists), keys)
    deduped = codes.select(*dict.fromkeys(["facility", *keys]), "code").distinct()
    return collect_matches(
        mark_programs(deduped, code_lists),
        keys,
        collect_sorted_set("code").alias("codes"),
    )


def match_row_codes(
    roster: DataFrame, code_lists: CodeLists, facility: str
) -> DataFrame:
    """Add the program matches for each roster row's sorted `codes` array.

    Lists with up to `INLINE_ENTRIES` entries in total are inlined as literals to avoid a shuffle.
    Larger ones are joined to the exploded codes, and the matches are joined back on `row_id`.
    """
    combined = union_all(
        [code_lists.ccm, code_lists.rpm.where(col("facility") == facility)]
    )
    entries = combined.limit(INLINE_ENTRIES + 1).collect()
    if len(entries) > INLINE_ENTRIES:
        codes = roster.select(
            lit(facility).alias("facility"), "row_id", explode("codes").alias("code")
        )
        return left_join(roster, match_codes(codes, code_lists, ["row_id"]), ["row_id"])

    ccm_codes = [entry.code for entry in entries if entry.facility is None]
    rpm_codes = [entry.code for entry in entries if entry.facility is not None]
    matched = roster.withColumns(
        {
            CCM.codes: F.filter("codes", lambda code: code.isin(ccm_codes)),
            RPM.codes: F.filter("codes", lambda code: code.isin(rpm_codes)),
        }
    )
    if not code_lists.has_rules:
        return matched
    rule_by_code = from_json(
        lit(
            json.dumps(
                {entry.code: entry.rule.asDict() for entry in entries if entry.rule}
            )
        ),
        MapType(StringType(), combined.schema["rule"].dataType),
    )
    rules = transform(RPM.codes, lambda code: try_element_at(rule_by_code, code))
    return matched.withColumn("rule", array_min(rules))


def with_qualifying_programs(matches: DataFrame) -> DataFrame:
    """Label the programs each row qualifies for, and set the monitoring reason for RPM rows."""
    labels = {
        program.label: when(program.is_met(), program.name) for program in PROGRAMS
    }
    reason = {"rpm_monitoring_reason": lit(MONITORING_REASON)}
    return update_where(matches.withColumns(labels), reason, RPM.is_met())
