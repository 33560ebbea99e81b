"""Column profiling and length checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, trim, when

from careroster.functions.codes import format_codes, formatted_codes_length
from careroster.functions.text import is_not_blank, is_spaces
from careroster.layouts import PATIENT
from careroster.operators.codes import explode_codes, with_row_codes
from careroster.operators.frames import inline_table, alias_columns, union_all
from careroster.operators.programs import PROGRAMS, mark_programs, match_row_codes
from careroster.operators.schema import audit_lengths
from careroster.operators.skew import enrich_by_key
from careroster.plans.screening.screen import CODE_LIST_COLUMNS, with_provider
from careroster.profiles import PROFILES, Profile
from careroster.sources.tables import (
    Source,
    Tables,
    by_facility,
    code_lists,
    filter_by_facilities,
    open_tables,
    roster,
    rosters,
)

# Maximum length of derived text columns, except `combined_diagnoses`, which is set per facility.
TEXT_WIDTH = 255


def profile_roster_columns(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Count the missing, padded and distinct values of every exported text column."""
    tables = open_tables(spark, source)
    unpivoted_exports, expected_columns = [], []
    for profile in profiles:
        export = tables[profile.roster_table]
        string_columns = [name for name, dtype in export.dtypes if dtype == "string"]
        unpivoted = export.unpivot(
            [], [f"`{name}`" for name in string_columns], "column_name", "value"
        )
        unpivoted_exports.append(unpivoted.withColumn("facility", lit(profile.name)))
        expected_columns += [
            {"facility": profile.name, "column_name": name} for name in string_columns
        ]

    value = col("value")
    conditions = {
        "row_count": lit(True),
        "null_count": value.isNull(),
        "empty_count": value == "",
        "space_count": is_spaces(value),
        "padded_count": is_not_blank(value) & (trim(value) != value),
    }
    counts = {
        name: F.sum(when(condition, col("count")))
        for name, condition in conditions.items()
    }
    counts["distinct_count"] = count(value)
    group_keys = ["facility", "column_name"]
    value_counts = union_all(unpivoted_exports).groupBy(*group_keys, "value").count()
    column_stats = value_counts.groupBy(*group_keys).agg(
        *alias_columns(counts), F.max(length(value)).cast("bigint").alias("max_length")
    )
    all_columns = inline_table(
        spark, expected_columns, "facility string, column_name string"
    )
    return all_columns.join(column_stats, group_keys, "left").fillna(0, list(counts))


def length_audit(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Report derived values that exceed their column width, across all roster rows.

    Screening never truncates values, so a fixed-width downstream system would reject these.
    """
    tables = open_tables(spark, source)
    audits = [
        _audit_row_values(tables, profile)
        for profile in profiles
        if profile.code_columns or profile.directory_columns
    ]
    if diagnosis_profiles := [
        profile for profile in profiles if profile.diagnosis_table
    ]:
        audits.append(_audit_patient_lists(tables, diagnosis_profiles))
    return union_all(audits)


def _audit_row_values(tables: Tables, profile: Profile) -> DataFrame:
    """Check the lengths of row-level values: provider fields and code lists."""
    rows = with_provider(roster(tables, profile), tables, profile)
    provider_columns = (
        ("full_name", *profile.directory_columns) if profile.directory_columns else ()
    )
    widths = {f"provider_{column}": TEXT_WIDTH for column in provider_columns}
    if profile.code_columns:
        rows = with_row_codes(rows, profile.code_columns)
        rows = _with_list_texts(match_row_codes(rows, code_lists(tables), profile.name))
        widths |= dict.fromkeys(CODE_LIST_COLUMNS, TEXT_WIDTH)
        widths["combined_diagnoses"] = profile.code_list_width
    rows = rows.withColumn("facility", lit(profile.name))
    return audit_lengths(rows, ["facility", "row_id"], widths)


def _audit_patient_lists(tables: Tables, profiles: Sequence[Profile]) -> DataFrame:
    """Compute code list lengths per patient and join only the violations to their roster rows."""
    codes = explode_codes(filter_by_facilities(tables["patient_diagnoses"], profiles))
    flagged_codes = mark_programs(
        codes.select(*PATIENT, "code").distinct(), code_lists(tables)
    )
    code = col("code")
    code_exprs = {"codes": code} | {
        program.codes: when(col(program.marker), code) for program in PROGRAMS
    }
    lengths = flagged_codes.groupBy(*PATIENT).agg(
        *(
            formatted_codes_length(code_exprs[column]).alias(name)
            for name, column in CODE_LIST_COLUMNS.items()
        )
    )
    widths = dict.fromkeys(CODE_LIST_COLUMNS, TEXT_WIDTH)
    widths["combined_diagnoses"] = by_facility(
        profiles, lambda profile: lit(profile.code_list_width)
    )

    rows = rosters(tables, profiles).select("facility", "row_id", "mrn")
    violations = audit_lengths(lengths, PATIENT, widths, length_of=col)
    enriched = enrich_by_key(rows, PATIENT, ["row_id"], lookups=[violations])
    return enriched.dropna(subset="column_name").drop("mrn")


def _with_list_texts(matches: DataFrame) -> DataFrame:
    return matches.withColumns(
        {name: format_codes(column) for name, column in CODE_LIST_COLUMNS.items()}
    )
