"""Evaluate enrollment eligibility and rejection reasons for each roster row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from careroster.functions.codes import collect_sorted_set
from careroster.functions.logic import any_of, is_true
from careroster.functions.text import is_blank
from careroster.layouts import PATIENT, STANDARD_COLUMNS
from careroster.operators.codes import explode_codes, with_row_codes
from careroster.operators.flags import (
    all_missing,
    filter_eligible,
    fails,
    fails_any_gate,
    marker,
)
from careroster.operators.frames import union_all
from careroster.operators.programs import (
    PROGRAMS,
    CodeLists,
    collect_matches,
    mark_programs,
    match_codes,
    match_row_codes,
    with_qualifying_programs,
)
from careroster.operators.schema import FLAG_COLUMN, ensure_columns
from careroster.operators.skew import enrich_by_key, repartition_matching_rows
from careroster.operators.updates import update_where
from careroster.profiles import PROFILES, Profile, roster_columns
from careroster.sources.tables import (
    Tables,
    code_lists,
    load_code_lists_with_rules,
    filter_valid_mrns,
    filter_by_facilities,
    open_concurrently,
    roster,
)
from careroster.workspace import checkpoint_frame

# Rejection reasons, in the order the rules are applied.
REJECTION_REASONS = (
    "excluded",
    "duplicate",
    "blank_mrn",
    "bad_primary",
    "bad_secondary",
    "wrong_site",
    "no_program",
)


def evaluate_eligibility(
    rosters: Mapping[Profile, DataFrame],
    tables: Tables,
    *,
    devices: bool = False,
    all_codes: bool = False,
    matches: DataFrame | None = None,
    strip_rejected: bool = False,
) -> DataFrame:
    """Evaluate every row of one or more conformed rosters against its facility's rules.

    Adds `facility`, one boolean per entry in `REJECTION_REASONS`, `delete`, the patient's
    `first_row_id`, both program labels and the `ccm_codes` and `rpm_codes` arrays. The reasons
    are independent: a patient's later rows are duplicates even if the first row is rejected.

    Regardless of the number of facilities, diagnoses are scanned once and aggregated to one row
    per patient before being joined to the rosters, which are shuffled once.

    Args:
        devices: Include `rpm_device` and `rpm_data_point`.
        all_codes: Include the `codes` array, which also contains codes not on any program list.
        matches: Output of `get_enrollable_matches`, used instead of the diagnoses. Eligibility
            results are unchanged, but rejected rows may be missing their codes and programs.
        strip_rejected: Before the shuffle, null out the standard and code columns (except `mrn`)
            of rows that fail a gate. Does not affect `delete` or the enrolled rows.
    """
    program_profiles = [profile for profile in rosters if profile.has_programs]
    program_codes = None
    if program_profiles:
        program_codes = (
            load_code_lists_with_rules(tables, program_profiles)
            if devices
            else code_lists(tables)
        )

    df = union_all(
        _apply_row_rules(roster_df, profile, program_codes, strip_rejected)
        for profile, roster_df in rosters.items()
    )
    df = _with_patient_attributes(
        df, list(rosters), tables, program_codes, all_codes, matches
    )

    label_columns = [program.label for program in PROGRAMS]
    df = (
        with_qualifying_programs(df)
        if program_codes
        else ensure_columns(df, label_columns)
    )
    requires_program = col("facility").isin(
        [profile.name for profile in program_profiles]
    )
    derived_columns = {
        "excluded": is_true("excluded"),
        "duplicate": col("row_id") > col("first_row_id"),
        "no_program": requires_program & all_missing(label_columns),
    }
    if program_codes and devices:
        derived_columns |= {
            name: col("rule")[name] for name in ("rpm_device", "rpm_data_point")
        }
    return (
        df.withColumns(derived_columns)
        .withColumn(FLAG_COLUMN, any_of(map(col, REJECTION_REASONS)))
        .drop("rule")
    )


def verdicts(
    tables: Tables, profiles: Sequence[Profile] = PROFILES, *, devices: bool = False
) -> DataFrame:
    """Run `evaluate_eligibility` on the loaded rosters. Columns absent from all are null."""
    open_concurrently(tables, (profile.roster_table for profile in profiles))
    rosters = {profile: roster(tables, profile) for profile in profiles}
    return ensure_columns(
        evaluate_eligibility(rosters, tables, devices=devices), roster_columns(rosters)
    )


def get_enrolled_patients(
    tables: Tables, profiles: Sequence[Profile] = PROFILES, *, devices: bool = False
) -> DataFrame:
    """Return one eligibility result per enrolled patient, with roster values as exported."""
    return filter_eligible(verdicts(tables, profiles, devices=devices))


def get_enrollable_matches(tables: Tables, profiles: Sequence[Profile]) -> DataFrame:
    """Return the full code lists and device rule for each enrollment candidate.

    A candidate is a patient in the diagnosis table with a roster row that passes all gates.
    Diagnoses are sampled to detect hot keys, then scanned and shuffled once for all facilities,
    and lists are built only for candidates. Hot keys are partially aggregated, and only those
    partial results are shuffled again. The result is computed eagerly.
    """
    candidates_df = union_all(
        filter_valid_mrns(roster(tables, profile))
        .where(~fails_any_gate(profile))
        .select(lit(profile.name).alias("facility"), "mrn")
        for profile in profiles
    )
    diagnoses_df = filter_by_facilities(tables["patient_diagnoses"], profiles).select(
        *PATIENT, "code"
    )
    codes_df = explode_codes(
        repartition_matching_rows(diagnoses_df, candidates_df, PATIENT)
    ).distinct()
    program_codes = load_code_lists_with_rules(tables, profiles)
    marked_df = mark_programs(codes_df, program_codes)
    all_codes_agg = collect_sorted_set("code").alias("codes")
    aggregated_df = checkpoint_frame(
        collect_matches(marked_df, [*PATIENT, "piece"], all_codes_agg)
    )

    complete_df = aggregated_df.where(col("piece") == 0).drop("piece")
    hot_key_df = aggregated_df.where(col("piece") > 0).select(
        *PATIENT, explode("codes").alias("code")
    )
    return union_all(
        [
            complete_df,
            checkpoint_frame(
                match_codes(hot_key_df, program_codes, PATIENT, all_codes=True)
            ),
        ]
    )


def _apply_row_rules(
    df: DataFrame,
    profile: Profile,
    program_codes: CodeLists | None,
    strip_rejected: bool,
) -> DataFrame:
    """Apply the row-level rules, which do not depend on other rows."""
    df = df.withColumns(
        {
            "facility": lit(profile.name),
            "blank_mrn": is_blank("mrn"),
            "bad_primary": fails(profile.primary),
            "bad_secondary": fails(profile.secondary),
            "wrong_site": fails(profile.site),
        }
    )
    if strip_rejected:
        # These rows are never output, but are needed to flag a patient's later rows as duplicates.
        detail_columns = {*STANDARD_COLUMNS, *profile.code_columns} - {"mrn"}
        null_assignments = {
            name: lit(None) for name in df.columns if name in detail_columns
        }
        is_rejected = col("bad_primary") | col("bad_secondary") | col("wrong_site")
        df = update_where(df, null_assignments, is_rejected)
    if not profile.code_columns:
        return df
    return match_row_codes(
        with_row_codes(df, profile.code_columns), program_codes, profile.name
    )


def _with_patient_attributes(
    df: DataFrame,
    profiles: list[Profile],
    tables: Tables,
    program_codes: CodeLists | None,
    all_codes: bool,
    matches: DataFrame | None,
) -> DataFrame:
    """Add patient-level attributes: first row ID, exclusion flag and matched diagnoses."""
    # Spark drops a constant facility from join keys but not from windows, causing an extra shuffle.
    join_keys = PATIENT if len(profiles) > 1 else ["mrn"]
    lookups = [
        marker(
            filter_by_facilities(tables["exclusions"], profiles), join_keys, "excluded"
        )
    ]

    match_aliases = {}
    if diagnosis_profiles := [
        profile for profile in profiles if profile.diagnosis_table
    ]:
        if matches is None:
            codes_df = explode_codes(
                filter_by_facilities(tables["patient_diagnoses"], diagnosis_profiles)
            )
            matches = match_codes(
                codes_df, program_codes, join_keys, all_codes=all_codes
            )
        else:
            matches = filter_by_facilities(matches, diagnosis_profiles).drop(
                *set(PATIENT) - set(join_keys)
            )
        match_aliases = {
            name: f"_{name}" for name in matches.columns if name not in join_keys
        }
        lookups.append(matches.withColumnsRenamed(match_aliases))

    first_row_agg = {"first_row_id": F.min("row_id")}
    enriched_df = enrich_by_key(
        df, join_keys, ["row_id"], aggregates=first_row_agg, lookups=lookups
    )
    coalesced_columns = {
        name: coalesce(name, alias) if name in df.columns else col(alias)
        for name, alias in match_aliases.items()
    }
    enriched_df = enriched_df.withColumns(coalesced_columns).drop(
        *match_aliases.values()
    )
    return enriched_df if all_codes else enriched_df.drop("codes")
