"""Reports on enrolled patients. Each report runs only the screening steps it needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    trim,
    upper,
    when,
)

from careroster.functions.codes import code_count
from careroster.functions.logic import any_of, is_true
from careroster.functions.text import ascii_lower, digits, is_blank, is_spaces, or_empty
from careroster.layouts import PATIENT
from careroster.operators.flags import filter_eligible
from careroster.operators.frames import inline_table, alias_columns
from careroster.operators.ordering import exclusive_running_sum
from careroster.operators.programs import CCM, PROGRAMS, RPM
from careroster.operators.schema import ensure_columns
from careroster.operators.skew import enrich_by_key
from careroster.plans.screening.screen import clean_contacts, with_provider
from careroster.plans.screening.verdicts import (
    evaluate_eligibility,
    get_enrolled_patients,
)
from careroster.profiles import OFFICE_VISIT, PROFILES, Profile, RunSettings
from careroster.sources.tables import Source, by_facility, open_tables, roster
from careroster.workspace import checkpoint_frame

ALL = "all"


def enrollment_pivot(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Count enrolled patients by program for each facility and state, with totals under `all`."""
    state = when(is_blank("state"), "unknown").otherwise(upper(trim("state")))
    has_ccm = isnotnull(CCM.label)
    has_rpm = isnotnull(RPM.label)
    counts = (
        get_enrolled_patients(open_tables(spark, source), profiles)
        .withColumn("state", state)
        .cube("facility", "state")
        .agg(
            count("*").alias("patients"),
            count_if(has_ccm & ~has_rpm).alias("ccm_only"),
            count_if(has_rpm & ~has_ccm).alias("rpm_only"),
            count_if(has_ccm & has_rpm).alias("both_programs"),
            count_if(~has_ccm & ~has_rpm).alias("insurance_only"),
        )
        .fillna(ALL)
    )
    grand_total = inline_table(
        spark, [{"facility": ALL, "state": ALL}], "facility string, state string"
    )
    return counts.join(grand_total, grand_total.columns, "full").fillna(0)


def device_demand(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Count the devices to ship per facility. RPM patients without a device are `unassigned`."""
    program_profiles = [profile for profile in profiles if profile.has_programs]
    patients = get_enrolled_patients(
        open_tables(spark, source), program_profiles, devices=True
    )
    demand = (
        patients.dropna(subset=RPM.label)
        .groupBy("facility", coalesce("rpm_device", lit("unassigned")).alias("device"))
        .agg(
            count("*").alias("patients"),
            count(CCM.label).alias("also_ccm"),
            count_if(is_blank(coalesce("address_line1", "full_address"))).alias(
                "no_address"
            ),
        )
    )
    facility_total = F.sum("patients").over(Window.partitionBy("facility"))
    return demand.withColumn("share", col("patients") / facility_total)


def device_rule_gaps(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Count enrolled patients without a device, by facility and RPM code.

    Use this to prioritize which device rules to add or fix. `sole_code` counts patients with no
    other RPM code, who can only be assigned a device by this code's rule.
    """
    program_profiles = [profile for profile in profiles if profile.has_programs]
    return (
        get_enrolled_patients(
            open_tables(spark, source), program_profiles, devices=True
        )
        .where(isnull("rpm_device"))
        .select(
            "facility",
            code_count(RPM.codes).alias("held"),
            explode(RPM.codes).alias("code"),
        )
        .groupBy("facility", "code")
        .agg(
            count("*").alias("patients"), count_if(col("held") == 1).alias("sole_code")
        )
    )


def provider_panels(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Return each provider's panel size and rank, with the email address needed for sign-off."""
    tables = open_tables(spark, source)
    rosters = {
        profile: with_provider(roster(tables, profile), tables, profile)
        for profile in profiles
    }
    patients = ensure_columns(
        filter_eligible(evaluate_eligibility(rosters, tables)),
        ["provider_full_name", "provider_name", "provider_email"],
    )
    provider = or_empty(coalesce("provider_full_name", "provider_name")).alias(
        "provider"
    )
    panels = checkpoint_frame(
        patients.groupBy("facility", provider, "provider_email").agg(
            count("*").alias("patients"),
            count(CCM.label).alias("ccm_patients"),
            count(RPM.label).alias("rpm_patients"),
        )
    )
    # Rank distinct panel sizes: their cardinality stays low, while misspellings make the number
    # of provider names grow with the rosters.
    size_keys = ["facility", "patients"]
    larger_panel_count = exclusive_running_sum(
        "count", ["facility"], [desc("patients")]
    )
    ranks = (
        panels.groupBy(*size_keys)
        .count()
        .select(*size_keys, (larger_panel_count + 1).alias("panel_rank"))
    )
    return enrich_by_key(panels, size_keys, ["provider"], lookups=[ranks])


def outreach_worklist(
    spark: SparkSession,
    source: Source,
    *,
    profile: Profile = OFFICE_VISIT,
    calls: int = 25,
) -> DataFrame:
    """List each provider's top enrolled patients to call, ranked by descending CCM code count."""
    patients = get_enrolled_patients(open_tables(spark, source), [profile])
    patients = clean_contacts(patients, profile, RunSettings())
    reachable = patients.where(length(digits("home_phone")) >= 10).withColumns(
        {
            "provider_name": or_empty("provider_name"),
            **{program.count: code_count(program.codes) for program in PROGRAMS},
        }
    )
    # Spark applies the limit within each task first, so a large panel is never shuffled in full.
    priority_window = Window.partitionBy("provider_name").orderBy(
        desc(CCM.count), desc(RPM.count), "row_id"
    )
    ranked = reachable.withColumn("call_order", row_number().over(priority_window))
    output_columns = [
        "mrn",
        "first_name",
        "last_name",
        "home_phone",
        CCM.count,
        RPM.count,
    ]
    return ranked.where(col("call_order") <= calls).select(
        "provider_name", "call_order", *output_columns
    )


def unverified_enrollments(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """List patients who passed an eligibility rule only due to a missing or nonstandard value."""
    review_flags = {
        "null_primary": isnull("primary_insurance"),
        "null_site": by_facility(profiles, _has_null_site),
        "space_secondary": by_facility(profiles, _has_whitespace_secondary),
        "denied_lookalike": by_facility(profiles, _resembles_denied_plan),
    }
    patients = get_enrolled_patients(open_tables(spark, source), profiles)
    return patients.select(*PATIENT, "row_id", *alias_columns(review_flags)).where(
        any_of(map(col, review_flags))
    )


def _has_null_site(profile: Profile) -> Column:
    return isnull(profile.site.column) if profile.site else lit(False)


def _has_whitespace_secondary(profile: Profile) -> Column:
    rule = profile.secondary
    return is_spaces(rule.column) if rule and rule.required else lit(False)


def _resembles_denied_plan(profile: Profile) -> Column:
    rule = profile.secondary
    patterns = rule.not_like if rule else ()
    return is_true(
        any_of(
            ascii_lower(rule.column).like(f"%{pattern.lower()}%")
            for pattern in patterns
        )
    )
