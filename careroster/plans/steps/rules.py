"""Steps that flag rejected rows. Each returns its rule's input columns and the resulting flag."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from careroster.operators import flags
from careroster.operators.schema import FLAG_COLUMN
from careroster.profiles import NAMED_SITE, OFFICE_VISIT, Gate, Profile
from careroster.sources.tables import Source, filter_by_facilities, open_tables, roster


def exclusion_list(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Flag rows whose MRN is on the facility's exclusion list."""
    tables = open_tables(spark, source)
    exclusions_df = filter_by_facilities(tables["exclusions"], [profile])
    return flags.flag_listed(
        roster(tables, profile).select("row_id", "mrn"), exclusions_df, ["mrn"]
    )


def keep_first(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Flag all but the first row per MRN, in load order, as duplicates."""
    roster_df = roster(open_tables(spark, source), profile).select("row_id", "mrn")
    return flags.flag_duplicates(roster_df, ["mrn"])


def blank_key(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Flag rows whose MRN is null, empty or all spaces."""
    roster_df = roster(open_tables(spark, source), profile).select("row_id", "mrn")
    return flags.flag_blank(roster_df, "mrn")


def primary_payer_pattern(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Flag rows whose primary insurance does not match the facility's pattern. Nulls pass."""
    return _apply_gates(spark, source, profile, profile.primary)


def primary_payer_list(
    spark: SparkSession, source: Source, *, profile: Profile = NAMED_SITE
) -> DataFrame:
    """Flag rows whose primary insurance is not on the facility's allowlist. Nulls pass."""
    return _apply_gates(spark, source, profile, profile.primary)


def secondary_payer_denylist(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Flag rows whose secondary insurance matches a plan on the denylist."""
    gate = profile.secondary and replace(profile.secondary, required=False)
    return _apply_gates(spark, source, profile, gate)


def secondary_payer_required(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Flag rows whose secondary insurance is null or empty. Space-only values pass."""
    gate = profile.secondary and Gate(
        profile.secondary.column, required=profile.secondary.required
    )
    return _apply_gates(spark, source, profile, gate)


def place_of_service(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Flag visits with a non-office place-of-service code. Nulls pass."""
    return _apply_gates(spark, source, profile, profile.site)


def facility_name(
    spark: SparkSession, source: Source, *, profile: Profile = NAMED_SITE
) -> DataFrame:
    """Flag visits whose site name does not match the configured site. Nulls pass."""
    return _apply_gates(spark, source, profile, profile.site)


def soft_delete(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Apply all of a facility's gates in order, without dropping rows or clearing earlier flags."""
    return _apply_gates(spark, source, profile, *profile.gates)


def _apply_gates(
    spark: SparkSession, source: Source, profile: Profile, *gates: Gate | None
) -> DataFrame:
    active_gates = [gate for gate in gates if gate]
    output_columns = dict.fromkeys(
        ["row_id", "mrn", *(gate.column for gate in active_gates)]
    )
    df = flags.reset_flags(roster(open_tables(spark, source), profile))
    for gate in active_gates:
        df = flags.flag_failing(df, gate)
    return df.select(*output_columns, FLAG_COLUMN)
