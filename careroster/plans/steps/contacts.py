"""Steps that clean contact details and add the provider and enrollment date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careroster.operators import contacts, updates
from careroster.plans.screening.screen import with_provider
from careroster.profiles import (
    NAMED_SITE,
    OFFICE_VISIT,
    PAYER_ONLY,
    SINGLE_PROVIDER,
    WIDE_CODES,
    Profile,
    RunSettings,
)
from careroster.sources.tables import Source, open_tables, roster

_PHONE_COLUMNS = ("home_phone", "cell_phone")


def proper_case(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Uppercase the first character of each name and lowercase the rest."""
    roster_df = _select_roster_columns(spark, source, profile, *profile.capitalized)
    return contacts.capitalize(roster_df, profile.capitalized)


def phone_strip_punctuation(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Strip the profile's phone punctuation (by default parentheses, dashes and spaces)."""
    roster_df = _select_roster_columns(spark, source, profile, *_PHONE_COLUMNS)
    return contacts.strip_chars(
        roster_df, profile.phone_columns, profile.phone_punctuation
    )


def phone_strip_dashes(
    spark: SparkSession, source: Source, *, profile: Profile = NAMED_SITE
) -> DataFrame:
    """Strip only dashes from both phone columns."""
    return contacts.strip_chars(
        _select_roster_columns(spark, source, profile, *_PHONE_COLUMNS),
        _PHONE_COLUMNS,
        "-",
    )


def prefer_cell_phone(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Replace the home phone with the cell phone when one is present."""
    return contacts.prefer_cell_phone(
        _select_roster_columns(spark, source, profile, *_PHONE_COLUMNS)
    )


def update_where(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Prefer the cell phone and save the overwritten home phone in `replaced_phone`.

    Both assignments run in a single conditional update and read the pre-update values.
    """
    assignments = {"home_phone": col("cell_phone"), "replaced_phone": col("home_phone")}
    roster_df = _select_roster_columns(spark, source, profile, *_PHONE_COLUMNS)
    return updates.update_where(roster_df, assignments, col("cell_phone") != "")


def placeholder_email(
    spark: SparkSession,
    source: Source,
    *,
    profile: Profile = OFFICE_VISIT,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Fill null or empty email addresses with a placeholder containing the MRN."""
    prefix = profile.email_prefix or settings.email_prefix
    roster_df = _select_roster_columns(spark, source, profile, "email")
    return contacts.fill_email(roster_df, prefix, settings.email_domain)


def enrollment_date(
    spark: SparkSession,
    source: Source,
    *,
    profile: Profile = OFFICE_VISIT,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Set every row's enrollment date to the run date."""
    return contacts.set_enrollment_date(
        _select_roster_columns(spark, source, profile), settings.run_date
    )


def provider_full_name(
    spark: SparkSession, source: Source, *, profile: Profile = PAYER_ONLY
) -> DataFrame:
    """Concatenate the provider's first and last name."""
    names_df = _select_roster_columns(
        spark, source, profile, "provider_first_name", "provider_last_name"
    )
    return contacts.with_provider_full_name(names_df)


def fixed_provider(
    spark: SparkSession, source: Source, *, profile: Profile = SINGLE_PROVIDER
) -> DataFrame:
    """Assign the practice's fixed provider to every row."""
    return _lookup_providers(spark, source, profile)


def provider_email_lookup(
    spark: SparkSession, source: Source, *, profile: Profile = PAYER_ONLY
) -> DataFrame:
    """Look up each provider's email in the directory. Unmatched providers get no email."""
    return _lookup_providers(spark, source, profile)


def provider_signature_lookup(
    spark: SparkSession, source: Source, *, profile: Profile = WIDE_CODES
) -> DataFrame:
    """Look up each provider's email and signature, taking both from the same directory entry."""
    return _lookup_providers(spark, source, profile)


def _select_roster_columns(
    spark: SparkSession, source: Source, profile: Profile, *columns: str
) -> DataFrame:
    return roster(open_tables(spark, source), profile).select("row_id", "mrn", *columns)


def _lookup_providers(
    spark: SparkSession, source: Source, profile: Profile
) -> DataFrame:
    tables = open_tables(spark, source)
    roster_df = roster(tables, profile)
    enriched_df = with_provider(roster_df, tables, profile)
    return enriched_df.select(
        "row_id",
        "mrn",
        *(name for name in enriched_df.columns if name not in roster_df.columns),
    )
