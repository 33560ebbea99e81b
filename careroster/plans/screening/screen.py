"""Single-facility screening: eligibility, programs, devices, contact cleaning and providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from careroster.functions.codes import format_codes
from careroster.operators import contacts
from careroster.operators.flags import filter_eligible
from careroster.operators.frames import select_columns
from careroster.operators.schema import WORK_COLUMNS, add_work_columns, conform_headers
from careroster.plans.screening.verdicts import evaluate_eligibility
from careroster.profiles import Profile, RunSettings
from careroster.sources.tables import Tables, filter_by_facilities

# Maps each formatted string column to its source array of codes.
CODE_LIST_COLUMNS = {
    "combined_diagnoses": "codes",
    "ccm_filtered_diagnoses": "ccm_codes",
    "rpm_filtered_diagnoses": "rpm_codes",
}


def screen(
    roster: DataFrame,
    tables: Tables,
    profile: Profile,
    settings: RunSettings = RunSettings(),
    *,
    devices: bool = True,
    repeat_lists: bool = True,
    matches: DataFrame | None = None,
    strip_rejected: bool = False,
) -> DataFrame:
    """Screen a roster and return every row cleaned, with its `delete` flag and programs.

    Export columns are renamed to their standard names, unknown columns pass through, and work
    columns are appended. Work columns from a previous run are dropped to avoid stale results.

    Args:
        roster: The export, with a unique `row_id` that increases in load order.
        tables: The lookup tables required by the profile, keyed by name.
        devices: Whether to assign devices. Does not affect eligibility.
        repeat_lists: Whether to repeat `combined_diagnoses` from the diagnosis table on all of a
            patient's rows. If false, it is null on all but their first row.
        matches, strip_rejected: See `evaluate_eligibility`. Use when only enrolled rows are needed.
    """
    roster = conform_headers(roster, profile.renames).drop(*WORK_COLUMNS)
    export_columns = roster.columns
    # Temporarily alias unknown columns to avoid name collisions with the eligibility columns.
    known_columns = {"row_id", *profile.columns}
    aliases = [
        name if name in known_columns else f"_other{i}"
        for i, name in enumerate(export_columns)
    ]

    rosters = {profile: roster.toDF(*aliases)}
    df = evaluate_eligibility(
        rosters,
        tables,
        devices=devices,
        all_codes=True,
        matches=matches,
        strip_rejected=strip_rejected,
    )
    if profile.has_programs:
        formatted = {
            column: format_codes(codes) for column, codes in CODE_LIST_COLUMNS.items()
        }
        if profile.diagnosis_table and not repeat_lists:
            formatted["combined_diagnoses"] = when(
                ~col("duplicate"), formatted["combined_diagnoses"]
            )
        df = df.withColumns(formatted)
    df = with_provider(clean_contacts(df, profile, settings), tables, profile)
    df = add_work_columns(contacts.set_enrollment_date(df, settings.run_date))
    return select_columns(df, [*aliases, *WORK_COLUMNS]).toDF(
        *export_columns, *WORK_COLUMNS
    )


def enrollment_list(processed: DataFrame, profile: Profile) -> DataFrame:
    """Return a facility's enrolled rows, or all rows if `profile.lists_rejected` is set."""
    return (processed if profile.lists_rejected else filter_eligible(processed)).drop(
        "loaded_at"
    )


def clean_contacts(
    roster: DataFrame, profile: Profile, settings: RunSettings
) -> DataFrame:
    """Normalize name casing, select the preferred phone number and fill missing email addresses.

    The cell phone is selected after punctuation is stripped, so it keeps its punctuation unless
    it is listed in `profile.phone_columns`.
    """
    prefix = profile.email_prefix or settings.email_prefix
    return (
        roster.transform(contacts.capitalize, profile.capitalized)
        .transform(
            contacts.strip_chars, profile.phone_columns, profile.phone_punctuation
        )
        .transform(contacts.prefer_cell_phone)
        .transform(contacts.fill_email, prefix, settings.email_domain)
    )


def with_provider(roster: DataFrame, tables: Tables, profile: Profile) -> DataFrame:
    """Add each row's signing provider from the profile's fixed provider or a directory lookup."""
    if profile.fixed_provider:
        return contacts.set_provider(roster, profile.fixed_provider)
    if not profile.directory_columns:
        return roster
    directory = filter_by_facilities(tables["providers"], [profile])
    with_full_name = contacts.with_provider_full_name(roster)
    return contacts.look_up_provider(
        with_full_name, directory, profile.directory_columns
    )
