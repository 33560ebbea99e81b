"""Per-facility screening pipelines, from loaded export to enrollment list."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from careroster.plans.screening.inputs import check_inputs
from careroster.plans.screening.processed import ProcessedRoster
from careroster.plans.screening.screen import enrollment_list
from careroster.profiles import (
    NAMED_SITE,
    OFFICE_VISIT,
    PAYER_ONLY,
    SINGLE_PROVIDER,
    WIDE_CODES,
    Profile,
    Provider,
    RunSettings,
)
from careroster.sources.storage import StoredTable
from careroster.sources.tables import Source, open_tables
from careroster.workspace import resolve_output_folder


def screen_facility(
    spark: SparkSession,
    source: Source,
    profile: Profile,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Validate a facility's inputs, store its processed roster and return its enrollment list.

    The list is written to `<output>/lists/<facility>`, unless it includes rejected rows, in which
    case the processed roster serves as the list. If `profile.clears_flags` is set, the stored
    flags are cleared afterwards.
    """
    tables = open_tables(spark, source)
    check_inputs(tables, [profile])
    folder = resolve_output_folder(spark, f"screen_{profile.name}", output_dir)

    store = ProcessedRoster(spark, folder, profile)
    processed = store.screen_and_store(tables[profile.roster_table], tables, settings)
    if profile.lists_rejected:
        output_df = enrollment_list(store.read(), profile)
    else:
        list_table = StoredTable(spark, f"{folder}/lists/{profile.name}")
        output_df = list_table.write(
            enrollment_list(processed, profile), str(settings.run_date)
        )
    if profile.clears_flags:
        store.clear_flags()
    return output_df


def screen_payer_only(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Enroll patients by insurance only, clean their contacts and add provider email addresses."""
    return screen_facility(spark, source, PAYER_ONLY, output_dir, settings)


def screen_office_visit(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Enroll Medicare patients with an office visit whose diagnoses qualify for a program."""
    return screen_facility(spark, source, OFFICE_VISIT, output_dir, settings)


def screen_single_provider(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    provider: Provider = SINGLE_PROVIDER.fixed_provider,
) -> DataFrame:
    """Enroll the patients of a single-provider practice, assigning all of them to `provider`."""
    profile = replace(SINGLE_PROVIDER, fixed_provider=provider)
    return screen_facility(spark, source, profile, output_dir, settings)


def screen_named_site(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    site: str = NAMED_SITE.site.one_of[0],
) -> DataFrame:
    """Enroll the patients seen at `site`, regardless of secondary insurance."""
    profile = replace(NAMED_SITE, site=replace(NAMED_SITE.site, one_of=(site,)))
    return screen_facility(spark, source, profile, output_dir, settings)


def screen_wide_codes(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Screen a roster with wide-format diagnosis columns, keeping rejected rows in the output."""
    return screen_facility(spark, source, WIDE_CODES, output_dir, settings)
