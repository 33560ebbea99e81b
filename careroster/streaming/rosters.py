"""Streaming jobs over roster rows, alone or matched with a second stream.

Two streams are matched by aggregating their union. Unlike a stream-stream join, this keeps one
state row per key instead of every input row, and it can retract previously emitted results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_add, lit, to_date, when

from careroster.functions.dates import strict_date
from careroster.functions.logic import is_true
from careroster.layouts import PATIENT
from careroster.operators.flags import fails_any_gate, flag_where, marker
from careroster.operators.frames import (
    broadcast_if_few_rows,
    earliest_per_key,
    union_all,
)
from careroster.operators.schema import FLAG_COLUMN
from careroster.plans.screening.screen import clean_contacts
from careroster.profiles import OFFICE_VISIT, PAYER_ONLY, PROFILES, Profile, RunSettings
from careroster.sources.tables import (
    Source,
    filter_valid_mrns,
    filter_by_facilities,
    open_tables,
    roster,
    rosters,
)
from careroster.streaming.runner import StreamOptions, upsert_stream, open_streams
from careroster.workspace import checkpoint_frame, resolve_output_folder

_OUTPUT_COLUMNS = (
    "mrn",
    "row_id",
    "primary_insurance",
    "secondary_insurance",
    "home_phone",
    "email",
)


def stream_payer_screening(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profile: Profile = PAYER_ONLY,
    settings: RunSettings = RunSettings(),
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain an enrollment list screened by insurance as roster rows arrive.

    A patient's lowest `row_id` takes precedence. If it arrives late, it replaces or deletes their
    entry. Exclusions are a static snapshot here; `stream_exclusion_withdrawals` handles new ones.
    """
    folder = f"{resolve_output_folder(spark, 'streams', output_dir)}/payer_screening/{profile.name}"
    roster_df = filter_valid_mrns(roster(open_streams(spark, source, pace), profile))
    screened = flag_where(
        clean_contacts(roster_df, profile, settings), fails_any_gate(profile)
    )
    earliest_rows = earliest_per_key(
        screened.select(*_OUTPUT_COLUMNS, FLAG_COLUMN), ["mrn"]
    )

    exclusions = filter_by_facilities(
        open_tables(spark, source)["exclusions"], [profile]
    )
    excluded_mrns = checkpoint_frame(marker(exclusions, ["mrn"], "excluded"))
    excluded_mrns = broadcast_if_few_rows(excluded_mrns, excluded_mrns.count())

    def flag_excluded(batch: DataFrame) -> DataFrame:
        joined = batch.join(excluded_mrns, "mrn", "left")
        return flag_where(joined, col("excluded")).drop("excluded")

    return upsert_stream(
        earliest_rows,
        folder,
        ["mrn"],
        pace,
        finish=flag_excluded,
        remove_if=FLAG_COLUMN,
    )


def stream_exclusion_withdrawals(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a table of patients who are both on a roster and excluded.

    A patient is `withdrawn` if they were loaded before their exclusion, and `blocked` otherwise.
    """
    folder = (
        f"{resolve_output_folder(spark, 'streams', output_dir)}/exclusion_withdrawals"
    )
    streams = open_streams(spark, source, pace)
    loaded_at = col("loaded_at")
    events = union_all(
        [
            rosters(streams, profiles).select(
                *PATIENT, "row_id", loaded_at.alias("rostered_at")
            ),
            streams["exclusions"].select(*PATIENT, loaded_at.alias("excluded_at")),
        ]
    )
    rostered_at = F.min("rostered_at")
    excluded_at = F.min("excluded_at")
    patients = (
        filter_valid_mrns(events)
        .groupBy(*PATIENT)
        .agg(
            F.min("row_id").alias("first_row_id"),
            to_date(rostered_at).alias("rostered_on"),
            to_date(excluded_at).alias("excluded_on"),
            when(excluded_at <= rostered_at, "blocked")
            .otherwise("withdrawn")
            .alias("action"),
        )
    )
    return upsert_stream(patients.dropna(), folder, PATIENT, pace)


def stream_uncoded_visits(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profile: Profile = OFFICE_VISIT,
    grace_days: int = 7,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a table of visits with no same-day diagnosis loaded within the grace period.

    A visit is inserted as soon as it arrives, and deleted when such a diagnosis arrives.
    """
    folder = f"{resolve_output_folder(spark, 'streams', output_dir)}/uncoded_visits/{profile.name}"
    streams = open_streams(spark, source, pace)
    visits = roster(streams, profile).select(
        "mrn", "row_id", strict_date("appointment_date").alias("visit_date")
    )

    noted_on = to_date("noted_at")
    is_on_time = to_date("loaded_at") <= date_add(noted_on, grace_days)
    diagnoses = (
        filter_by_facilities(streams["patient_diagnoses"], [profile])
        .where(is_on_time & col("code").rlike("[^, ]"))
        .select("mrn", noted_on.alias("visit_date"), lit(True).alias("coded"))
    )

    keys = ["mrn", "visit_date"]
    visit_status = (
        filter_valid_mrns(union_all([visits, diagnoses]))
        .dropna(subset="visit_date")
        .groupBy(*keys)
        .agg(
            F.min("row_id").alias("first_row_id"),
            is_true(bool_or("coded")).alias("coded"),
        )
    )
    return upsert_stream(
        visit_status.dropna(subset="first_row_id"),
        folder,
        keys,
        pace,
        remove_if="coded",
    )
