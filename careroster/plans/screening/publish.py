"""Publishing of a consolidated enrollment table for all facilities."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from careroster import filesystem
from careroster.layouts import STANDARD_COLUMNS
from careroster.operators.flags import filter_eligible
from careroster.operators.frames import select_columns
from careroster.operators.schema import FLAG_COLUMN, WORK_COLUMNS, ensure_columns
from careroster.plans.screening.inputs import check_inputs
from careroster.plans.screening.screen import screen
from careroster.plans.screening.verdicts import get_enrollable_matches
from careroster.profiles import PROFILES, Profile, RunSettings
from careroster.sources.storage import StoredTable
from careroster.sources.tables import Source, open_tables
from careroster.workspace import resolve_output_folder, run_concurrently

logger = logging.getLogger(__name__)

ENROLLMENT_COLUMNS = (
    "facility",
    "row_id",
    *STANDARD_COLUMNS,
    *(column for column in WORK_COLUMNS if column != FLAG_COLUMN),
)


class EnrollmentTable:
    """The published enrollments in `<folder>/enrollments`, versioned per facility.

    Readers see each facility's latest committed version, even while a newer one is being written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/enrollments"

    def is_published(self, facility: str, settings: RunSettings) -> bool:
        """Return whether the facility's current version was published for this run date."""
        return self._versions(facility).labels()[-1:] == [str(settings.run_date)]

    def publish(
        self, facility: str, enrolled: DataFrame, settings: RunSettings
    ) -> None:
        """Replace one facility's rows without affecting other facilities."""
        df = ensure_columns(
            enrolled.withColumn("facility", lit(facility)), ENROLLMENT_COLUMNS
        )
        df = select_columns(df, ENROLLMENT_COLUMNS)
        self._versions(facility).write(df, str(settings.run_date))

    def read(self) -> DataFrame:
        """Read the latest version for every published facility."""
        facility_paths = filesystem.glob(self.spark, f"{self.path}/*")
        latest_parts = [
            part
            for path in facility_paths
            for part in StoredTable(self.spark, path).parts()[-1:]
        ]
        return StoredTable(self.spark, self.path).read(latest_parts)

    def _versions(self, facility: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{facility}")


def screen_all_facilities(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
    settings: RunSettings = RunSettings(),
    republish: bool = False,
) -> DataFrame:
    """Screen each facility using its profile and publish a consolidated enrollment table.

    All inputs are validated before anything is written. Facilities already published for the run
    date are skipped so that an interrupted run can resume; set `republish` to replace them instead.
    Diagnoses are matched once for all pending facilities.
    """
    tables = open_tables(spark, source)
    check_inputs(tables, profiles)
    table = EnrollmentTable(
        spark, resolve_output_folder(spark, "screen_all_facilities", output_dir)
    )

    pending = [
        p for p in profiles if republish or not table.is_published(p.name, settings)
    ]
    logger.info(
        "%d of %d facilities are due for %s",
        len(pending),
        len(profiles),
        settings.run_date,
    )

    def publish_facility(profile: Profile, matches: DataFrame | None) -> None:
        roster = tables[profile.roster_table]
        processed = screen(
            roster, tables, profile, settings, matches=matches, strip_rejected=True
        )
        table.publish(profile.name, filter_eligible(processed), settings)
        logger.info("Published %s for %s", profile.name, settings.run_date)

    def publish_group(uses_diagnosis_table: bool) -> None:
        group = [
            profile
            for profile in pending
            if profile.diagnosis_table == uses_diagnosis_table
        ]
        matches = (
            get_enrollable_matches(tables, group)
            if uses_diagnosis_table and group
            else None
        )
        run_concurrently(
            spark, lambda profile: publish_facility(profile, matches), group
        )

    run_concurrently(spark, publish_group, [True, False])
    return table.read()
