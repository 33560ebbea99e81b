"""Storage for a facility's processed roster: all rows of the latest run, with their flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careroster.operators.flags import reset_flags
from careroster.operators.frames import select_columns
from careroster.operators.skew import enrich_by_key
from careroster.plans.screening.screen import screen
from careroster.profiles import Profile, RunSettings
from careroster.sources.storage import StoredTable
from careroster.sources.tables import Tables

_CLEARED = "cleared"


class ProcessedRoster:
    """A facility's versioned processed roster, stored in `<folder>/processed/<facility>`.

    A patient's full code list is stored only on their first row, and `read` joins it back to the
    others. Shared accounts have both the most rows and the longest lists, so repeating the list on
    every row would dominate the table size. Clearing flags does not rewrite any rows: it appends
    an empty marker part that tells readers to treat all flags in the previous version as false.
    """

    def __init__(self, spark: SparkSession, folder: str, profile: Profile):
        self.profile = profile
        self.versions = StoredTable(spark, f"{folder}/processed/{profile.name}")

    def screen_and_store(
        self,
        roster: DataFrame,
        tables: Tables,
        settings: RunSettings,
        *,
        devices: bool = True,
    ) -> DataFrame:
        """Screen a roster, write the result as a new version and return the stored rows."""
        processed = screen(
            roster, tables, self.profile, settings, devices=devices, repeat_lists=False
        )
        return self.versions.write(processed, f"screened-{settings.run_date}")

    def clear_flags(self) -> None:
        """Mark all flags in the latest version as cleared."""
        self.versions.write(self.versions.spark.range(0, numPartitions=1), _CLEARED)

    def as_stored(self) -> DataFrame:
        """Read the latest version, with code lists only on each patient's first row."""
        parts = self.versions.parts()
        df = self.versions.read([part for part in parts if part.label != _CLEARED][-1:])
        return reset_flags(df) if parts[-1].label == _CLEARED else df

    def read(self) -> DataFrame:
        """Read the latest version, with the full code list on every row."""
        stored = self.as_stored()
        if not self.profile.diagnosis_table:
            return stored
        diagnoses = stored.select("mrn", "combined_diagnoses").dropna()
        enriched = enrich_by_key(
            stored.drop("combined_diagnoses"), ["mrn"], ["row_id"], lookups=[diagnoses]
        )
        return select_columns(enriched, stored.columns)
