"""Processed roster snapshots for external consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from careroster.operators.frames import union_all
from careroster.plans.screening.inputs import check_inputs
from careroster.plans.screening.screen import screen
from careroster.profiles import WIDE_CODES, Profile, RunSettings
from careroster.sources.extracts import SNAPSHOT_FORMATS, read_snapshot, write_snapshot
from careroster.sources.storage import StoredTable
from careroster.sources.tables import Source, open_tables
from careroster.workspace import resolve_output_folder


def snapshot_processed_roster(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profile: Profile = WIDE_CODES,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Write a processed roster as Parquet and CSV, then read both back and return their union.

    Each run writes to a new folder under `<output>/snapshots/<facility>`. The roster is screened
    only once: the CSV copy is written from the Parquet copy.
    """
    tables = open_tables(spark, source)
    check_inputs(tables, [profile])
    df = screen(tables[profile.roster_table], tables, profile, settings).drop(
        "loaded_at"
    )

    folder = resolve_output_folder(spark, "snapshots", output_dir)
    snapshots = StoredTable(spark, f"{folder}/snapshots/{profile.name}")
    snapshot = snapshots.next_part(str(settings.run_date))
    copies = []
    for file_format in SNAPSHOT_FORMATS:
        path = f"{snapshot.path}/{file_format}"
        write_snapshot(df, path, file_format)
        df = read_snapshot(spark, path, file_format, df.schema)
        copies.append(df.select(lit(file_format).alias("file_format"), "*"))
    return union_all(copies)
