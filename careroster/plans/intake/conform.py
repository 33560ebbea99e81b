"""Conform the loaded exports to a common schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, to_date

from careroster.functions.contacts import ADDRESS_PARTS, parse_address, parse_name
from careroster.operators.frames import select_columns
from careroster.operators.schema import FLAG_COLUMN, add_work_columns
from careroster.profiles import PROFILES, SINGLE_PROVIDER, Profile, roster_columns
from careroster.sources.storage import StoredTable
from careroster.sources.tables import Source, open_tables, roster, rosters
from careroster.workspace import resolve_output_folder


def conform_rosters(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Write all uncleaned rosters to one table with standard column names, partitioned by facility.

    The stored table has every work column. The returned DataFrame omits those that are still null.
    """
    folder = resolve_output_folder(spark, "conform_rosters", output_dir)
    conformed = add_work_columns(rosters(open_tables(spark, source), profiles))
    stored = StoredTable(spark, f"{folder}/conformed_rosters").write(
        conformed.withColumn("load_date", to_date("loaded_at")),
        "conformed",
        ["facility"],
    )
    return select_columns(
        stored,
        ["facility", "row_id", "load_date", *roster_columns(profiles), FLAG_COLUMN],
    )


def split_names_and_addresses(
    spark: SparkSession, source: Source, *, profile: Profile = SINGLE_PROVIDER
) -> DataFrame:
    """Parse single-field names and addresses into the separate columns other facilities provide."""
    parsed_columns = {**parse_name("patient_name"), **parse_address("full_address")}
    roster_df = roster(open_tables(spark, source), profile).withColumns(parsed_columns)
    address_parsed = isnotnull("zip").alias("address_parsed")
    return roster_df.select(
        "row_id", "mrn", "first_name", "last_name", address_parsed, *ADDRESS_PARTS
    )
