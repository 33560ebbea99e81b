"""Track changes in patient roster records over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from careroster.functions.dates import month_start
from careroster.functions.text import is_not_blank
from careroster.layouts import PATIENT
from careroster.operators.runs import number_runs
from careroster.profiles import PROFILES, Profile
from careroster.sources.tables import Source, open_tables, patient_rows

_SINGLE_FIELDS = (
    "first_name",
    "last_name",
    "patient_name",
    "birth_date",
    "primary_insurance",
    "secondary_insurance",
    "home_phone",
    "cell_phone",
    "email",
)
_ADDRESS_FIELDS = (
    "address_line1",
    "address_line2",
    "city",
    "state",
    "zip",
    "full_address",
)


def best_patient_record(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Merge each patient's rows into one record with the latest non-blank value of each field."""
    return get_latest_values(patient_rows(open_tables(spark, source), profiles))


def get_latest_values(rows: DataFrame) -> DataFrame:
    """Return each patient's latest non-blank values, taking all address fields from one row."""

    def get_latest(value: Column | str, is_populated: Column) -> Column:
        return max_by(value, when(is_populated, col("row_id")))

    has_address = is_not_blank("address_line1") | is_not_blank("full_address")
    merged = rows.groupBy(*PATIENT).agg(
        count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        *(
            get_latest(field, is_not_blank(field)).alias(field)
            for field in _SINGLE_FIELDS
        ),
        get_latest(struct(*_ADDRESS_FIELDS), has_address).alias("address"),
    )
    return merged.select("*", "address.*").drop("address")


def insurance_history(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Build an SCD Type 2 history of each patient's primary and secondary insurance.

    A version is valid from the load date of its first row until the next version starts.
    """
    rows = patient_rows(open_tables(spark, source), profiles).select(
        *PATIENT,
        "row_id",
        to_date("loaded_at").alias("loaded_on"),
        struct("primary_insurance", "secondary_insurance").alias("cover"),
    )
    runs = number_runs(rows, PATIENT, "row_id", "cover")

    # Emit each row for the previous version too, to derive `valid_to` without a per-patient window.
    exploded = runs.withColumn("version", explode(array("run", col("run") - 1)))
    is_own_version = col("version") == col("run")
    versions = (
        exploded.where(col("version") > 0)
        .groupBy(*PATIENT, "version")
        .agg(
            F.min(when(is_own_version, struct("row_id", "loaded_on", "cover"))).alias(
                "first"
            ),
            count_if(is_own_version).alias("row_count"),
            min_by("loaded_on", when(~is_own_version, col("row_id"))).alias("valid_to"),
        )
    )
    return versions.select(
        *PATIENT,
        "version",
        "first.cover.*",
        col("first.row_id").alias("first_row_id"),
        "row_count",
        col("first.loaded_on").alias("valid_from"),
        "valid_to",
    )


def monthly_roster_changes(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Count new, continuing, returning and dropped patients per facility and month."""
    rows = patient_rows(open_tables(spark, source), profiles)
    patient_months = rows.select(
        *PATIENT, month_start("loaded_at").alias("load_month")
    ).distinct()
    last_seen = lag("load_month").over(
        Window.partitionBy(*PATIENT).orderBy("load_month")
    )
    previous_month = add_months("load_month", -1)
    monthly_counts = (
        patient_months.withColumn("last_seen", last_seen)
        .groupBy("facility", "load_month")
        .agg(
            count("*").alias("patients"),
            count_if(isnull("last_seen")).alias("first_seen"),
            count_if(col("last_seen") == previous_month).alias("continuing"),
            count_if(col("last_seen") < previous_month).alias("returned"),
        )
    )
    facility_window = Window.partitionBy("facility").orderBy("load_month")
    is_consecutive = lag("load_month").over(facility_window) == previous_month
    previous_count = when(
        is_consecutive, lag("patients").over(facility_window)
    ).otherwise(0)
    return monthly_counts.withColumns(
        {
            "dropped": previous_count - col("continuing"),
            "known_patients": F.sum("first_seen").over(facility_window),
        }
    )
