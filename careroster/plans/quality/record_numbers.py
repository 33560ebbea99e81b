"""Data quality checks for medical record numbers (MRNs), the join key used throughout screening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from careroster.functions.contacts import loose_mrn
from careroster.functions.text import is_not_blank
from careroster.layouts import PATIENT
from careroster.operators.frames import alias_columns, union_all
from careroster.profiles import PROFILES, Profile
from careroster.sources.tables import (
    Source,
    filter_valid_mrns,
    open_tables,
    patient_rows,
    rosters,
)


def orphan_records(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Find diagnosed or excluded patients with no roster row, and patients without diagnoses."""
    tables = open_tables(spark, source)
    sources = {
        "roster_rows": rosters(tables, profiles),
        "diagnosis_rows": tables["patient_diagnoses"],
        "exclusion_rows": tables["exclusions"],
    }
    source_rows = union_all(
        rows.select(*PATIENT, lit(name).alias("source"))
        for name, rows in sources.items()
    )
    counts = {name: count_if(col("source") == name) for name in sources}
    patients = (
        filter_valid_mrns(source_rows).groupBy(*PATIENT).agg(*alias_columns(counts))
    )

    has_diagnosis_table = col("facility").isin(
        [profile.name for profile in profiles if profile.diagnosis_table]
    )
    problem = when(col("roster_rows") == 0, "not_on_roster").when(
        has_diagnosis_table & (col("diagnosis_rows") == 0), "no_diagnoses"
    )
    return patients.select(*PATIENT, problem.alias("problem"), *counts).dropna(
        subset="problem"
    )


def exclusion_near_misses(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Find roster MRNs that differ from an excluded MRN only by spaces, leading zeros or case."""
    tables = open_tables(spark, source)
    normalized_mrn = loose_mrn("mrn").alias("loose")
    excluded = tables["exclusions"].select(*PATIENT).distinct()
    normalized_exclusions = (
        excluded.groupBy("facility", normalized_mrn)
        .agg(count("*").alias("spellings"), F.min("mrn").alias("excluded_as"))
        .where(col("loose") != "")
    )
    not_excluded = (
        patient_rows(tables, profiles)
        .groupBy(*PATIENT)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("roster_rows"))
        .join(excluded, PATIENT, "left_anti")
    )
    return (
        not_excluded.select("*", normalized_mrn)
        .join(normalized_exclusions, ["facility", "loose"])
        .drop("loose")
    )


def duplicate_conflicts(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Classify each duplicate MRN as `harmless`, `insurance_conflict` or `identity_conflict`.

    Rows that differ in both surname and birth date are assumed to be different people.
    """
    comparison_columns = {
        "surnames": coalesce("last_name", "patient_name"),
        "birth_dates": col("birth_date"),
        "primaries": col("primary_insurance"),
        "secondaries": col("secondary_insurance"),
    }
    distinct_counts = {
        name: count_distinct(when(is_not_blank(value), value))
        for name, value in comparison_columns.items()
    }
    duplicates = (
        patient_rows(open_tables(spark, source), profiles)
        .groupBy(*PATIENT)
        .agg(
            F.min("row_id").alias("kept_row_id"),
            count("*").alias("row_count"),
            *alias_columns(distinct_counts),
        )
        .where(col("row_count") > 1)
    )
    conflict_type = (
        when(least("surnames", "birth_dates") > 1, "identity_conflict")
        .when(greatest("primaries", "secondaries") > 1, "insurance_conflict")
        .otherwise("harmless")
    )
    return duplicates.withColumn("verdict", conflict_type)
