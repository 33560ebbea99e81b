"""Upsert delivered records into tables keyed by patient.

The first run initializes each table from the loaded exports. A merge then writes only the patients
affected by the deliveries. Merging the same files again leaves patient values unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from careroster.functions.codes import code_count, format_codes
from careroster.layouts import PATIENT
from careroster.operators.codes import explode_codes, collect_distinct_codes
from careroster.operators.deliveries import parse_valid_records
from careroster.operators.frames import alias_columns
from careroster.operators.programs import PROGRAMS, CodeLists, filter_program_codes
from careroster.profiles import PROFILES, Profile
from careroster.sources.storage import KeyedTable
from careroster.sources.tables import (
    Source,
    code_lists,
    filter_valid_mrns,
    open_tables,
    patient_codes,
    patient_rows,
)
from careroster.workspace import resolve_output_folder

PATIENT_VALUE_COLUMNS = (
    "primary_insurance",
    "secondary_insurance",
    "home_phone",
    "cell_phone",
    "email",
)


def merge_delivered_rosters(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Upsert each patient's insurance, phone and email values from their latest delivered record.

    Returns the merged table. `action` is the result of the last merge that included the patient:
    `inserted`, `updated` or `unchanged`. It is `kept` for patients absent from all deliveries.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, "merge_delivered_rosters", output_dir)
    table = KeyedTable(spark, f"{folder}/patients", PATIENT)
    if not table.labels():
        initial_rows = _get_latest_values(patient_rows(tables, profiles), ["row_id"])
        default_metadata = {"action": lit("kept"), "file_id": lit(None).cast("bigint")}
        table.upsert(
            initial_rows.select(
                *PATIENT, *PATIENT_VALUE_COLUMNS, *alias_columns(default_metadata)
            ),
            "loaded",
        )

    records = filter_valid_mrns(
        parse_valid_records(tables["csv_files"], "roster", profiles)
    )
    table.upsert(compute_patient_changes(table.read(), records), "delivered")
    return table.read()


def compute_patient_changes(
    existing_patients: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the row to upsert and its merge `action` for each patient with a delivered record."""
    values = struct(*PATIENT_VALUE_COLUMNS)
    action = (
        when(isnull("stored"), "inserted")
        .when(col("stored") == values, "unchanged")
        .otherwise("updated")
    )
    return (
        _get_latest_values(records, ["file_id", "record_no"])
        .join(
            existing_patients.select(*PATIENT, values.alias("stored")), PATIENT, "left"
        )
        .select(*PATIENT, *PATIENT_VALUE_COLUMNS, action.alias("action"), "file_id")
    )


def merge_delivered_diagnoses(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Add delivered codes to the stored code lists.

    Returns the patients with new codes, the codes added and the programs they newly qualify for.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, "merge_delivered_diagnoses", output_dir)
    table = KeyedTable(spark, f"{folder}/code_lists", PATIENT)
    if not table.labels():
        initial_rows = collect_distinct_codes(patient_codes(tables), PATIENT)
        table.upsert(
            initial_rows.withColumn("added", array().cast("array<string>")), "loaded"
        )

    records = filter_valid_mrns(parse_valid_records(tables["csv_files"], "diagnoses"))
    updated_patients = table.upsert(
        get_extended_code_lists(table.read(), explode_codes(records)), "delivered"
    )
    report = updated_patients.select(
        *PATIENT,
        format_codes("added").alias("added_codes"),
        code_count("codes").alias("code_count"),
    )
    return report.join(
        flag_newly_qualified(updated_patients, code_lists(tables)), PATIENT, "left"
    ).fillna(False)


def get_extended_code_lists(
    existing_lists: DataFrame, delivered_codes: DataFrame
) -> DataFrame:
    """Return the merged `codes` and newly `added` codes for each patient with a new code."""
    delivered_lists = collect_distinct_codes(
        delivered_codes, PATIENT
    ).withColumnRenamed("codes", "delivered")
    existing_codes = coalesce("codes", array())
    merged = delivered_lists.join(existing_lists, PATIENT, "left").select(
        *PATIENT,
        sort_array(array_union(existing_codes, "delivered")).alias("codes"),
        array_except("delivered", existing_codes).alias("added"),
    )
    return merged.where(size("added") > 0)


def flag_newly_qualified(
    updated_patients: DataFrame, program_code_lists: CodeLists
) -> DataFrame:
    """For patients with a program code, flag programs their added codes newly qualify them for."""
    all_codes = updated_patients.select(
        *PATIENT, explode("codes").alias("code"), lit(False).alias("is_added")
    )
    added_codes = updated_patients.select(*PATIENT, explode("added"), lit(True))
    flags = {}
    for program in PROGRAMS:
        current_count = count_if(col(program.marker) & ~col("is_added"))
        previous_count = current_count - count_if(col(program.marker) & col("is_added"))
        threshold = program.codes_needed
        flags[f"newly_{program.name.lower()}"] = (previous_count < threshold) & (
            current_count >= threshold
        )
    return (
        filter_program_codes(all_codes.union(added_codes), program_code_lists)
        .groupBy(*PATIENT)
        .agg(*alias_columns(flags))
    )


def _get_latest_values(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    latest = F.max(struct(*order_by, *PATIENT_VALUE_COLUMNS)).alias("latest")
    return rows.groupBy(*PATIENT).agg(latest).select(*PATIENT, "latest.*")
