"""Patients who nearly qualify for a program and are candidates for chart review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, length, lit, to_date, when

from careroster.functions.codes import (
    CATEGORY_LENGTH,
    category,
    code_count,
    format_codes,
    loose_code,
    collect_sorted_set,
)
from careroster.layouts import PATIENT
from careroster.operators.programs import (
    CCM,
    RPM,
    mark_listed,
    mark_programs,
    explode_programs,
)
from careroster.sources.tables import (
    Source,
    get_ccm_codes,
    code_lists,
    open_tables,
    patient_codes,
)


def near_miss_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Find patients who would qualify for a program if case, dots and stray characters were ignored.

    Suspect codes are those that match the code list only after this normalization.
    """
    tables = open_tables(spark, source)
    lists = code_lists(tables)
    codes = mark_programs(patient_codes(tables), lists).withColumn(
        "loose", loose_code("code")
    )
    for program, code_list in ((CCM, lists.ccm), (RPM, lists.rpm)):
        normalized = (
            code_list.withColumn("loose", loose_code("code")).drop("code").distinct()
        )
        codes = mark_listed(
            codes, normalized.where("loose <> ''"), f"near_{program.name}", on="loose"
        )

    program_flags = explode_programs(
        lambda program: {
            "needed": lit(program.codes_needed),
            "exact": col(program.marker),
            "near": col(f"near_{program.name}"),
        }
    )
    is_exact_match = col("exact")
    is_loose_match = col("near")
    code = col("code")
    matched_codes = codes.select(*PATIENT, "code", "loose", program_flags).where(
        is_exact_match | is_loose_match
    )
    match_counts = matched_codes.groupBy(*PATIENT, "program", "needed").agg(
        code_count(collect_set(when(is_exact_match, code))).alias("exact_matches"),
        code_count(collect_set(when(is_loose_match, col("loose")))).alias(
            "loose_matches"
        ),
        format_codes(collect_sorted_set(when(~is_exact_match, code))).alias(
            "suspect_codes"
        ),
    )
    return match_counts.where(
        "exact_matches < needed AND loose_matches >= needed"
    ).drop("needed")


def one_code_short(spark: SparkSession, source: Source) -> DataFrame:
    """List the patients who have exactly one chronic code and are not excluded.

    Related codes are not on the CCM list but share a category with a listed code.
    """
    tables = open_tables(spark, source)
    ccm = get_ccm_codes(tables)
    categories = ccm.select(category("code").alias("category")).distinct()
    categories = categories.where(length("category") == CATEGORY_LENGTH)

    codes = (
        patient_codes(tables)
        .groupBy(*PATIENT, "code")
        .agg(F.max("noted_at").alias("noted_at"))
    )
    codes = mark_listed(codes, ccm, CCM.marker).withColumn("category", category("code"))
    codes = mark_listed(codes, categories, "is_related", on="category")

    is_chronic = col(CCM.marker)
    code = col("code")
    patients = codes.groupBy(*PATIENT).agg(
        count_if(is_chronic).alias("chronic_codes"),
        F.max(when(is_chronic, code)).alias("ccm_code"),
        F.max(when(is_chronic, to_date("noted_at"))).alias("last_noted"),
        count_if(~is_chronic).alias("other_codes"),
        format_codes(
            collect_sorted_set(when(~is_chronic & col("is_related"), code))
        ).alias("related_codes"),
    )
    candidates = patients.where(col("chronic_codes") == 1).drop("chronic_codes")
    return candidates.join(
        tables["exclusions"].select(*PATIENT).distinct(), PATIENT, "left_anti"
    )
