"""Co-occurrence of chronic conditions among patients who have at least one."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, size, sort_array

from careroster.functions.codes import format_codes, collect_sorted_set
from careroster.layouts import PATIENT
from careroster.operators.programs import filter_listed_codes
from careroster.sources.tables import (
    Source,
    Tables,
    get_ccm_codes,
    open_tables,
    patient_codes,
)
from careroster.workspace import checkpoint_frame


def get_chronic_codes(tables: Tables) -> DataFrame:
    """Return each patient's chronic codes as a sorted array `codes`, no longer than the CCM list."""
    chronic_codes = filter_listed_codes(patient_codes(tables), get_ccm_codes(tables))
    return chronic_codes.groupBy(*PATIENT).agg(
        collect_sorted_set("code").alias("codes")
    )


def comorbidity_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Count patients per pair of chronic codes. Lift above 1 means above-chance co-occurrence.

    Pairs are built from listed codes rather than diagnosis rows, once per distinct code combination.
    The number of pairs is bounded by the code list, regardless of diagnosis or patient volume.
    """
    conditions = get_chronic_codes(open_tables(spark, source))
    combinations = checkpoint_frame(conditions.groupBy("codes").count())
    total_patients = combinations.agg(F.sum("count")).scalar()

    exploded = combinations.select("*", posexplode("codes").alias("place", "code_a"))
    patients_per_code = exploded.groupBy("code_a").agg(
        F.sum("count").alias("patients_a")
    )
    later_codes = F.slice("codes", col("place") + 2, size("codes"))
    pairs = (
        exploded.select("code_a", "count", explode(later_codes).alias("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("patients"))
        .join(patients_per_code, "code_a")
        .join(patients_per_code.toDF("code_b", "patients_b"), "code_b")
    )
    marginal_product = col("patients_a").cast("double") * col("patients_b")
    lift = col("patients").cast("double") * total_patients / marginal_product
    return pairs.select(
        "code_a", "code_b", "patients", "patients_a", "patients_b", lift.alias("lift")
    )


def frequent_condition_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_patients: int = 5,
    support_denominator: int = 1000,
) -> DataFrame:
    """Find frequent itemsets of two or more chronic codes using FP-growth.

    A set needs `min_patients` patients and 1 / `support_denominator` support among chronic patients.
    """
    conditions = checkpoint_frame(
        get_chronic_codes(open_tables(spark, source)).select("codes")
    )
    total_patients = conditions.count()
    min_count = max(min_patients, -(-total_patients // support_denominator))
    if total_patients < min_count:
        return spark.createDataFrame(
            [], "codes string, set_size int, patients bigint, support double"
        )

    # FP-growth uses ceil(minSupport * count). Subtracting 0.5 makes that exactly `min_count`.
    fp_growth = FPGrowth(
        itemsCol="codes", minSupport=(min_count - 0.5) / total_patients
    )
    itemsets = fp_growth.fit(conditions).freqItemsets.where(size("items") >= 2)
    return itemsets.select(
        format_codes(sort_array("items")).alias("codes"),
        size("items").alias("set_size"),
        col("freq").alias("patients"),
        (col("freq") / total_patients).alias("support"),
    )
