"""Patient code lists, program qualification and device assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    min_by,
    posexplode_outer,
    struct,
)

from careroster.functions.codes import (
    code_count,
    format_codes,
    collect_sorted_set,
    split_codes,
)
from careroster.layouts import PATIENT
from careroster.operators.codes import unpivot_codes
from careroster.operators.frames import broadcast_if_small
from careroster.operators.programs import (
    CCM,
    RPM,
    collect_matches,
    resolve_device_rules,
    mark_programs,
    filter_listed_codes,
    with_qualifying_programs,
)
from careroster.profiles import WIDE_CODES, Profile
from careroster.sources.tables import (
    Source,
    code_lists,
    filter_valid_mrns,
    open_tables,
    patient_codes,
    roster,
    get_rpm_codes,
)


def patient_code_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each patient's diagnosis entries into one sorted list of distinct codes."""
    diagnoses = filter_valid_mrns(open_tables(spark, source)["patient_diagnoses"])
    codes = diagnoses.select(
        *PATIENT, posexplode_outer(split_codes("code")).alias("place", "code")
    )
    # Count each entry once, at its first code. Pre-aggregating by code reduces per-account skew.
    is_first = coalesce("place", lit(0)) == 0
    distinct_codes = codes.groupBy(*PATIENT, "code").agg(
        count_if(is_first).alias("entries")
    )
    return distinct_codes.groupBy(*PATIENT).agg(
        F.sum("entries").alias("diagnosis_rows"),
        count("code").alias("code_count"),
        format_codes(collect_sorted_set("code")).alias("combined_diagnoses"),
    )


def unpivot_wide_codes(
    spark: SparkSession, source: Source, *, profile: Profile = WIDE_CODES
) -> DataFrame:
    """Unpivot a roster's code columns into one row per roster row and code.

    A slot is the 1-based index of a code column; the last slot holds the codes of the last visit.
    """
    roster_df = roster(open_tables(spark, source), profile)
    codes = unpivot_codes(roster_df, ["row_id", "mrn"], profile.code_columns)
    in_last_visit = col("last_slot") == len(profile.code_columns)
    return codes.withColumn("in_last_visit", in_last_visit).drop("last_slot")


def qualify_programs(spark: SparkSession, source: Source) -> DataFrame:
    """Determine which programs each diagnosed patient qualifies for based on their codes."""
    tables = open_tables(spark, source)
    diagnoses = filter_valid_mrns(tables["patient_diagnoses"])
    codes = diagnoses.select(*PATIENT, explode_outer(split_codes("code")).alias("code"))
    return with_qualifying_programs(
        collect_matches(mark_programs(codes, code_lists(tables)), PATIENT)
    ).select(
        *PATIENT,
        format_codes(CCM.codes).alias("ccm_filtered_diagnoses"),
        CCM.label,
        format_codes(RPM.codes).alias("rpm_filtered_diagnoses"),
        RPM.label,
        "rpm_monitoring_reason",
    )


def assign_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each patient with an RPM code the device from the first matching rule.

    Devices from the other matching rules are listed in `other_devices`.
    """
    tables = open_tables(spark, source)
    patient_rpm_codes = filter_listed_codes(
        patient_codes(tables), get_rpm_codes(tables)
    )
    rules = broadcast_if_small(resolve_device_rules(tables["device_rules"]))
    rule = struct(
        "rule_row_id", col("code").alias("rule_code"), "rpm_device", "rpm_data_point"
    )
    assignments = (
        patient_rpm_codes.join(rules, ["facility", "code"], "left")
        .groupBy(*PATIENT)
        .agg(
            min_by(rule, "rule_row_id").alias("rule"),
            collect_sorted_set("rpm_device").alias("devices"),
        )
    )
    return assignments.select(
        *PATIENT,
        "rule.*",
        code_count("devices").alias("device_options"),
        format_codes(array_except("devices", array("rule.rpm_device"))).alias(
            "other_devices"
        ),
    )
