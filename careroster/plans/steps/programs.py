"""Steps that derive programs and devices from a row's codes, using the main screening logic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from careroster.functions.codes import format_codes
from careroster.operators.programs import CCM, RPM
from careroster.operators.schema import FLAG_COLUMN
from careroster.plans.screening.verdicts import verdicts
from careroster.profiles import OFFICE_VISIT, WIDE_CODES, Profile
from careroster.sources.tables import Source, open_tables


def ccm_code_match(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Return each row's codes that match the chronic care (CCM) code list."""
    return _select_program_columns(
        spark, source, profile, format_codes(CCM.codes).alias("ccm_filtered_diagnoses")
    )


def rpm_code_match(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Return each row's codes that match the facility's remote monitoring (RPM) code list."""
    return _select_program_columns(
        spark, source, profile, format_codes(RPM.codes).alias("rpm_filtered_diagnoses")
    )


def ccm_qualify(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Label rows that have two or more CCM codes."""
    return _select_program_columns(spark, source, profile, CCM.label)


def rpm_qualify(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Label rows that have at least one RPM code."""
    return _select_program_columns(spark, source, profile, RPM.label)


def monitoring_reason(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Populate the monitoring reason for rows that qualify for RPM."""
    return _select_program_columns(
        spark, source, profile, RPM.label, "rpm_monitoring_reason"
    )


def no_program(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Flag rows that qualify for neither program."""
    return _select_program_columns(
        spark,
        source,
        profile,
        CCM.label,
        RPM.label,
        col("no_program").alias(FLAG_COLUMN),
    )


def device_lookup(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Return the device from the first rule that matches each row's RPM codes."""
    return _select_program_columns(spark, source, profile, "rpm_device", devices=True)


def device_to_data_point(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Return each row's device and the data point derived from it."""
    return _select_program_columns(
        spark, source, profile, "rpm_device", "rpm_data_point", devices=True
    )


def data_point_lookup(
    spark: SparkSession, source: Source, *, profile: Profile = WIDE_CODES
) -> DataFrame:
    """Return the data point from the first rule that matches each row's RPM codes."""
    return _select_program_columns(
        spark, source, profile, "rpm_data_point", devices=True
    )


def data_point_to_device(
    spark: SparkSession, source: Source, *, profile: Profile = WIDE_CODES
) -> DataFrame:
    """Return each row's data point and the device that measures it."""
    return _select_program_columns(
        spark, source, profile, "rpm_data_point", "rpm_device", devices=True
    )


def _select_program_columns(
    spark: SparkSession,
    source: Source,
    profile: Profile,
    *columns: Column | str,
    devices: bool = False,
) -> DataFrame:
    if not profile.has_programs:
        raise ValueError(
            f"{profile.name} enrolls by insurance alone and has no programs"
        )
    eligibility_df = verdicts(open_tables(spark, source), [profile], devices=devices)
    return eligibility_df.select("row_id", "mrn", *columns)
