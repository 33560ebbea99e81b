"""Reports on patient reachability and shared phone numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, count_if, explode

from careroster.functions.contacts import is_usable_email, usable_phone
from careroster.functions.text import empty_to_null, is_missing
from careroster.layouts import PATIENT
from careroster.operators.contacts import preferred_phone
from careroster.operators.frames import inline_table
from careroster.profiles import PROFILES, Profile
from careroster.sources.tables import Source, first_rows, open_tables, patient_rows


def contact_reachability(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Count patients per facility whose first row has a usable phone number or email address.

    `good_phone_lost` counts those whose usable home phone is overridden by an unusable cell phone.
    """
    patients = first_rows(
        open_tables(spark, source), profiles, ["home_phone", "cell_phone", "email"]
    )
    has_phone = col("by_phone")
    has_email = col("by_email")
    reachability_flags = {
        "by_phone": usable_phone(preferred_phone()).isNotNull(),
        "by_email": is_usable_email("email"),
    }
    counts = (
        patients.withColumns(reachability_flags)
        .groupBy("facility")
        .agg(
            count("*").alias("patients"),
            count_if(has_phone).alias("usable_phone"),
            count_if(~has_phone & usable_phone("home_phone").isNotNull()).alias(
                "good_phone_lost"
            ),
            count_if(has_email).alias("usable_email"),
            count_if(is_missing("email")).alias("placeholder_email"),
            count_if(~has_phone & ~has_email).alias("unreachable"),
        )
    )
    facilities = [{"facility": profile.name} for profile in profiles]
    return (
        inline_table(spark, facilities, "facility string")
        .join(counts, "facility", "left")
        .fillna(0)
    )


def shared_phone_numbers(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Find phone numbers shared by multiple patients, such as couples or care home residents."""
    phones = array(usable_phone("home_phone"), usable_phone("cell_phone"))
    return (
        patient_rows(open_tables(spark, source), profiles)
        .select(*PATIENT, "birth_date", explode(phones).alias("phone"))
        .dropna(subset="phone")
        .groupBy("phone")
        .agg(
            count_distinct(*PATIENT).alias("patients"),
            count_distinct("facility").alias("facilities"),
            count_distinct(empty_to_null("birth_date")).alias("birth_dates"),
        )
        .where(col("patients") > 1)
    )
