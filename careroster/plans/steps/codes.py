"""Steps that parse raw diagnosis fields into code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, transform

from careroster.functions.codes import format_codes
from careroster.operators import codes
from careroster.operators.contacts import strip_chars
from careroster.operators.skew import enrich_by_key
from careroster.profiles import OFFICE_VISIT, SINGLE_PROVIDER, WIDE_CODES, Profile
from careroster.sources.tables import Source, filter_by_facilities, open_tables, roster


def combine_wide_codes(
    spark: SparkSession, source: Source, *, profile: Profile = WIDE_CODES
) -> DataFrame:
    """Concatenate each roster row's code columns into one comma-separated string."""
    roster_df = roster(open_tables(spark, source), profile)
    return codes.combine_columns(roster_df, profile.code_columns, "cell").select(
        "row_id", "mrn", "cell"
    )


def collapse_delimiters(
    spark: SparkSession, source: Source, *, profile: Profile = WIDE_CODES
) -> DataFrame:
    """Collapse consecutive commas in the combined code string."""
    return codes.collapse_delimiters(
        combine_wide_codes(spark, source, profile=profile), "cell"
    )


def strip_spaces(
    spark: SparkSession, source: Source, *, profile: Profile = WIDE_CODES
) -> DataFrame:
    """Remove all spaces from the collapsed code string, including those inside a code."""
    return strip_chars(
        collapse_delimiters(spark, source, profile=profile), ["cell"], " "
    )


def canonical_codes(
    spark: SparkSession, source: Source, *, profile: Profile = WIDE_CODES
) -> DataFrame:
    """Normalize the combined code string to a sorted, deduplicated code list."""
    normalized_df = codes.normalize_codes(
        combine_wide_codes(spark, source, profile=profile), "cell"
    )
    return normalized_df.select(
        "row_id", "mrn", format_codes("cell").alias("combined_diagnoses")
    )


def explode_codes(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Explode a facility's diagnosis records into one row per code."""
    diagnoses_df = filter_by_facilities(
        open_tables(spark, source)["patient_diagnoses"], [profile]
    )
    return codes.explode_codes(diagnoses_df.select("mrn", "code"))


def collect_codes(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """List each MRN's codes with their occurrence counts, e.g. `E11.9 x1, I10 x3`."""
    counts_df = codes.collect_code_counts(
        explode_codes(spark, source, profile=profile), ["mrn"]
    )
    formatted_counts = transform(
        "tally", lambda x: format_string("%s x%d", x.code, x.mentions)
    )
    return counts_df.select("mrn", format_codes(formatted_counts).alias("codes"))


def attach_diagnoses(
    spark: SparkSession, source: Source, *, profile: Profile = SINGLE_PROVIDER
) -> DataFrame:
    """Join each patient's diagnosis code list to the roster on MRN."""
    patient_codes_df = codes.collect_distinct_codes(
        explode_codes(spark, source, profile=profile), ["mrn"]
    )
    lookup_df = patient_codes_df.select(
        "mrn", format_codes("codes").alias("combined_diagnoses")
    )
    roster_df = roster(open_tables(spark, source), profile).select("row_id", "mrn")
    return enrich_by_key(roster_df, ["mrn"], ["row_id"], lookups=[lookup_df])
