"""Clean roster names, phone numbers and email addresses, and populate provider columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, translate

from careroster.functions.text import capitalized, empty_to_null, is_missing, or_empty
from careroster.operators.frames import earliest_per_key
from careroster.operators.updates import update_from_lookup, update_where
from careroster.profiles import Provider


def capitalize(roster: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Uppercase the first character and lowercase the rest in each of the given columns."""
    return roster.withColumns({column: capitalized(column) for column in columns})


def strip_chars(frame: DataFrame, columns: Sequence[str], characters: str) -> DataFrame:
    """Remove all occurrences of the given characters from the columns."""
    return frame.withColumns(
        {column: translate(column, characters, "") for column in columns}
    )


def preferred_phone() -> Column:
    """Return the cell phone unchanged, falling back to the home phone if it is null or empty."""
    return coalesce(empty_to_null("cell_phone"), "home_phone")


def prefer_cell_phone(roster: DataFrame) -> DataFrame:
    """Overwrite `home_phone`, the only number outreach dials, with the preferred phone."""
    return roster.withColumn("home_phone", preferred_phone())


def fill_email(roster: DataFrame, prefix: str, domain: str) -> DataFrame:
    """Fill missing email addresses with the placeholder `<prefix>+<mrn>@<domain>`."""
    placeholder = concat(lit(f"{prefix}+"), or_empty("mrn"), lit(f"@{domain}"))
    return update_where(roster, {"email": placeholder}, is_missing("email"))


def set_enrollment_date(roster: DataFrame, run_date: date) -> DataFrame:
    """Set `enrollment_date` to the run date as a yyyy-MM-dd string."""
    return roster.withColumn("enrollment_date", lit(run_date.isoformat()))


def set_provider(roster: DataFrame, provider: Provider) -> DataFrame:
    """Assign the same provider to every row."""
    return roster.withColumns(
        {
            "provider_full_name": lit(provider.name),
            "provider_email": lit(provider.email),
        }
    )


def with_provider_full_name(roster: DataFrame) -> DataFrame:
    """Concatenate first and last name into `provider_full_name`, which is null if either is."""
    full_name = concat("provider_first_name", lit(" "), "provider_last_name")
    return roster.withColumn("provider_full_name", full_name)


def look_up_provider(
    roster: DataFrame, directory: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Fill `provider_<column>` from the earliest directory entry with the provider's full name."""
    entries = directory.select(
        "row_id",
        col("provider_name").alias("provider_full_name"),
        *(col(column).alias(f"provider_{column}") for column in columns),
    )
    lookup = earliest_per_key(entries, ["provider_full_name"]).drop("row_id")
    return update_from_lookup(roster, lookup, ["provider_full_name"])
