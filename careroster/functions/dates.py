"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, to_date, trunc, when


def strict_date(column: str) -> Column:
    """Parse a string column strictly as yyyy-MM-dd, returning null for invalid dates."""
    text = col(column)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's calendar month."""
    return trunc(to_date(timestamp), "month")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from one timestamp column to another."""
    seconds = (col(end) - col(start)).cast("decimal(18, 6)")
    return seconds.cast("double") / 3600
