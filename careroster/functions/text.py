"""Text expressions. A space is U+0020 only: tabs and no-break spaces are ordinary characters."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    lit,
    lower,
    nullif,
    regexp_replace,
    substr,
    translate,
    trim,
    upper,
    when,
)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_missing(text: Column | str) -> Column:
    """Check whether the text is null or empty. Spaces count as a value."""
    return or_empty(text) == ""


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or all spaces."""
    return is_missing(trim(text))


def is_not_blank(text: Column | str) -> Column:
    """Check for a non-space character. Null input returns null, which lets scans skip nulls."""
    return trim(text) != ""


def is_spaces(text: Column | str) -> Column:
    """Check whether the text is non-empty and contains only spaces."""
    return is_blank(text) & ~is_missing(text)


def folded(text: Column | str) -> Column:
    """Trim and lowercase the text, returning null if it is blank."""
    return when(is_not_blank(text), lower(trim(text)))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def capitalized(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest: `MARY ANN` becomes `Mary ann`."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")
