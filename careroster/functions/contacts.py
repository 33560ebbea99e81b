"""Expressions for phones, emails, names, postal addresses and medical record numbers (MRNs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    trim,
    when,
)

from careroster.functions.logic import is_true
from careroster.functions.text import ascii_upper, digits, empty_to_null

# Placeholders that front desk staff enter when a required field is unknown.
PLACEHOLDER_EMAIL = "none@example.com"
PLACEHOLDER_BIRTH_DATES = ("1900-01-01", "UNKNOWN")

ADDRESS_PARTS = ("address_line1", "city", "state", "zip")
_ADDRESS_PATTERN = (
    r"(?s)\A(.+)(?:, |\n)([^,\n]+), ([A-Z]{2}) ([0-9]{5}(?:-[0-9]{4})?)\z"
)
_PHONE_PATTERN = r"\A1?(?!([0-9])\1{9}\z)([0-9]{10})\z"


def usable_phone(phone: Column | str) -> Column:
    """Normalize a phone number to ten digits without the country code, or null if invalid.

    One digit repeated ten times is a placeholder and is treated as invalid.
    """
    return empty_to_null(regexp_extract(digits(phone), _PHONE_PATTERN, 2))


def is_usable_email(email: Column | str) -> Column:
    """Check for exactly one `@` with text on both sides, rejecting spaces and the placeholder."""
    well_formed = rlike(email, lit(r"\A[^@ ]+@[^@ ]+\z"))
    return is_true(well_formed & (lower(email) != PLACEHOLDER_EMAIL))


def loose_mrn(mrn: Column | str) -> Column:
    """Uppercase an MRN and remove spaces and leading zeros, as spreadsheets can alter all three."""
    return ascii_upper(ltrim(replace(mrn, lit(" ")), lit("0")))


def parse_name(name: Column | str) -> dict[str, Column]:
    """Split `Last, First` at its last comma. A value with no comma is treated as the last name."""
    first = when(contains(name, lit(",")), substring_index(name, ",", -1))
    last = regexp_replace(name, r",[^,]*\z", "")
    return {
        "first_name": empty_to_null(trim(first)),
        "last_name": empty_to_null(trim(last)),
    }


def parse_address(address: Column | str) -> dict[str, Column]:
    """Parse `street, city, ST 12345`. All parts are null if the address has another format."""
    return {
        part: empty_to_null(regexp_extract(address, _ADDRESS_PATTERN, group))
        for group, part in enumerate(ADDRESS_PARTS, start=1)
    }
