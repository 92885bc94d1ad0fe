"""Cleaning functions for manually entered names and contact details."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    translate,
    when,
)

# Placeholder values used in cleaned phone numbers, enriched orders and spreadsheet exports, respectively.
INVALID_PHONE = "Invalid phone"
UNKNOWN = "unknown"
MISSING_CELL = "NaN"

# Fast path: most names already match this pattern and skip the three regex replacements.
CLEAN_NAME_PATTERN = r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+){0,3}+\z"


def clean_name(name: Column) -> Column:
    """Normalize a name to ASCII letters, apostrophes and single spaces.

    A space before a lowercase letter is treated as a typo and removed: ``Jo hn Sm1th`` becomes ``John Smth``.
    """
    sanitized = regexp_replace(name, r"[^A-Za-z'\s]+", "")
    single_spaced = regexp_replace(sanitized, r"\s+", " ")
    cleaned = regexp_replace(single_spaced, r"\A[ ']+| (?=[a-z]|\z)", "")
    return when(name.rlike(CLEAN_NAME_PATTERN), name).otherwise(cleaned)


def clean_email(email: Column) -> Column:
    """Remove newlines from an email address."""
    return replace(email, lit("\n"))


def clean_address(address: Column) -> Column:
    """Replace each run of newlines in a postal address with a single space."""
    return regexp_replace(address, r"\n+", " ")


def clean_phone(phone: Column) -> Column:
    """Format a phone number as ``ddd-ddd-dddd``, with up to 20 extra digits as an extension after ``x``."""
    digits = regexp_replace(phone, r"\D+", "")
    formatted = regexp_replace(
        digits, r"\A(\d{3})(\d{3})(\d{4})(\d{0,20})\d*", "$1-$2-$3x$4"
    )
    return when(length(digits) >= 10, rtrim(formatted, lit("x"))).otherwise(
        INVALID_PHONE
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with ``unknown``."""
    return coalesce(text, lit(UNKNOWN))


def column_name(label: Column | str) -> Column:
    """Convert a field label to snake case, e.g. ``Order ID`` to ``order_id``."""
    return replace(lower(label), lit(" "), lit("_"))
