"""Helpers for text columns that contain personal data (PII)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, matching CSV extracts. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def pseudonym(identifier: Column | str) -> Column:
    """Return the SHA-256 hex digest of an identifier without normalizing it, or null if it is null or empty."""
    return F.sha2(empty_to_null(identifier), 256)
