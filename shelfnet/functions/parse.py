"""Validation and parsing of raw text columns.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation. Numbers are validated by pattern before the cast, so the cast
never raises under ANSI mode and junk text ('abc', '-', 'N/A') becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens the landed extracts use for "no value" (after trimming blanks).
NULL_TOKENS = ("", "N/A", "n/a")

# A plain decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim blanks; the null tokens become null."""
    t = F.trim(_col(c))
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def is_missing(c: str | Column) -> Column:
    """True when the raw value is null or a null token after trimming."""
    t = F.trim(_col(c))
    return t.isNull() | t.isin(*NULL_TOKENS)


def is_number(c: str | Column) -> Column:
    """True when the trimmed text is a decimal number (null for null input)."""
    return F.trim(_col(c)).rlike(DECIMAL_PATTERN)


def parse_number(c: str | Column) -> Column:
    """Parse decimal text as a double; anything else becomes null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def upper_trim(c: str | Column) -> Column:
    """Upper-cased, trimmed text (state codes)."""
    return F.upper(F.trim(_col(c)))


def lower_trim(c: str | Column) -> Column:
    """Lower-cased, trimmed text (types and names compared by rule)."""
    return F.lower(F.trim(_col(c)))


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, null when b is null or zero (never raises under ANSI)."""
    return F.when(b.isNotNull() & (b != 0), a / b)
