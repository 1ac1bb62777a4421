"""Strict number parsing: text must look like a number before it is cast, so padding or junk gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would also match before a last line break.
# Base-10 integer with an optional sign and no spaces.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal number with an optional sign, fraction and exponent, and no spaces.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text) -> Column:
    """Integer text that fits in 64 bits, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_int(text) -> Column:
    """Integer text that fits in 32 bits, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_double(text) -> Column:
    """Decimal text as a double, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_decimal(text, precision: int = 38, scale: int = 18) -> Column:
    """Decimal text as an exact decimal, for sums that must not pick up rounding error."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))
