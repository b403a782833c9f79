"""Parsing number text of delivered trade lines.

Delivered files carry numbers as text. A field is valid when it matches the
patterns below (surrounding white space allowed) and fits the column type;
anything else is invalid and parses to NULL. Empty fields are NULL and never
invalid. All checks are JVM-side regular expressions and ``try_cast``, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and decimal digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def empty_to_null(text: Column) -> Column:
    """An empty field means no value."""
    return F.nullif(text, F.lit(""))


#: The white space allowed around a number (the characters of ``\s``).
WHITE_SPACE = " \t\n\x0b\f\r"


def _core(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE_SPACE))


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Integer text to ``type_name``; NULL when empty, malformed or out of range."""
    return F.when(text.rlike(INTEGER_TEXT), _core(text).try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """Decimal text to double; NULL when empty or malformed."""
    return F.when(text.rlike(DECIMAL_TEXT), _core(text).try_cast("double"))


def is_invalid(text: Column, parsed: Column) -> Column:
    """True for a non-empty field that did not parse."""
    return text.isNotNull() & (text != F.lit("")) & parsed.isNull()


def finite(value: Column) -> Column:
    """The value, with NaN and infinities turned into NULL."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def not_nan(value: Column) -> Column:
    """The value, with NaN turned into NULL (NaN counts as a missing price)."""
    return F.when(~F.isnan(value), value)
