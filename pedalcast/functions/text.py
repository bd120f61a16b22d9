"""Parse numbers and flags from manually entered, locale-formatted text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_DECIMAL = r"[+-]?+[0-9]++(?:[.,][0-9]++)?+"
_GROUPED = r"\.*+[+-]?+\.*+[0-9][0-9.]*+(?:,\.*+[0-9][0-9.]*+)?+"
_SCIENTIFIC = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def clean_cell(text: Column | str) -> Column:
    """Trim the text and convert empty strings to null."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the text fully matches the pattern, ignoring surrounding ASCII whitespace."""
    return F.rlike(text, F.lit(rf"\A\s*+(?:{pattern})\s*+\z"))


def is_decimal(text: Column | str) -> Column:
    """Check for an optional sign, digits, and an optional fraction after a point or comma."""
    return matches(text, _DECIMAL)


def decimal_number(text: Column | str) -> Column:
    """Parse ``3,5`` or ``3.5`` as a double. Returns null for ``NaN``, ``1e3`` and other formats."""
    return F.when(is_decimal(text), _as_double(text))


def grouped_number(text: Column | str) -> Column:
    """Parse a double with dot thousands separators and a decimal comma, such as ``5.140.914,5``."""
    return F.when(matches(text, _GROUPED), _as_double(F.replace(text, F.lit("."))))


def scientific_number(text: Column) -> Column:
    """Parse a double in decimal or scientific notation, such as ``0.25`` or ``1e-05``."""
    return F.when(matches(text, _SCIENTIFIC), text.try_cast("double"))


def whole_number(text: Column, data_type: str = "int", signed: bool = False) -> Column:
    """Parse a digit string as an integer type. Returns null on invalid input or overflow."""
    pattern = "[+-]?[0-9]+" if signed else "[0-9]+"
    return F.when(matches(text, pattern), text.try_cast(data_type))


def _as_double(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
