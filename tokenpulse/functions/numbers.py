"""Numbers sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
# Spark's own cast would also accept forms such as "1d", "1f", "NaN" or "Infinity".
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_decimal_text(text: Column) -> Column:
    """True when the text, with surrounding spaces removed, is a decimal number."""
    return F.trim(text).rlike(DECIMAL_PATTERN)


def decimal_text_to_double(text: Column) -> Column:
    """The text as a DOUBLE; NULL when NULL or not a decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
