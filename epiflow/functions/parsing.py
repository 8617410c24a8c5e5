"""Strict text-to-value parsing as column expressions.

Landed files are plain comma-separated text with no quoting rule, so every
field is a string.  These helpers turn a field into a typed value or NULL
without ever raising, which keeps the whole pipeline inside whole-stage code
generation and makes a dirty line a dropped (or quarantined) row rather than a
failed job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, digits only; leading zeros allowed ("05").
INT_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction or a bare fraction, and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A year-month-day date with optional zero padding of month and day.
LOOSE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# A strictly padded yyyy-mm-dd date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# The literal text that the curated source uses for a missing measure.
NAN_TEXT = "NaN"


def split_fields(line: Column | str) -> Column:
    """Split a line at every comma, keeping empty trailing fields."""
    return F.split(_col(line), ",", -1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(_col(fields), index)


def is_int_text(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(INT_PATTERN), F.lit(False))


def is_number_text(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_int(c: Column | str) -> Column:
    """Decimal integer text to INT; NULL when it is not one or overflows."""
    c = _col(c)
    return F.when(is_int_text(c), c.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    """Decimal integer text to BIGINT; NULL when it is not one or overflows."""
    c = _col(c)
    return F.when(is_int_text(c), c.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Decimal number text to DOUBLE; NULL otherwise (``NaN`` included)."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast("double"))


def parse_double_or_nan(c: Column | str) -> Column:
    """Decimal number text to DOUBLE, where the text ``NaN`` gives NaN."""
    c = _col(c)
    return F.when(c == F.lit(NAN_TEXT), F.lit(float("nan"))).otherwise(parse_double(c))


def parse_loose_date(c: Column | str) -> Column:
    """Year-month-day text to DATE, padding optional; NULL for impossible dates."""
    c = _col(c)
    return F.when(c.rlike(LOOSE_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def is_missing_text(c: Column | str) -> Column:
    """A field is missing when it is absent (NULL), empty or exactly ``NaN``."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit(NAN_TEXT))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
