"""Decimal-comma text: parsing and classifying values such as ``23,99``.

Every ``,`` is read as ``.`` and surrounding white space is ignored. ``NaN``
reads as NaN. Anything else that is not a plain decimal number (``1.234,56``
with a thousands dot, ``N/D``, ``-``, ``#VALUE!``, the empty string) is
unreadable and parses to null.

Readability is one regular expression on the raw text, so a row filter on it
never has to evaluate the parse itself; parsing is a character translation
and a cast. Everything is a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number with ',' or '.' as its one decimal separator, optional sign and
# exponent, and optional surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Not-a-number, in any letter case, with optional surrounding white space.
NAN_PATTERN = r"^\s*(?i:nan)\s*$"
# Joins several texts so that one pattern can test them all (see numbers_pattern).
JOIN_CHAR = "\u0001"


def numbers_pattern(count: int, sep: str = JOIN_CHAR) -> str:
    """A pattern matching exactly ``count`` numbers joined by ``sep``."""
    one = NUMBER_PATTERN[1:-1]
    if count == 1:
        return NUMBER_PATTERN
    return "^(?:" + one + sep + "){" + str(count - 1) + "}" + one + "$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_decimal_text(c: str | Column) -> Column:
    """The text with ',' read as '.' and surrounding white space removed."""
    return F.regexp_replace(F.translate(_col(c), ",", "."), r"^\s+|\s+$", "")


def is_number_text(c: str | Column) -> Column:
    """Text that parses to a number other than NaN (false for null)."""
    return _col(c).rlike(NUMBER_PATTERN)


def is_nan_text(c: str | Column) -> Column:
    return _col(c).rlike(NAN_PATTERN)


def parse_decimal_comma(c: str | Column, strict: bool = False) -> Column:
    """Parse decimal-comma text to double; unreadable text gives null.

    With ``strict=True`` unreadable non-null text raises an error instead.
    """
    raw = _col(c)
    value = F.translate(raw, ",", ".").cast("double")
    parsed = F.when(raw.rlike(NUMBER_PATTERN), value).when(raw.rlike(NAN_PATTERN), F.lit(float("nan")))
    if strict:
        error = F.raise_error(F.concat(F.lit("unreadable decimal text: "), raw)).cast("double")
        return F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(parsed, error))
    return parsed


def decimal_text_status(c: str | Column) -> Column:
    """How a raw value parses: 'null', 'parsed', 'nan' or 'unreadable'."""
    raw = _col(c)
    return (F.when(raw.isNull(), F.lit("null"))
            .when(raw.rlike(NUMBER_PATTERN), F.lit("parsed"))
            .when(raw.rlike(NAN_PATTERN), F.lit("nan"))
            .otherwise(F.lit("unreadable")))


def is_unreadable(c: str | Column) -> Column:
    """Non-null text that is no number ('NaN' is readable)."""
    raw = _col(c)
    return raw.isNotNull() & ~raw.rlike(NUMBER_PATTERN) & ~raw.rlike(NAN_PATTERN)
