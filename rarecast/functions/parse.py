"""Parsing of text codes, dates and times, in a strict and a lenient mode.

The text forms follow the records office export: dates as ``yyyy-MM-dd`` and
times as ``H:mm:ss`` with a fraction of 1 to 9 digits (the hour may lack its
leading zero). Validity is decided by a full-text pattern plus a calendar
check, so surrounding spaces or a missing fraction make a value invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-text patterns of a valid date and a valid time of day.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}\z"
# The same with a two-digit hour, as records must state it.
FULL_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}\z"
NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col) -> Column:
    """The date of ``yyyy-MM-dd`` text, or null when it is not a real date."""
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def valid_time(col) -> Column:
    return _c(col).rlike(TIME_PATTERN)


def hour_of(col) -> Column:
    """Hour of day of ``H:mm:ss.f`` text as an int, or null when it does not parse."""
    c = _c(col)
    return F.when(valid_time(c), F.split(c, ":").getItem(0).cast("int"))


def year_of(col) -> Column:
    return F.year(parse_date(col))


def month_of(col) -> Column:
    return F.month(parse_date(col))


def strict(value: Column, source, what: str) -> Column:
    """``value``, failing the query when the source is non-null but unparsed,
    or when the source itself is null."""
    s = _c(source)
    return (F.when(s.isNull(), F.raise_error(F.lit(f"{what}: missing value")))
            .when(value.isNull(), F.raise_error(F.concat(F.lit(f"{what}: cannot parse '"), s, F.lit("'"))))
            .otherwise(value))


def strict_int(col, what: str = "integer") -> Column:
    """Integer value of text; a null or non-integer value fails the query."""
    c = _c(col)
    parsed = F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), c.try_cast("int"))
    return strict(parsed, c, what)


def to_number(col) -> Column:
    """Lenient numeric reading: text that is not a number (or NaN) becomes null."""
    text = _c(col).cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
