"""Column expressions over sheet cell text.

All parsing is strict about form and lenient about failure: a helper either
returns the typed value or null, and a matching ``*_fails`` predicate tells a
non-null cell that does not parse. Everything is a built-in Spark expression,
so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .. import presets
from ..spec import COERCED_TIMESTAMP, DECIMAL, DECIMAL_TYPE, LONG, STRING, TIMESTAMP

# Plain decimal text: optional sign, digits, optional point and fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
ISO_DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-5][0-9]))?\z"
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def is_missing_token(c: Column, tokens=presets.MISSING_TOKENS) -> Column:
    return c.isin(list(tokens))


def null_missing(c: Column, tokens=presets.MISSING_TOKENS) -> Column:
    """Null where the text is exactly one of the missing-value tokens."""
    return F.when(~is_missing_token(c, tokens) | c.isNull(), c)


def is_filled(c: Column) -> Column:
    """A cell holding something other than null or the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def parse_long(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_decimal(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(DECIMAL_TYPE))


def _part(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i).try_cast("int")


def parse_iso_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``; impossible dates give null."""
    has_time = F.regexp_extract(c, ISO_DATE_TIME, 4) != F.lit("")
    value = F.try_make_timestamp_ntz(
        _part(c, ISO_DATE_TIME, 1), _part(c, ISO_DATE_TIME, 2), _part(c, ISO_DATE_TIME, 3),
        F.when(has_time, _part(c, ISO_DATE_TIME, 5)).otherwise(F.lit(0)),
        F.when(has_time, _part(c, ISO_DATE_TIME, 6)).otherwise(F.lit(0)),
        F.when(has_time, _part(c, ISO_DATE_TIME, 7)).otherwise(F.lit(0)).cast("decimal(16,6)"),
    )
    return F.when(c.rlike(ISO_DATE_TIME), value)


def parse_day_first_date(c: Column) -> Column:
    """``d/M/yyyy`` (one or two digit day and month) at midnight."""
    value = F.try_make_timestamp_ntz(
        _part(c, DAY_FIRST_DATE, 3), _part(c, DAY_FIRST_DATE, 2), _part(c, DAY_FIRST_DATE, 1),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(c.rlike(DAY_FIRST_DATE), value)


def coerce_timestamp(c: Column) -> Column:
    """ISO forms first, then day-first dates; anything else becomes null."""
    return F.coalesce(parse_iso_timestamp(c), parse_day_first_date(c))


def parse_as(kind: str, c: Column) -> Column:
    """Typed value of a cell for a declared kind (null when it does not parse)."""
    if kind == STRING:
        return c
    if kind == LONG:
        return parse_long(c)
    if kind == DECIMAL:
        return parse_decimal(c)
    if kind == TIMESTAMP:
        return parse_iso_timestamp(c)
    if kind == COERCED_TIMESTAMP:
        return coerce_timestamp(c)
    raise ValueError(kind)


def cast_fails(kind: str, c: Column) -> Column:
    """True for a non-null cell that the declared kind refuses."""
    if kind in (STRING, COERCED_TIMESTAMP):
        return F.lit(False)
    return c.isNotNull() & parse_as(kind, c).isNull()


def decimal_text(c: Column) -> Column:
    """A decimal as text with four decimals; null stays null."""
    return F.format_string("%.4f", c.cast(DECIMAL_TYPE))


def value_text(c: Column) -> Column:
    """Text form of a typed value for reports: bigint digits, 4-place decimals."""
    return c.cast("string")
