"""String expressions for the record formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a ';'-separated record: plain and double-quoted runs in any
# order, where a quoted run may hold ';' and ends with the record at the
# latest.  Each match starts at its separator, so the payload is prefixed with
# ';' and no match is ever empty.
FIELD_PATTERN = ';((?:[^;"]+|"[^"]*(?:"|$))*+)'


def split_fields(payload: Column) -> Column:
    """Split a record payload on ';' outside double quotes, quotes removed.

    Empty fields (also ``""``) become NULL; a doubled quote inside a quoted text
    is removed like any other.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(";"), payload), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.nullif(F.replace(f, F.lit('"'), F.lit("")), F.lit("")))


def count_fields(payload: Column) -> Column:
    return F.size(F.regexp_extract_all(F.concat(F.lit(";"), payload), F.lit(FIELD_PATTERN), 1))


def field(fields: Column, position: int) -> Column:
    """1-based field of a split record; NULL past the end."""
    return F.get(fields, position - 1)


def clock(minutes: Column) -> Column:
    """Minutes after service-day midnight as 'HH:MM:00'; hours may pass 24."""
    two_digits = lambda n: F.when(n.between(0, 9), F.concat(F.lit("0"), n.cast("string"))).otherwise(n.cast("string"))
    return F.concat(two_digits(F.floor(minutes / 60)), F.lit(":"), two_digits(F.pmod(minutes, F.lit(60))), F.lit(":00"))


def clock_minutes(clock_text: Column) -> Column:
    """Inverse of :func:`clock`."""
    parts = F.split(clock_text, ":")
    return (F.get(parts, 0).cast("int") * 60 + F.get(parts, 1).cast("int")).cast("int")


def leading_digits(col: Column) -> Column:
    return F.regexp_extract(col, "^([0-9]*)", 1)


def empty_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))
