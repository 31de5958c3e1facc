"""Date expressions: Gregorian Easter, weekdays, day masks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

# 8-hex-digit word of a day mask (one word per month).
MASK_WORD_PATTERN = "[0-9A-Fa-f]{8}"


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian algorithm)."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100)
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4)
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    t = h + l_ - 7 * m + 114
    month = F.floor(t / 31)
    day = F.pmod(t, F.lit(31)) + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


def weekday(date: Column) -> Column:
    """0 for Monday … 6 for Sunday."""
    return F.weekday(date)


def mask_words(vt: Column) -> Column:
    return F.regexp_extract_all(vt, F.lit(f"({MASK_WORD_PATTERN})"), 1)


def mask_bit(word: Column, day_of_month: Column) -> Column:
    """Bit ``day - 1`` (least significant first) of a hex word, as boolean."""
    value = F.conv(word, 16, 10).cast("bigint")
    return F.getbit(value, day_of_month - 1) == 1
