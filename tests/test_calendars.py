"""Service calendars against a day-by-day Python expansion of the masks."""

from __future__ import annotations

import calendar as pycal
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from railyard.functions.dates import easter_sunday
from railyard.plans.feed import Conversion
from railyard.sources.tables import load_export

# Easter Sunday of some years, as published in church calendars.
KNOWN_EASTER = {
    2000: dt.date(2000, 4, 23),
    2017: dt.date(2017, 4, 16),
    2024: dt.date(2024, 3, 31),
    2025: dt.date(2025, 4, 20),
    2026: dt.date(2026, 4, 5),
    2027: dt.date(2027, 3, 28),
    2038: dt.date(2038, 4, 25),
}


def test_easter(spark):
    df = spark.createDataFrame([(y,) for y in KNOWN_EASTER], "year int")
    got = {r.year: r.e for r in df.select("year", easter_sunday(F.col("year")).alias("e")).collect()}
    assert got == KNOWN_EASTER


def add_months(d, k):
    y, m = divmod(d.month - 1 + k, 12)
    return dt.date(d.year + y, m + 1, 1)


def expand(periods):
    days = {}
    for sid, start, _end, vt in periods:
        for k, word in enumerate(re.findall(r"[0-9A-Fa-f]{8}", vt or "")):
            first = add_months(start, k)
            bits = int(word, 16)
            for day in range(1, pycal.monthrange(first.year, first.month)[1] + 1):
                days[(sid, first.replace(day=day))] = bool(bits >> (day - 1) & 1)
    return days


def holidays(y0, y1):
    out = set()
    for y in range(y0, y1 + 1):
        out |= {dt.date(y, m, d) for m, d in [(1, 1), (1, 6), (5, 1), (10, 3), (11, 1), (12, 25), (12, 26)]}
        if y == 2017:
            out.add(dt.date(2017, 10, 31))
        e = KNOWN_EASTER.get(y)
        if e:
            out |= {e + dt.timedelta(days=o) for o in (-2, 1, 39, 50, 60)}
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_calendar_and_exceptions(spark, request, which):
    conv = Conversion(load_export(spark, request.getfixturevalue(which)))
    periods = [(r.service_id, r.start_date, r.end_date, r.vt) for r in conv.service_periods.collect()]
    days = expand(periods)

    got_days = {(r.service_id, r.date): r.active for r in conv.service_days.collect()}
    assert got_days == days

    want_cal = {}
    for sid, start, end, _vt in periods:
        flags = []
        for wd in range(7):
            mine = [a for (s, d), a in days.items() if s == sid and d.weekday() == wd]
            flags.append(1 if 2 * sum(mine) > len(mine) else 0)
        want_cal[sid] = (*flags, start, end)
    lo = min(p[1] for p in periods)
    hi = max(p[2] for p in periods)
    defaults = {"0": "1111100", "1": "1111110", "2": "0000010", "3": "0000001", "4": "0000011", "A": "1111111"}
    for sid, f in defaults.items():
        want_cal.setdefault(sid, (*[int(c) for c in f], lo, hi))
    got_cal = {r.service_id: tuple(r)[1:] for r in conv.calendar.collect()}
    assert got_cal == want_cal

    want_ex = {}
    for (sid, d), active in days.items():
        if active != bool(want_cal[sid][d.weekday()]):
            want_ex[(sid, d)] = 1 if active else 2
    for d in holidays(lo.year, hi.year):
        if d.weekday() <= 4:
            want_ex.update({("0", d): 2, ("3", d): 1, ("4", d): 1})
        elif d.weekday() == 5:
            want_ex.update({("1", d): 2, ("3", d): 1, ("4", d): 1})
    got_ex = {(r.service_id, r.date): r.exception_type for r in conv.calendar_dates.collect()}
    assert got_ex == want_ex


def test_running_dates_reproduce_the_mask(spark, small_dir):
    """Weekly pattern plus exceptions gives back exactly the mask's days."""
    conv = Conversion(load_export(spark, small_dir))
    periods = [(r.service_id, r.start_date, r.end_date, r.vt) for r in conv.service_periods.collect()]
    days = expand(periods)
    running = {(r.service_id, r.service_date) for r in conv.running_dates.collect()}
    for (sid, d), active in days.items():
        assert ((sid, d) in running) == active
