"""Rows that are odd but legal, or broken, on their own and by hand."""

from __future__ import annotations

import datetime as dt

from fixtures import rec
from pyspark.sql import functions as F

from railyard.functions.text import count_fields, split_fields
from railyard.plans import calendars as C
from railyard.plans import stops as S
from railyard.sources.export_files import staging
from railyard.sources.tables import from_frames


def test_fields_split_outside_quotes_only(spark):
    texts = ['1;"Gasthof ""Krone""";2', 'a"b;c"d;e', '"";;x', '"open;end', "", 'x;"a;b"']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(split_fields(F.col("t")).alias("f"), count_fields(F.col("t")).alias("n")).orderBy("i").collect()
    assert [r.f for r in rows] == [["1", "Gasthof Krone", "2"], ["ab;cd", "e"], [None, None, "x"], ["open;end"], [None], ["x", "a;b"]]
    assert [r.n for r in rows] == [3, 2, 3, 1, 1, 2]


def test_period_that_ends_before_it_starts(spark):
    days = ", ".join(f"{d} int" for d in C.WEEKDAYS)
    rows = [("A01", *[1] * 7, dt.date(2026, 3, 1), dt.date(2026, 2, 1)), ("A02", *[1] * 7, dt.date(2026, 3, 1), dt.date(2026, 3, 2))]
    calendar = spark.createDataFrame(rows, f"service_id string, {days}, start_date date, end_date date")
    added = spark.createDataFrame([("A01", dt.date(2026, 5, 1), 1)], "service_id string, date date, exception_type int")
    got = {(r.service_id, r.service_date.isoformat()) for r in C.service_running_dates(calendar, added).collect()}
    assert got == {("A01", "2026-05-01"), ("A02", "2026-03-01"), ("A02", "2026-03-02")}
    assert [r.service_id for r in C.reversed_periods(calendar).collect()] == ["A01"]


def test_entrances_have_a_position_but_are_no_stops(spark):
    lines = [
        "tbl;Stop",
        rec(64, {1: 1, 3: 1000001, 39: "Markt"}),
        "tbl;Stop_hst_steig",
        rec(37, {1: 1, 2: 0, 3: 11, 5: "1"}),
        rec(37, {1: 1, 2: 1, 3: 12, 5: "EingangNord"}),
    ]
    table = spark.createDataFrame([("haltestellen.rg1", i, t) for i, t in enumerate(lines)], "file string, line_no bigint, text string")
    own = S.owners(staging(from_frames(table, table.limit(0))))
    assert {r.stop_id: r.kind for r in own.collect()} == {"1000001": "parent", "10000011": "platform", "1000001EingangNord": "entrance"}
    assert {r.stop_id for r in S.flagged_stops(own).collect()} == {"1000001", "10000011"}
