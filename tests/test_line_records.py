"""Record decoders and the timetable built from one made-up line file."""

from __future__ import annotations

from fixtures import fa, tiny_export
from pyspark.sql import functions as F

from railyard.plans.feed import Conversion
from railyard.sources import line_files as L


def lines_df(spark, rows):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(rows, 1)], "file string, line_no bigint, text string")


def test_stop_pattern_strips_leading_zeros_and_rejects_bad_counts(spark):
    df = lines_df(spark, ["FW002H0100000201000004", "FW003H01000002", "FW000H"])
    rows = L.stop_patterns(df).orderBy("line_no", "pos").collect()
    assert [(r.line_no, r.pos, r.station_id, r.direction) for r in rows] == [(1, 0, "1000002", "H"), (1, 1, "1000004", "H")]
    valid = {r.line_no: r.valid for r in L.fw_records(df).collect()}
    assert valid == {1: True, 2: False, 3: False}


def test_timing_pattern_run_length_and_skips(spark):
    df = lines_df(spark, ["FTH00007  01*0302-$|*02-05N"])
    rows = L.timing_patterns(df).orderBy("pos").collect()
    assert rows[0].pattern_id == "H00007"
    assert [r.delta_min for r in rows] == [1, 2, 2, 2, None, None, None, None, None, 5]


def test_trip_record_fields(spark):
    df = lines_df(spark, [fa("R", "3", "0042", "2510", "00003", vehicle="T"), "FA garbage"])
    rows = L.trip_records(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.direction, r.day_type, r.trip_key, r.start_min, r.pattern_id) == ("R", "3", "0042", 25 * 60 + 10, "R00003")
    assert r.vehicle_type == "T"
    assert r.restriction is None and r.train is None and r.notice is None


def test_vehicle_type_and_restriction_are_told_apart(spark):
    # Made up: what follows the timing pattern, with the vehicle type and restriction in it.
    marks = {" aB ": (None, "aB"), "BUaB ": ("BU", "aB"), "T A06 ": ("T", "A06"), " A06 ": (None, "A06"), "T   ": ("T", None), "  Sa1 ": (None, "Sa1"), "    ": (None, None)}
    df = lines_df(spark, [f"FAH000010000000000800100001{m}   01220422922955128000" for m in marks] + ["FAH000010000000000800100001ABCDEF01220422922955128000"])
    rows = {r.line_no: (r.vehicle_type, r.restriction) for r in L.trip_records(df).collect()}
    assert rows == dict(enumerate(marks.values(), 1))


def test_trip_record_with_all_fields(spark):
    texts = [
        "FAH276570000000001932100001R1    A06   92926  N  IRE     03604106334965132000",
        "FAH027840000000000555100002      66802  S     03827167789780554000",
        "FAR00013000000000074110000210    00259566690408925000",
        # Stray text in front or a missing key: not a trip.
        "FA xH027840000000000555100002      66802  N  S     03827167789780554000",
        "FAH0278400001000000555100002      66802  N  S     03827167789780554000",
    ]
    df = lines_df(spark, texts)
    rows = {r.line_no: r for r in L.trip_records(df).collect()}
    fields = lambda r: (r.trip_key, r.start_min, r.pattern_id, r.vehicle_type, r.restriction, r.train)
    assert {n: fields(r) for n, r in rows.items()} == {
        1: ("7657", 19 * 60 + 32, "H00001", "R1", "A06", "IRE92926"),
        2: ("2784", 5 * 60 + 55, "H00002", None, None, "S66802"),
        3: ("0013", 7 * 60 + 41, "R00002", "10", None, None),
    }
    assert [(r.line_no, r.reason) for r in L.unparsed_records(df).orderBy("line_no").collect()] == [(4, "fa_unparsed"), (5, "fa_unparsed")]


def test_records_with_text_in_front_are_not_decoded(spark):
    df = lines_df(spark, ['EEx H "Post" 0018200000-00000002_000', 'BUx H "7" "Bus" "" "" "" "" "" 0N', 'BUH "7" "Bus" "" "" "" "" 0N'])
    assert L.headsign_rules(df).count() == 0 and L.route_descriptions(df).count() == 0
    assert L.unparsed_records(df).count() == 3


def test_headsign_and_route_description(spark):
    df = lines_df(spark, ['EER "Haupt  Bahnhof" A000000000-00000004_000', 'BUR "7" "Bus " "" "Ost - " "" "" "" 12Y'])
    ee = L.headsign_rules(df).collect()[0]
    assert (ee.direction, ee.headsign, ee.day_type, ee.trip_key, ee.start_stop, ee.all_trips) == (
        "R",
        "Haupt  Bahnhof",
        "A",
        "0000",
        4,
        True,
    )
    bu = L.route_descriptions(df).collect()[0]
    assert (bu.short_id, bu.source_type, bu.long_name) == ("7", "Bus ", "Ost - ")


def test_stop_times_merge_dwells_and_apply_headsigns(spark):
    conv = Conversion(tiny_export(spark))
    st = {(r.trip_id, r.stop_sequence): r for r in conv.stop_times.collect()}
    # Trip 1 starts 08:00; deltas 0,5,2,7; positions 1 and 2 are the same stop.
    assert sorted(k for k in st if k[0] == "10000_H00001") == [("10000_H00001", 0), ("10000_H00001", 1), ("10000_H00001", 3)]
    assert (st["10000_H00001", 1].arrival_time, st["10000_H00001", 1].departure_time) == ("08:05:00", "08:07:00")
    assert st["10000_H00001", 3].stop_id == "1000006B"
    assert st["10000_H00001", 3].arrival_time == "08:14:00"
    # The single-trip rule for trip 0001 starts at stop 3 (sequence >= 2).
    assert st["10000_H00001", 0].stop_headsign is None
    assert st["10000_H00001", 3].stop_headsign == "Ring"
    # Times pass midnight without wrapping.
    assert st["10000_H00002", 3].arrival_time == "24:04:00"
    # A trip whose timing pattern is missing has no stop times.
    assert not [k for k in st if k[0] == "10000_H00003"]


def test_trips_routes_and_rejects(spark):
    conv = Conversion(tiny_export(spark))
    trips = {r.trip_id: r for r in conv.trips.collect()}
    assert set(trips) == {"10000_H00001", "10000_H00002", "10000_H00003"}
    t = trips["10000_H00001"]
    assert (t.route_id, t.service_id, t.direction_id, t.trip_headsign, t.shape_id) == ("10-1", "0", 0, "Zentrum", "10-1H00001")
    routes = conv.routes.collect()
    assert [(r.route_id, r.route_short_name, r.route_long_name, r.route_type) for r in routes] == [("10-1", "1", "Nord - Süd", 3)]
    rejects = {(r.line_no, r.reason) for r in conv.timetable_rejects().collect()}
    assert rejects == {(6, "pattern_missing")}


def test_later_trip_record_wins(spark):
    rows = [(1, "FW002H0100000201000004"), (2, "FTH00001  0003N"), (3, fa("H", "0", "0001", "0800", "00001")), (4, fa("H", "0", "0001", "0900", "00001"))]
    conv = Conversion(tiny_export(spark, rows))
    st = conv.stop_times.filter(F.col("stop_sequence") == 0).collect()
    assert [(r.trip_id, r.arrival_time) for r in st] == [("10000_H00001", "09:00:00")]
