"""Shapes from stored planner answers and the requests for missing ones."""

from __future__ import annotations

import datetime as dt

from railyard.plans import shapes as SH

# Made-up planner answers: a usable one, one with changes, a truncated one,
# and a second answer for the first shape that is larger as text.
GOOD = (
    '<efa><itdRoute changes="0"><itdPartialRoute><itdMeansOfTransport destination="Zentrum &amp; Markt"/>'
    "<itdPathCoordinates><itdCoordinateString>9.123456,48.123456 0,0 9.223456,48.223456</itdCoordinateString>"
    "</itdPathCoordinates></itdPartialRoute></itdRoute></efa>"
)
CHANGES = GOOD.replace('changes="0"', 'changes="1"')
TRUNCATED = GOOD[:60]
LATER = GOOD.replace("9.223456", "9.323456") + " "


def test_points_headsigns_and_quarantine(spark):
    resp = spark.createDataFrame(
        [("s1", GOOD), ("s1", LATER), ("s2", CHANGES), ("s3", TRUNCATED)], "shape_id string, xml string"
    )
    usable = SH.usable_responses(resp)
    pts = sorted(tuple(r) for r in SH.shape_points(usable).collect())
    assert pts == [("s1", 48.123456, 9.123456, 0), ("s1", 48.223456, 9.223456, 2)]
    heads = {r.shape_id: r.headsign for r in SH.shape_headsigns(usable).collect()}
    assert heads == {"s1": "Zentrum & Markt"}
    assert [r.shape_id for r in SH.malformed_responses(resp).collect()] == ["s3"]


def test_documents_with_something_after_the_first_element_are_malformed(spark):
    # Made up: text after the end, a second root, no document at all, and a sound one with a prolog.
    rows = [("text", GOOD + "x"), ("second", GOOD + GOOD), ("none", None), ("plain", "no xml"), ("good", '<?xml version="1.0"?>\n' + GOOD + "\n")]
    resp = spark.createDataFrame(rows, "shape_id string, xml string")
    assert {r.shape_id for r in SH.shape_headsigns(SH.usable_responses(resp)).collect()} == {"good"}
    assert {r.shape_id for r in SH.malformed_responses(resp).collect()} == {"text", "second", "none", "plain"}


def test_request_table(spark):
    req = spark.createDataFrame(
        [("s1", "t1", "1000002", "1000004", "1000006", dt.date(2026, 6, 2), "1:27:00")],
        "shape_id string, trip_id string, origin string, via string, destination string, date date, time string",
    )
    row = SH.request_table(req, "http://planner.example/trip", stop_prefix="de:").collect()[0]
    assert (row.name_origin, row.itd_date, row.itd_time) == ("de:1000002", "20260602", "1:27:00")
    assert row.url == (
        "http://planner.example/trip?itdDate=20260602&itdTime=1:27:00&itdTripDateTimeDepArr=dep&locationServerActive=1"
        "&type_origin=stop&name_origin=de:1000002&type_destination=stop&name_destination=de:1000006"
        "&type_via=stop&name_via=de:1000004&coordOutputFormat=WGS84[DD.dddddd]&coordListOutputFormat=STRING"
        "&ptOptionsActive=1&maxChanges=0"
    )
