"""Only events at places with transfer rules take part in matching them."""

from __future__ import annotations

from railyard.plans import transfers as TR


def test_events_elsewhere_are_dropped_before_the_match(spark):
    events = spark.createDataFrame(
        [("t1", "1", "H", "0", "7"), ("t2", "1", "H", "0", "8"), ("t3", "1", "R", "0", "7"), ("t4", "2", "H", "0", "9")],
        "trip_id string, line_key string, direction string, day_type string, station_id string",
    )
    rules = spark.createDataFrame(
        [("1", "H", "0", 7, "2", "H", "0", 9)] * 2,
        "from_line string, from_dir string, from_day string, from_station int, to_line string, to_dir string, to_day string, to_station int",
    )
    kept = lambda side: [r.trip_id for r in TR.events_at_places(events, rules, side).collect()]
    assert kept("from") == ["t1"] and kept("to") == ["t4"]


def test_trips_of_lines_without_rules_are_dropped_before_their_calls_are_looked_up(spark):
    trips = spark.createDataFrame([("t1", "1", "H", "0"), ("t2", "3", "H", "0")], "trip_id string, line_key string, direction string, day_type string")
    rules = spark.createDataFrame([("1", "H", "0", 7)], "from_line string, from_dir string, from_day string, from_station int")
    assert [r.trip_id for r in TR.events_at_places(trips, rules, "from").collect()] == ["t1"]


def test_trips_that_no_rule_names_are_dropped(spark):
    trips = spark.createDataFrame([("t1", "1", "H", "0"), ("t2", "2", "R", "0"), ("t3", "3", "H", "0"), ("t4", "1", "R", "0")], "trip_id string, line_key string, direction string, day_type string")
    rules = spark.createDataFrame([("1", "H", "0", "2", "R", "0")] * 2, "from_line string, from_dir string, from_day string, to_line string, to_dir string, to_day string")
    assert sorted(r.trip_id for r in TR.trips_of_rules(trips, rules).collect()) == ["t1", "t2"]
