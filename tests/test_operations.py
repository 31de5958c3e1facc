"""Vehicles, journeys and changed trips against brute force over the stop times."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from railyard import jobs
from railyard.plans.feed import Conversion
from railyard.sources.tables import load_export


def minutes(clock: str) -> int:
    hours, minute, _ = clock.split(":")
    return int(hours) * 60 + int(minute)


def rows_by_trip(conv):
    trips = defaultdict(list)
    for r in conv.stop_time_rows.collect():
        trips[r.trip_id].append(r)
    return {t: sorted(rows, key=lambda r: r.stop_sequence) for t, rows in trips.items()}


def test_earliest_arrivals(spark, small_dir):
    conv = Conversion(load_export(spark, small_dir))
    date = dt.date(2026, 6, 2)
    today = {r.service_id for r in conv.running_dates.collect() if r.service_date == date}
    trips = [rows for rows in rows_by_trip(conv).values() if rows[0].service_id in today]
    best, changed = {"1000001": 480}, True
    while changed:
        changed = False
        for rows in trips:
            boarded = False
            for r in rows:
                if boarded and r.arrival_min < best.get(r.station_id, 1 << 30):
                    best[r.station_id], changed = r.arrival_min, True
                boarded = boarded or r.departure_min >= best.get(r.station_id, 1 << 30)
    got = {r.station: r.arrival_min for r in jobs.earliest_arrivals(spark, small_dir).collect()}
    assert len(got) > 5 and got == best
