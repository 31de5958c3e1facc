"""Timetable analytics against pandas over the same feed tables."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from railyard.plans import analytics as A
from railyard.plans.feed import Conversion
from railyard.sources.tables import load_export


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    conv = Conversion(load_export(spark, small_dir), reuse=True)
    st = conv.stop_time_rows.toPandas()
    trips = conv.trips.toPandas()
    dates = conv.trip_service_dates().toPandas()
    routes = conv.routes.toPandas()
    return conv, st, trips, dates, routes


def rows(df, cols):
    return sorted(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in df[cols].itertuples(index=False))


def test_trip_service_dates(feed):
    conv, _st, trips, dates, _routes = feed
    running = conv.running_dates.toPandas()
    want = trips[["trip_id", "service_id"]].merge(running, on="service_id")[["trip_id", "service_date"]]
    assert rows(dates, ["trip_id", "service_date"]) == rows(want, ["trip_id", "service_date"])


def test_daily_counts(feed):
    conv, st, trips, dates, _routes = feed
    j = st[["trip_id", "stop_id"]].merge(dates, on="trip_id")
    want = j.groupby(["stop_id", "service_date"]).size().reset_index(name="departures")
    got = conv.daily_departures_per_stop().toPandas()
    assert rows(got, ["stop_id", "service_date", "departures"]) == rows(want, ["stop_id", "service_date", "departures"])

    jt = trips[["trip_id", "route_id"]].merge(dates, on="trip_id")
    want_t = jt.groupby(["route_id", "service_date"]).trip_id.nunique().reset_index(name="trips")
    got_t = conv.daily_trips_per_route().toPandas()
    assert rows(got_t, ["route_id", "service_date", "trips"]) == rows(want_t, ["route_id", "service_date", "trips"])


def test_route_summary_and_hours(feed):
    conv, st, trips, _dates, routes = feed
    got = conv.route_summary().toPandas().set_index("route_id")
    for rid in routes.route_id:
        mine = st[st.route_id == rid]
        assert got.loc[rid, "n_trips"] == (trips.route_id == rid).sum()
        assert got.loc[rid, "n_stops"] == mine.stop_id.nunique()
        if len(mine):
            assert got.loc[rid, "first_departure_min"] == mine.departure_min.min()
            assert got.loc[rid, "last_departure_min"] == mine.departure_min.max()
    hours = st.assign(hour=st.departure_min // 60).groupby(["stop_id", "service_id", "hour"]).size().reset_index(name="departures")
    got_h = conv.departures_per_stop_hour().toPandas()
    assert rows(got_h, ["stop_id", "service_id", "hour", "departures"]) == rows(hours, ["stop_id", "service_id", "hour", "departures"])


def test_trip_durations(feed):
    conv, st, _trips, _dates, _routes = feed
    s = st.sort_values(["trip_id", "stop_sequence"])
    per_trip = s.groupby("trip_id").agg(route_id=("route_id", "first"), direction=("direction", "first"),
                                        first_dep=("departure_min", "first"), last_arr=("arrival_min", "last"))
    per_trip["direction_id"] = (per_trip.direction == "R").astype(int)
    per_trip["d"] = per_trip.last_arr - per_trip.first_dep
    want = per_trip.groupby(["route_id", "direction_id"]).d.agg(["count", "min", "max", "mean"]).reset_index()
    got = conv.trip_duration_by_route().toPandas().sort_values(["route_id", "direction_id"]).reset_index(drop=True)
    want = want.sort_values(["route_id", "direction_id"]).reset_index(drop=True)
    assert list(got.n_trips) == list(want["count"])
    assert list(got.min_min) == list(want["min"]) and list(got.max_min) == list(want["max"])
    assert all(abs(a - b) < 1e-9 for a, b in zip(got.mean_min, want["mean"]))


def test_approx_active_stops_error_bound(feed):
    conv, st, _trips, dates, routes = feed
    j = st[["trip_id", "route_id", "stop_id"]].merge(routes[["route_id", "agency_id"]], on="route_id").merge(dates, on="trip_id")
    exact = j.groupby(["agency_id", "service_date"]).stop_id.nunique()
    got = conv.approx_daily_active_stops().toPandas().set_index(["agency_id", "service_date"]).active_stops
    assert set(got.index) == set(exact.index)
    rel = (got.reindex(exact.index) - exact).abs() / exact
    assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.10


def test_headway_quantiles_within_rank_band(feed):
    conv, st, _trips, _dates, _routes = feed
    got = conv.approx_headway_quantiles().toPandas().set_index(["stop_id", "service_id"])
    n_checked = 0
    for (stop, svc), g in st.groupby(["stop_id", "service_id"]):
        deps = sorted(g.departure_min)
        if len(deps) < 2:
            assert (stop, svc) not in got.index
            continue
        gaps = sorted(b - a for a, b in zip(deps, deps[1:]))
        row = got.loc[(stop, svc)]
        assert row.n_gaps == len(gaps)
        n = len(gaps) - 1
        for p, q in ((row.p50, 0.5), (row.p90, 0.9)):
            lo = gaps[math.floor((q - 0.01) * n)]
            hi = gaps[math.ceil((q + 0.01) * n)]
            assert lo <= p <= hi
        n_checked += 1
    assert n_checked > 100


def test_headways_shuffle_departures_once(spark):
    # Made up: two departures at 8:00 and one at 8:10.
    rows = [("s", 480, 2, ("a", 0)), ("s", 480, 1, ("a", 10))]
    calls = spark.createDataFrame(rows, "service_id string, start_min int, n long, call struct<stop_id: string, departure_min: int>")
    got = A.approx_headway_quantiles(calls)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.n_gaps, r.p50) for r in got.collect()] == [(2, 5.0)]


def test_counts_follow_the_weeks_of_services_instead_of_their_dates(spark):
    # Made up: service "w" runs on 20 Mondays but for the fifth, service "x" on one of them and on the Tuesday after it.
    monday = dt.date(2026, 6, 1)
    days = [("w", monday + dt.timedelta(weeks=i)) for i in range(20) if i != 4] + [("x", monday), ("x", monday + dt.timedelta(days=1))]
    running = spark.createDataFrame(days, "service_id string, service_date date")
    changes = A.weekly_changes(running).groupBy("service_id").count().collect()
    assert {r.service_id: r["count"] for r in changes} == {"w": 4, "x": 4}
    counts = spark.createDataFrame([("s", "w", 2), ("s", "x", 3), ("t", "x", 1)], "stop_id string, service_id string, n long")
    want = {}
    for stop, service, n in [("s", "w", 2), ("s", "x", 3), ("t", "x", 1)]:
        for day in (d for s, d in days if s == service):
            want[stop, day] = want.get((stop, day), 0) + n
    got = A.on_dates(counts, running, ["stop_id"]).collect()
    assert len(got) == len(want) and {(r.stop_id, r.service_date): r.n for r in got} == want
