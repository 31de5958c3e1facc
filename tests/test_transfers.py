"""Transfer matching and vehicle blocks against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from railyard.operators.components import connected_components
from railyard.plans import transfers as TR
from railyard.plans.feed import Conversion
from railyard.sources.tables import load_export


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_chains_cycles_and_isolated_nodes(spark):
    rng = random.Random(7)
    ids = [f"t{i:04d}" for i in range(300)]
    edges = [(ids[i], ids[i + 1]) for i in range(0, 120)]  # one long chain
    edges += [(ids[130 + i], ids[130 + (i + 1) % 25]) for i in range(25)]  # a cycle
    edges += [(rng.choice(ids[160:]), rng.choice(ids[160:])) for _ in range(80)]
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes, e).collect()}
    assert got == union_find(ids, edges)


@pytest.mark.parametrize("shape", ["valley", "cycle", "random"])
def test_components_of_any_length(spark, shape):
    """Long chains resolve also where the ids fall towards the middle, so that every step is a local minimum."""
    rng = random.Random(3)
    half = [2 * i for i in range(200, 0, -1)] + [2 * i + 1 for i in range(200)]
    edges = {
        "valley": list(zip(half, half[1:])),
        "cycle": [(i * 7 % 401, (i + 1) * 7 % 401) for i in range(401)],
        "random": [(rng.randrange(500), rng.randrange(500)) for _ in range(350)],
    }[shape]
    ids = sorted({n for e in edges for n in e})
    got = connected_components(None, spark.createDataFrame(edges, "src long, dst long")).collect()
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {r.id: r.component for r in got} == {n: c for n, c in union_find(ids, edges).items() if n in linked}


def test_block_id_prefers_trip_without_incoming_link(spark):
    # Made-up links: a -> b -> c is a chain; x <-> y is a cycle; z has no onward trip.
    conns = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("y", "x"), ("x", "y")], "from_trip_id string, to_trip_id string"
    ).withColumn("seated", F.lit(True))
    arrivals = spark.createDataFrame([("a",), ("b",), ("x",), ("y",), ("z",)], "trip_id string").withColumn("seated", F.lit(True))
    got = {r.trip_id: r.block_id for r in TR.assign_blocks(arrivals, conns).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "z"}


def brute_force(rules, events):
    arrivals, connections = set(), set()
    by_station = {}
    for e in events:
        by_station.setdefault(e["station_id"], []).append(e)
    for r in rules:
        for e in by_station.get(str(r["from_station"]), []):
            if (e["line_key"], e["direction"], e["day_type"]) != (r["from_line"], r["from_dir"], r["from_day"]):
                continue
            if not (r["from_min"] <= e["arrival_min"] <= r["to_min_arr"]):
                continue
            arrivals.add((r["file"], r["line_no"], r["from_day"], r["to_day"], e["trip_id"], e["stop_id"], e["arrival_min"]))
            cands = [
                o
                for o in by_station.get(str(r["to_station"]), [])
                if (o["line_key"], o["direction"], o["day_type"], o["service_id"]) == (r["to_line"], r["to_dir"], r["to_day"], e["service_id"])
                and o["trip_id"] != e["trip_id"]
                and e["arrival_min"] <= o["arrival_min"] <= r["until_min"]
            ]
            if cands:
                best = min(cands, key=lambda o: (o["arrival_min"], o["trip_id"], o["stop_sequence"]))
                connections.add((r["file"], r["line_no"], e["trip_id"], e["stop_id"], best["trip_id"], best["stop_id"], r["seated"]))
    return arrivals, connections


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_arrivals_and_connections(spark, request, which):
    conv = Conversion(load_export(spark, request.getfixturevalue(which)), reuse=True)
    rules = [r.asDict() for r in conv.transfer_rules.collect()]
    lines = sorted({r["from_line"] for r in rules} | {r["to_line"] for r in rules})
    events = [r.asDict() for r in conv.stop_time_rows.filter(F.col("line_key").isin(lines)).collect()]
    want_arr, want_con = brute_force(rules, events)
    got_arr = {
        (r.file, r.line_no, r.from_day, r.to_day, r.trip_id, r.stop_id, r.arrival_min)
        for r in conv.transfer_arrivals_full.collect()
    }
    assert got_arr == want_arr
    got_con = {tuple(r) for r in conv.transfer_connections.collect()}
    assert got_con == want_con


def test_first_onward_trip_is_never_the_feeder_itself(spark):
    """Made up: trip f stops at the station twice before trip b does."""
    events = spark.createDataFrame(
        [("f", 480, 1), ("f", 485, 2), ("b", 485, 1), ("c", 490, 1), ("a", 479, 1)], "trip_id string, arrival_min int, stop_sequence int"
    ).selectExpr("*", "'s' stop_id", "'l' line_key", "'H' direction", "'0' day_type", "'0' service_id", "'7' station_id")
    arrivals = spark.createDataFrame(
        [("f", 480, 500), ("f", 486, 489), ("x", 480, 500), ("b", 485, 489), ("x", 485, 500)], "trip_id string, arrival_min int, until_min int"
    ).selectExpr(
        "*", "'r' file", "cast(arrival_min * 1000 + ascii(trip_id) as bigint) line_no", "'0' from_day", "'0' to_day", "'p' stop_id",
        "1 stop_sequence", "'0' service_id", "7 to_station", "'l' to_line", "'H' to_dir", "false seated",
    )
    got = {(r.from_trip_id, r.line_no // 1000): r.to_trip_id for r in TR.transfer_connections(arrivals, events).collect()}
    assert got == {("f", 480): "b", ("x", 480): "f", ("b", 485): "f", ("x", 485): "b"}
