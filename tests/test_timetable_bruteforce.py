"""Timetable jobs against a plain sequential interpreter of the line files.

The interpreter walks every catalog file line by line, keeping the current
stop list and timing patterns as state, the way a single-machine converter
would; Spark must produce exactly the same trips and stop times.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from railyard.plans.feed import Conversion
from railyard.sources.tables import load_export


def _deltas(tokens):
    """Minutes per position, None for a skipped one."""
    out, at = [], 0
    while at < len(tokens):
        times = 1
        if tokens[at] == "*":
            times, at = int(tokens[at + 1 : at + 3]), at + 3
        if tokens[at] in "-|$":
            out += [None] * times
            at += 1
        else:
            out += [int(tokens[at : at + 2])] * times
            at += 2
    return out


def _trip(text):
    """(direction, day type, key, start minute, timing pattern, restriction), or None."""
    head = text[2:27]
    if len(head) < 25 or head[0] not in "HR" or head[6:11] != "00000" or not (head[2:6] + head[15:19] + head[20:25]).isdigit():
        return None
    rest = text[27:]
    fields = rest.split()
    if rest[:2].strip():
        fields = fields[1:]
    restriction = fields[0] if fields and len(fields[0]) in (2, 3) and fields[0][0].isalpha() else None
    return head[0], head[1], head[2:6], int(head[15:17]) * 60 + int(head[17:19]), head[0] + head[20:25], restriction


def _rule(text):
    """(direction, headsign, day type, trip key, first stop), or None."""
    head, _, rest = text.partition('"')
    headsign, quote, tail = rest.rpartition('"')
    tail = tail.strip()
    stop = tail.rpartition("_")[0][-3:]
    if len(head) != 4 or not quote or not (tail[1:5] + stop).isdigit():
        return None
    return head[2], headsign, tail[0], tail[1:5], int(stop)


def interpret(files, catalog):
    """Return (trips, stop_times) dicts keyed like the feed tables."""
    trips, rules = {}, []
    for file, rows in files.items():
        line_key, route_id = catalog[file]
        stops, patterns = None, {}
        for line_no, text in rows:
            if text.startswith("FW"):
                m = re.match(r"^FW([0-9]*)([HR])(.*)$", text)
                n = int(m.group(1)) if m and m.group(1) else 0
                if n == 0:
                    continue
                payload = m.group(3)
                if len(payload) % n or len(payload) < n:
                    stops = False
                else:
                    w = len(payload) // n
                    stops = [payload[i * w : (i + 1) * w].lstrip("0") for i in range(n)]
            elif text.startswith("ST") and stops:
                m = re.match(r"^ST([HR])([0-9]{3})(.*)$", text)
                if m and int(m.group(2)) > 0:
                    stops = list(stops)
                    for idx, plat in re.findall(r"([0-9]{3})(.{5})", m.group(3)):
                        plat = plat.rstrip()
                        if plat not in ("-", "0") and int(idx) < len(stops):
                            stops[int(idx)] += plat
            elif text.startswith("FT"):
                end = max(text.rfind(c) for c in " ,N")
                if end >= 10:
                    patterns[text[2:8]] = _deltas(text[10:end])
            elif text.startswith("FA"):
                found = _trip(text)
                if found is None:
                    continue
                d, day, key, start, pattern, restriction = found
                trip_id = line_key + d + day + (restriction or "") + key
                prev = trips.get(trip_id)
                if prev is None or (file, line_no) > (prev["file"], prev["line_no"]):
                    trips[trip_id] = dict(
                        file=file, line_no=line_no, route_id=route_id, direction=d, day=day, key=key,
                        service=restriction or day, start=start, stops=stops,
                        deltas=patterns.get(pattern), pattern=pattern,
                    )
            elif text.startswith("EE"):
                found = _rule(text)
                if found is not None:
                    rules.append((file, line_no, *found))
    stop_times = {}
    out_trips = {}
    for tid, t in trips.items():
        mine = [r for r in rules if r[0] == t["file"] and r[2] == t["direction"] and r[4] == t["day"] and r[1] > t["line_no"]]
        # Trip key 0000 marks a rule for all trips, never a single-trip rule.
        everyone = [r for r in mine if r[5] == "0000"]
        single = [r for r in mine if r[5] != "0000" and r[5] == t["key"]]
        trip_rules = [r for r in everyone if r[6] == 1] + [r for r in single if r[6] == 0]
        stop_rules = [r for r in everyone if r[6] != 1] + [r for r in single if r[6] != 0]
        head = max(trip_rules, key=lambda r: r[1])[3] if trip_rules else None
        out_trips[tid] = (t["route_id"], t["service"], head, 0 if t["direction"] == "H" else 1, t["route_id"] + t["pattern"])
        stops, deltas = t["stops"], t["deltas"]
        if not stops or deltas is None:
            continue
        n = min(len(stops), len(deltas))
        times, acc = [], t["start"]
        for i in range(n):
            acc += deltas[i] or 0
            times.append(acc)
        for i in range(n):
            if deltas[i] is None:
                continue
            nxt = i + 1 < n and deltas[i + 1] is not None and stops[i + 1] == stops[i]
            prv = i > 1 and deltas[i - 1] is not None and stops[i - 1] == stops[i]
            if not nxt and prv:
                continue
            dep = times[i + 1] if nxt else times[i]
            cands = [r for r in stop_rules if i >= r[6] - 1]
            sh = max(cands, key=lambda r: r[1])[3] if cands else None
            stop_times[(tid, i)] = (stops[i], times[i], dep, sh)
    return out_trips, stop_times


def _clock(m):
    return f"{m // 60:02d}:{m % 60:02d}:00"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_trips_and_stop_times_match_interpreter(spark, request, which):
    conv = Conversion(load_export(spark, request.getfixturevalue(which)))
    cat = {r.file: (r.line_key, r.route_id) for r in conv.catalog.filter("has_file").collect()}
    lines = (
        conv.tables.line_file_lines.filter(F.col("file").isin(list(cat)))
        .select("file", "line_no", "text")
        .orderBy("file", "line_no")
        .collect()
    )
    files = {}
    for r in lines:
        files.setdefault(r.file, []).append((r.line_no, r.text))
    want_trips, want_st = interpret(files, cat)

    got_trips = {
        r.trip_id: (r.route_id, r.service_id, r.trip_headsign, r.direction_id, r.shape_id) for r in conv.trips.collect()
    }
    assert got_trips == want_trips

    got_st = {
        (r.trip_id, r.stop_sequence): (r.stop_id, r.arrival_time, r.departure_time, r.stop_headsign)
        for r in conv.stop_times.collect()
    }
    want = {k: (v[0], _clock(v[1]), _clock(v[2]), v[3]) for k, v in want_st.items()}
    assert len(got_st) == len(want)
    assert got_st == want
