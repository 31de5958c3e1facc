"""How often trip records are shuffled, and that blocks of lines don't change what a trip sees."""

from __future__ import annotations

from fixtures import LINE_FILE, fa, tiny_export

from railyard.operators import asof
from railyard.plans.feed import Conversion
from railyard.sources.tables import load_export


def shuffles_of(plan, column: str) -> int:
    """Exchanges below ``plan`` whose rows have a column of this name."""
    children = plan.children()
    found = sum(shuffles_of(children.apply(i), column) for i in range(children.size()))
    names = [plan.output().apply(i).name() for i in range(plan.output().size())]
    return found + (plan.nodeName() == "Exchange" and column in names)


def test_trip_rows_are_shuffled_twice_without_broadcasts(spark, small_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    tables = load_export(spark, small_dir)
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = Conversion(tables).trip_table._jdf.queryExecution().executedPlan()
        assert shuffles_of(plan, "start_min") + shuffles_of(plan, "__fa") == 1
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_headers_hold_in_later_blocks(spark, monkeypatch):
    # Made up: a trip far below its headers, one below the last header of the file, and a stop list that changes in between.
    later = [(50, "FW002H0100000501000006"), (61, fa("H", "0", "0007", "1000", "00001")), (99, 'EEH "Ende" 0000700000-00000001_000')]
    lines = [*LINE_FILE, (30, fa("H", "0", "0005", "1000", "00001")), *later, (120, fa("H", "0", "0008", "1100", "00001"))]
    results = []
    for size in (20_000, 7, 1):
        monkeypatch.setattr(asof, "LINES_IN_BLOCK", size)
        conv = Conversion(tiny_export(spark, lines))
        results.append((sorted(map(tuple, conv.trips.collect()), key=str), sorted(map(tuple, conv.stop_times.collect()), key=str)))
    assert results[0] == results[1] == results[2]
    stops = {}
    for trip, _, _, stop, *_ in sorted(results[0][1], key=lambda r: (r[0], r[4])):
        stops.setdefault(trip[-4:], []).append(stop)
    assert stops["0005"] == stops["0001"] and stops["0007"] == stops["0008"] == ["1000005", "1000006"]


def test_trips_of_one_run_are_counted_before_their_calls_are_listed(spark):
    # Made up: one more trip with the stop list and timing pattern of another.
    conv = Conversion(tiny_export(spark, [*LINE_FILE, (30, fa("H", "0", "0005", "1000", "00001"))]))
    listed = conv.calls_by_run("service_id").collect()
    runs = {(r.version_line, r.ft_line) for r in conv.trip_table.collect() if r.ft_line}
    assert max(r.n for r in listed) > 1 and len(listed) <= len(runs) * max(r.call.seq + 1 for r in listed)
    assert sum(r.n for r in listed) == conv.stop_times.count()


def test_written_trip_table_names_runs_instead_of_repeating_their_calls(spark):
    conv, lazy = Conversion(tiny_export(spark), reuse=True), Conversion(tiny_export(spark))
    assert "calls" not in conv.trip_table.columns
    assert sorted(conv.stop_times.collect()) == sorted(lazy.stop_times.collect())
    assert {r.trip_id: r.shape_id for r in conv.apply_shapes().collect()} == {r.trip_id: r.shape_id for r in conv.trips.collect()}


def test_texts_of_line_files_are_not_shuffled(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    conv = Conversion(load_export(spark, small_dir))
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = conv.catalog_lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in next(line for line in plan.splitlines() if "Join" in line)
        assert "headsign" not in conv.stop_time_order_check()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
