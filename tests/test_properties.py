"""Properties: run-length round trip, partitioning invariance, idempotent pruning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railyard.plans import stops as S
from railyard.plans.feed import Conversion
from railyard.sources import line_files as L
from railyard.sources.tables import load_export

SKIPS = ("-", "|", "$")


def encode(tokens):
    """Run-length code a token list the way timing patterns are written."""
    out, i = [], 0
    while i < len(tokens):
        j = i
        while j < len(tokens) and tokens[j] == tokens[i] and j - i < 99:
            j += 1
        run = j - i
        out.append(f"*{run:02d}{tokens[i]}" if run > 1 else tokens[i])
        i = j
    return "".join(out)


token = st.one_of(st.integers(0, 99).map(lambda m: f"{m:02d}"), st.sampled_from(SKIPS))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(token, min_size=1, max_size=40), min_size=1, max_size=6))
def test_timing_pattern_run_length_round_trip(spark, patterns):
    rows = [("f", i, f"FTH{i:05d}  {encode(p)}N") for i, p in enumerate(patterns, 1)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, text string")
    got = {r.line_no: r.deltas for r in L.ft_records(df).collect()}
    want = {i: [None if t in SKIPS else int(t) for t in p] for i, p in enumerate(patterns, 1)}
    assert got == want


def test_results_ignore_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = set(Conversion(load_export(spark, small_dir)).stop_times.collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = set(Conversion(load_export(spark, small_dir)).stop_times.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and len(one) > 0


def test_pruning_is_idempotent(spark, odd_dir, scratch_dir):
    conv = Conversion(load_export(spark, odd_dir), reuse=True)
    conv.used_stops.write.parquet(f"{scratch_dir}/stops")
    conv.stop_times.write.parquet(f"{scratch_dir}/stop_times")
    once = spark.read.parquet(f"{scratch_dir}/stops")
    twice = S.used_stops(once, spark.read.parquet(f"{scratch_dir}/stop_times"))
    assert set(once.collect()) == set(twice.collect())
