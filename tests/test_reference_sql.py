"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from railyard import jobs
from railyard.oracles import ORACLE_SQL

RAW_TABLES = ("export_lines", "line_file_lines", "planner_responses", "route_type_lookup")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def run_duckdb(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    cols, want = run_duckdb(folder, ORACLE_SQL[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == want
