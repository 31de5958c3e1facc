"""Highest inner products against a plain search."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from railyard.llm import top_scores
from railyard.llm.expressions import whole_numbers

SCHEMA = "vec_id long, embedding array<float>, score int, query string"


def odd_vectors(rng: random.Random, n: int) -> list[tuple]:
    """Made-up vectors: many equal ones, ties, null and repeated ids, short and unusable ones."""
    common = [rng.gauss(0, 1) for _ in range(7)]
    rows = [(i, common if i % 3 == 0 else [rng.choice([rng.gauss(0, 1), 0.5]) for _ in range(7)]) for i in range(n)]
    rows += [(None, common), (20, common), (20, common), (40, [1.0]), (41, []), (60, None), (80, [1.0, None]), (100, [math.nan] * 7), (120, [math.inf] * 7)]
    return [(i, v, 1, "x") for i, v in rows]


def plain(rows: list[tuple], steps: int, k: int) -> list[tuple]:
    vectors = [(i, [math.floor(steps * c) for c in v]) for i, v, *_ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    found = []
    for at, (query, own) in enumerate(vectors):
        if query is not None and query % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(own, v)), i is None, i) for n, (i, v) in enumerate(vectors) if n != at]
            found += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return found


@pytest.mark.parametrize("n", [5, 400])
def test_equals_a_plain_search(spark, monkeypatch, n):
    monkeypatch.setattr(top_scores, "QUERY_BLOCK", 7)
    monkeypatch.setattr(top_scores, "VECTOR_BLOCK", 90)
    rows = [(i, v and [c if c is None else float(f"{c:.3f}") for c in v], *more) for i, v, *more in odd_vectors(random.Random(n), n)]
    vectors = whole_numbers(spark.createDataFrame(rows, SCHEMA).withColumn("embedding", F.col("embedding").cast("array<double>")), 64)
    got = top_scores.top_scores(vectors, F.col("vec_id") % 20 == 0).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(plain(rows, 64, 20), key=key)


def test_no_vectors_and_one_vector(spark):
    for rows in [], [(20, [1.0], 1, "x")], [(1, [1.0], 1, "x"), (2, [1.0], 1, "x")]:
        assert top_scores.top_scores(whole_numbers(spark.createDataFrame(rows, SCHEMA), 64), F.col("vec_id") % 20 == 0).count() == 0
