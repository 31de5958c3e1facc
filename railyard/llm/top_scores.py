"""The highest inner products of each query vector with all other vectors, exactly.

Vectors are cut into parts, and a score is the sum of the scores of the parts.
Each part has its own list of scores, spread over many tasks: queries and
vectors are dealt into blocks of bounded size, and a task takes one part of one
pair of blocks.  Scores are never written out in full; three phases find the
entries that matter:

1. The tasks return the best entries of their list.  The best of these are scored
   in full, which gives each query k scores that are reached for certain.
2. An equal share of the k-th of them is the cutoff: whatever can still matter
   reaches it in one part at least.  The tasks return all such entries.
3. The vectors of these entries are scored in full.

The entries returned for a query grow more slowly than the number of vectors,
about with its square root where vectors point in all directions.
Equal vectors are one vector until the end, with its ``k + 1`` smallest ids: no
more of them can be in a result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.expressions import look_up, matrix
from railyard.session import Scratch

QUERY_BLOCK = 2_048
VECTOR_BLOCK = 8_192
PARTS = 2
LISTED = 10  # times k: best entries of each list that are scored in full
SCORES_AT_ONCE = 2_000_000
BROADCAST_QUERIES = 10_000
ENTRY = "query long, part int, point long, score long"


def _cells(queries: DataFrame, points: DataFrame, find: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Applies ``find`` to the scores of each part of each pair of blocks; see ``ENTRY``.

    ``queries`` has a ``cutoff`` for each query.  ``find(scores, cutoffs)``
    returns the rows and columns to keep.
    """
    query_blocks, point_blocks = (max(-(-rows.count() // size), 1) for rows, size in ((queries, QUERY_BLOCK), (points, VECTOR_BLOCK)))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width = F.ceil(F.size("vector") / PARTS).cast("int")
    cut = F.slice("vector", F.col("part") * width + 1, width).alias("vector")
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    keys = ["part", "query_block", "point_block"]
    left = queries.select("*", block("query", query_blocks).alias("query_block"), numbers(PARTS).alias("part")).select(
        "part", "query_block", numbers(point_blocks).alias("point_block"), "query", cut, "cutoff"
    )
    right = points.select("*", block("point", point_blocks).alias("point_block"), numbers(PARTS).alias("part")).select(
        "part", numbers(query_blocks).alias("query_block"), "point_block", "point", cut
    )

    def score(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        query, point, cutoffs = left["query"].to_numpy(), right["point"].to_numpy(), left["cutoff"].to_numpy()
        own, other = matrix(left["vector"]), matrix(right["vector"]).T
        found = [(query[:0], point[:0], query[:0])]
        at_once = max(SCORES_AT_ONCE // max(len(point), 1), 1)
        for start in range(0, len(query) if len(point) else 0, at_once):
            scores = own[start : start + at_once] @ other
            rows, columns = find(scores, cutoffs[start : start + at_once])
            found.append((query[start + rows], point[columns], scores[rows, columns].astype("i8")))
        ids, points, scores = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"query": ids, "part": np.full(len(ids), key[0].as_py(), "i4"), "point": points, "score": scores})

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(score, ENTRY)


def _scored(pairs: DataFrame, queries: DataFrame, points: DataFrame) -> DataFrame:
    """``pairs(query, point)`` with ``score``, the whole inner product."""
    product = F.aggregate(F.zip_with("vector", "other", lambda a, b: a.cast("long") * b), F.lit(0).cast("long"), lambda s, x: s + x)
    vectors = pairs.join(points.select("point", F.col("vector").alias("other")), "point").join(queries.select("query", "vector"), "query")
    return vectors.select("query", "point", product.alias("score"))


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``vectors(vec_id, vector)``, whole numbers -> ``(query_id, rank, vec_id, score)``.

    Each row for which ``is_query`` holds gets the ``k`` other rows with the
    highest inner products, fewer if there are no more.  Equal scores are
    ordered by id, null ids last.  All vectors have the same length and no
    nulls.  Every row counts, also where ids are repeated.
    """
    scratch = Scratch(vectors.sparkSession, "top-scores")
    numbered = vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"))
    rows = scratch.write(numbered, "rows")
    by_id = Window.partitionBy("vector").orderBy(F.asc_nulls_last("vec_id"), "row")
    first = rows.select("vector", "vec_id", "row", F.row_number().over(by_id).alias("place")).filter(F.col("place") <= k + 1)
    same = first.groupBy("vector").agg(F.collect_list(F.struct("vec_id", "row")).alias("rows"))
    points = scratch.write(same.withColumn("point", F.monotonically_increasing_id()), "points")
    asked = rows.filter("asks").groupBy("vector").agg(F.count(F.lit(1)).alias("copies"))
    queries = scratch.write(asked.withColumn("query", F.monotonically_increasing_id()), "queries")

    def best(scores: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = min(k + 1, scores.shape[1])
        columns = np.argpartition(scores, scores.shape[1] - n, axis=1)[:, -n:]
        return np.repeat(np.arange(len(scores)), n), columns.ravel()

    # Phase 1.
    lists = scratch.write(_cells(queries.withColumn("cutoff", F.lit(0).cast("long")), points, best), "lists")
    place = F.row_number().over(Window.partitionBy("query", "part").orderBy(F.desc("score")))
    listed = lists.withColumn("place", place).filter(F.col("place") <= LISTED * (k + 1)).select("query", "point").distinct()
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    certain = _scored(listed, queries, points).withColumn("place", place).filter(F.col("place") == k + 1).select("query", F.col("score").alias("certain"))

    # Phase 2.  A query with fewer than k others takes all.
    cutoff = F.coalesce(F.floor(F.col("certain") / PARTS), F.lit(-(2**62))).alias("cutoff")
    limited = scratch.write(queries.join(certain, "query", "left").select("query", "vector", cutoff), "cutoffs")
    enough = _cells(limited, points, lambda scores, cutoffs: np.nonzero(scores >= cutoffs[:, None]))
    enough = scratch.write(enough.select("query", "point").distinct(), "enough")

    # Phase 3.
    place = F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))
    reached = scratch.write(_scored(enough, queries, points).withColumn("place", place).filter(F.col("place") <= k + 1), "reached")
    scored = reached.join(points.select("point", "rows"), "point").select("query", "score", F.explode("rows").alias("found"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("found.vec_id"), "found.row")
    placed = scored.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    results = placed.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "score", "found"))).alias("results"))
    answers = scratch.write(queries.join(results, "query").select("vector", "copies", "results"), "answers")

    # Each query drops its own row.
    found = look_up(rows.filter("asks"), answers, "vector", "copies", BROADCAST_QUERIES)
    others = F.slice(F.filter("results", lambda r: r["found"]["row"] != F.col("row")), 1, k)
    return found.select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("at", "other")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("other.found.vec_id").alias("vec_id"), F.col("other.score").alias("score")
    )
