"""Packing of documents into training sequences of a fixed size.

Documents become pieces of at most ``capacity`` tokens; only longer documents
are cut, and then the first piece is the short one.  Which piece goes where is
planned on the histogram of piece lengths: best fit, longest first, over counts
of equal pieces instead of single ones.  The histogram and the plan depend on
``capacity`` alone, not on the number of documents.

The plan gives each length runs of slots, numbered by rank.  A piece finds its
slot by its rank among the pieces of its length.  Tasks number the pieces they
cut, length by length; the ranks of a task start after those of the tasks
before it.  So no task sees all pieces of a common length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.tokens import encoded, id_lists
from railyard.session import Scratch

CAPACITY = 1024


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Pieces by length -> runs ``(length, first_rank, n, first_sequence, in_each, at)``.

    The pieces of a run fill sequences from ``first_sequence`` on, ``in_each``
    to a sequence, side by side from position ``at``.
    """
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: (first sequence, how many)
    spaces: list[int] = []
    runs, opened = [], 0

    def keep(space: int, first: int, n: int) -> None:
        if space and n:
            if not open_runs[space]:
                insort(spaces, space)
            open_runs[space].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(spaces, length)
            if i < len(spaces):
                space = spaces[i]
                first, n = open_runs[space].pop()
                if not open_runs[space]:
                    spaces.pop(i)
            else:
                space, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            in_each = min(space // length, left)
            full = min(n, left // in_each)
            runs.append((length, rank, full * in_each, first, in_each, capacity - space))
            rank, left = rank + full * in_each, left - full * in_each
            keep(space - in_each * length, first, full)
            keep(space, first + full, n - full)
    return runs


def cut_documents(documents: DataFrame, tokenizer: str, scratch: Scratch, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """``documents(doc_id, text)`` -> ``(doc_id, piece, start, length, shard, rank, ids)``.

    Null texts count as empty and give the end id alone.  Each row is a
    document of its own, also where ids repeat.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ranks = TaskContext.get().partitionId(), np.zeros(capacity + 1, "i8")
        for batch in batches:
            rows, ids = [], []
            for doc_id, raw in encoded(batch, tokenizer, end_id):
                n = len(raw) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    rows.append((doc_id, piece, a, b - a, shard, int(ranks[b - a])))
                    ranks[b - a] += 1
                    ids.append(raw[4 * a : 4 * b])
                if len(rows) >= 1_000:
                    yield table(rows, ids)
                    rows, ids = [], []
            if rows:
                yield table(rows, ids)

    def table(rows: list[tuple], ids: list[bytes]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*columns, id_lists(ids)], ["doc_id", "piece", "start", "length", "shard", "rank", "ids"])

    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, shard int, rank long, ids array<int>"
    )
    return scratch.write(pieces, "pieces", compression="zstd")


def place(pieces: DataFrame, counted: DataFrame | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``pieces(length, shard, rank, ...)`` -> the rows with ``sequence_id`` and ``offset`` in place of shard and rank.

    ``counted`` may be the same pieces in a form that is cheaper to read.
    """
    spark = pieces.sparkSession
    by_shard = (pieces if counted is None else counted).groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    before = by_shard.select("length", "shard", F.coalesce(earlier, F.lit(0)).alias("before"))
    histogram = {r.length: r.n for r in by_shard.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    runs = spark.createDataFrame(plan_slots(histogram, capacity), "length long, first long, n long, first_sequence long, in_each long, at long")
    ranked = pieces.join(before, ["length", "shard"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before", "shard")
    slot = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(runs), "length").filter((slot >= 0) & (slot < F.col("n")))
    others = [c for c in pieces.columns if c not in ("shard", "rank")]
    return placed.select(
        *others,
        (F.col("first_sequence") + F.expr("(rank - first) div in_each")).alias("sequence_id"),
        (F.col("at") + slot % F.col("in_each") * F.col("length")).alias("offset"),
    )


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """``documents(doc_id, text)`` -> ``(doc_id, piece, start, length, ids, sequence_id, offset)``."""
    pieces = cut_documents(documents, tokenizer, Scratch(documents.sparkSession, "packing"), end_id, capacity)
    return place(pieces, capacity=capacity)
