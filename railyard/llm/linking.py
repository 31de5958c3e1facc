"""Comparing the members of groups pair by pair, with a bound on what a task holds.

A group is split into blocks of at most about ``BLOCK`` members, and each pair
of blocks is a cell of its own.  A task compares the rows of one cell at a time
and returns one row per member, never one per pair: how much it links to, and
the smallest id that it reaches inside the cell.  The latter are the edges for
``connected_components``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512
CELL = ["group", "low", "high"]
LINKS = "id long, linked long, root long"


def in_cells(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """``members(group, id, ...)`` -> its rows with ``low``, ``high`` and ``side``, cell after cell.

    In a cell of two blocks only members with different ``side`` are a pair.
    Groups of one member have no cell.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (
        members.join(sizes, "group")
        .withColumn("parts", parts)
        .withColumn("side", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("side", "other"))
        .withColumn("high", F.greatest("side", "other"))
        .drop("size", "parts", "other")
    )
    return dealt.repartition(*CELL).sortWithinPartitions(*CELL)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete cells, and where each cell starts, with the end as last entry."""
    held: pa.Table | None = None

    def starts(table: pa.Table) -> np.ndarray:
        keys = np.stack([table.column(k).to_numpy() for k in CELL])
        return np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if table.num_rows == 0:
            continue
        at = starts(table)
        held = table.slice(at[-1])
        if len(at) > 1:
            yield table.slice(0, at[-1]), at
    if held is not None and held.num_rows:
        yield held, np.append(starts(held), held.num_rows)


def smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row the smallest id that links between rows ``a`` and ``b`` lead to."""
    labels = ids.copy()
    while True:
        least = np.minimum(labels[a], labels[b])
        lowered = labels.copy()
        np.minimum.at(lowered, a, least)
        np.minimum.at(lowered, b, least)
        if np.array_equal(lowered, labels):
            return labels
        labels = lowered


def link_rows(ids: np.ndarray, linked: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    some = (linked > 0) | (roots != ids)
    return pa.RecordBatch.from_arrays([pa.array(x[some].astype("i8")) for x in (ids, linked, roots)], ["id", "linked", "root"])
