"""Near-duplicate embeddings, by binary codes and a check of the vectors themselves.

1. Equal vectors are one point; the smallest id stands for it.
2. A rotation is learnt by iterative quantisation on at most ``MAX_FITTED``
   vectors, chosen by a hash of their id: it turns the centred vectors so that
   their signs, the binary code, lose as little as possible and split the
   vectors evenly.  Every vector gets its code.
3. The code is cut into blocks.  Each pair of blocks is the key of a table, so
   codes that have any two blocks in common meet.  Blocks get wider with the
   number of vectors, which keeps buckets small.  There are as many blocks as it
   takes for ``recall`` of the pairs right at the threshold to meet, measured on
   the vectors of step 2 and partners made for them.  Vectors with a strong common
   direction need more blocks than others.
4. Vectors that meet are compared by cosine in double precision.

Buckets are compared in cells of bounded size (see ``linking``); a pair that
meets in several tables counts in the first one alone.

Vectors that are null, zero, or hold null or non-finite components link with
nothing, and vectors of different length never link.  Rows without an id are
left out; rows that repeat an id count as one vector each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm import linking
from railyard.operators.components import connected_components
from railyard.session import Scratch

MAX_FITTED = 20_000
LEAST_BLOCKS, MOST_BLOCKS = 8, 32
LEAST_WIDTH = 8
BUCKET = 16
PAIRS_AT_ONCE = 100_000


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_rotation(vectors: np.ndarray, bits: int, axes_used: int = 64, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """``(centre, directions)``: the code of v is the signs of ``(v - centre) @ directions``.

    Rotations of the ``axes_used`` leading axes are put side by side until there are enough bits.
    """
    centre = vectors.mean(axis=0)
    centred = vectors - centre
    values, axes = np.linalg.eigh(centred.T @ centred)
    size = min(bits, axes_used, vectors.shape[1])
    axes = axes[:, np.argsort(values)[::-1][:size]]
    projected = centred @ axes
    random, found = np.random.default_rng(7), []
    while sum(f.shape[1] for f in found) < bits:
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (left @ right).T
        found.append(axes @ rotation)
    return centre, np.concatenate(found, axis=1)[:, :bits]


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims) for c in chunks]).astype("f8")


def partners(unit: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, and for each another one at exactly this cosine, off in a direction in which vectors differ."""
    away = np.roll(unit, 1, axis=0) - np.roll(unit, 2, axis=0)
    away -= np.einsum("ij,ij->i", away, unit)[:, None] * unit
    length = np.linalg.norm(away, axis=1)
    some = length > 1e-6
    return unit[some], threshold * unit[some] + np.sqrt(max(0.0, 1 - threshold**2)) * away[some] / length[some, None]


def choose_blocks(equal_bits: np.ndarray, width: int, recall: float) -> tuple[int, int]:
    """``(blocks, width)`` with which enough pairs have two blocks in common; a row of ``equal_bits`` is a pair.

    Blocks become narrower only where ``MOST_BLOCKS`` are too few.
    """
    for narrower in range(width, 0, -1):
        blocks = equal_bits[:, : MOST_BLOCKS * narrower].reshape(len(equal_bits), MOST_BLOCKS, narrower).all(axis=2)
        enough = np.flatnonzero((np.cumsum(blocks, axis=1) >= 2).sum(axis=0) >= recall * len(equal_bits))
        if len(enough):
            return max(LEAST_BLOCKS, int(enough[0]) + 1), narrower
    return MOST_BLOCKS, 1


def _coded(points: DataFrame, dims: int, threshold: float, recall: float) -> tuple[DataFrame, int]:
    """``points(id, copies, size, vector)`` with ``code``, the blocks of the learnt binary code, and how many these are."""
    sample = points.orderBy(F.xxhash64("id"), "id").limit(MAX_FITTED).select("vector").toArrow()
    unit = _matrix(sample.column(0), dims)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    width = max(LEAST_WIDTH, math.ceil(math.log2(max(1.0, points.count() / BUCKET)) / 2))
    centre, directions = fit_rotation(unit, MOST_BLOCKS * width)
    signs = [(v - centre) @ directions >= 0 for v in partners(unit, threshold)]
    blocks, width = choose_blocks(signs[0] == signs[1], width, recall)
    directions = directions[:, : blocks * width]
    places = 1 << np.arange(width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"), dims)
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                codes = ((rows - centre) @ directions >= 0).reshape(len(rows), blocks, width) @ places
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype="i4") * blocks), pa.array(codes.ravel().astype("i4")))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "code"])

    coded = points.select("id", "copies", "size", "vector").mapInArrow(encode, "id long, copies long, size int, vector array<double>, code array<int>")
    return coded, blocks


def _compare(cells: DataFrame, dims: int, blocks: int, threshold: float) -> DataFrame:
    """``cells(group, low, high, side, id, copies, table, vector, code)`` -> ``(id, linked, root)``."""

    keys = np.array(list(combinations(range(blocks), 2)))

    def pairs(at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers of all pairs within cells, some at a time."""
        ends = np.repeat(at[1:], np.diff(at))
        partners = ends - np.arange(len(ends)) - 1
        upto, first = np.cumsum(partners), 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + PAIRS_AT_ONCE, "right")))
            some = partners[first:last]
            a = np.repeat(np.arange(first, last), some)
            yield a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(some) - some, some)
            first = last

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in linking.whole_cells(batches):
            ids, copies, side, low, high, tables = (table.column(c).to_numpy() for c in ("id", "copies", "side", "low", "high", "table"))
            unit = _matrix(table.column("vector"), dims)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            codes = _matrix(table.column("code"), blocks)
            left, right, linked = [], [], np.zeros(len(ids), "i8")
            for a, b in pairs(at):
                meet = (low[a] == high[a]) | (side[a] != side[b])
                a, b = a[meet], b[meet]
                near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                a, b = a[near], b[near]
                equal = codes[a] == codes[b]
                rank = np.cumsum(equal, axis=1)
                first = (rank == 1).argmax(axis=1), (rank == 2).argmax(axis=1)
                own = keys[tables[a]]
                new = (own[:, 0] == first[0]) & (own[:, 1] == first[1])
                a, b = a[new], b[new]
                np.add.at(linked, a, copies[b])
                np.add.at(linked, b, copies[a])
                left.append(a)
                right.append(b)
            if left:
                roots = linking.smallest_reachable(ids, np.concatenate(left), np.concatenate(right))
                yield linking.link_rows(ids, linked, roots)

    return cells.mapInArrow(compare, linking.LINKS)


def near_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.92) -> DataFrame:
    """``vectors(vec_id, embedding)`` -> ``(vec_id, n_links, component_id)``, a row for each row with an id.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id that links lead to.  ``recall`` is the share of pairs right at
    the threshold that are to be found; more similar ones are found more often.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    rows = vectors.filter("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.filter(_usable(F.col("vector")))
    points = scratch.write(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "points")
    dims = points.agg(F.max(F.size("vector"))).first()[0]
    if dims is None:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))

    size = F.size("vector")
    padded = F.when(size == dims, F.col("vector")).otherwise(F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dims) - size)))
    coded, blocks = _coded(points.select("id", "copies", size.alias("size"), padded.alias("vector")), dims, threshold, recall)
    coded = scratch.write(coded, "codes")
    keys = [
        F.struct(F.lit(t).alias("table"), F.xxhash64(F.lit(t), "size", F.get("code", F.lit(i)), F.get("code", F.lit(j))).alias("group"))
        for t, (i, j) in enumerate(combinations(range(blocks), 2))
    ]
    members = coded.withColumn("key", F.explode(F.array(*keys))).select("key.group", "key.table", "id", "copies", "vector", "code")
    links = scratch.write(_compare(linking.in_cells(members), dims, blocks, threshold), "links")

    found = connected_components(None, links.filter("root <> id").select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    classes = points.join(found, "id", "left").join(linked, "id", "left").select(
        F.col("vector").alias("point"),
        F.coalesce("component", "id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
    )
    return rows.join(classes, F.col("vector") == F.col("point"), "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
