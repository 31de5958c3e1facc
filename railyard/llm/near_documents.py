"""Near-duplicate documents: those that share most of their word n-grams.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams (five words by default) is at least ``threshold``.

1. Documents with equal sets are one text; the smallest id stands for it.
2. Each text gets MinHash values in bands.  The number of bands and of rows in
   a band follow from the threshold and the target recall.  Texts that share
   the hash of a band are candidates; shuffling brings them together by it.
3. Candidates are verified on their full sets.  Those that hang together are
   compared pair by pair where they are few or share bands with most of the
   others.  Long chains, in which most texts share a band with a few others only,
   are compared band by band; a pair that meets in several counts in the first.
   So the work grows with the pairs that share a band.

Large groups are compared in cells of bounded size (see ``linking``), and
tasks return counts and one edge per text instead of pairs.

Words are runs of letters, digits and underscores, in lower case.  A text with
fewer words than ``n`` is one n-gram; a text without words links with nothing.
Rows without an id are kept and link with nothing.  Rows that repeat an id are
judged one by one, by their texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm import linking
from railyard.llm.expressions import look_up, version
from railyard.operators.components import connected_components
from railyard.session import Scratch

WORDS = re.compile(r"\w+")
MAX_HASHES = 256
WORDS_KEPT = 1_000_000
FREQUENT_CLASSES = 1_000


def bands_for(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the longest bands with which a pair at the threshold still meets with the given probability."""
    best = None
    for rows in range(1, max_hashes + 1):
        meets = threshold**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-meets)) if meets < 1 else 1
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    if best is None:
        raise ValueError(f"{max_hashes} hashes don't reach a recall of {recall} at {threshold}")
    return best


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams."""
    words = WORDS.findall((text or "").lower())
    values = np.fromiter(map(_hashes.__getitem__, words), "u8", len(words))
    if len(words) == 0:
        return values
    size = min(n, len(words))
    total = np.zeros(len(words) - size + 1, "u8")
    for i in range(size):
        total = (total ^ values[i : len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def _signatures(documents: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, version, same, bands)``: ``same`` identifies the set of n-grams."""
    random = np.random.default_rng(20)
    factors = random.integers(1, 2**32, (bands * rows, 1), "u4") | np.uint32(1)
    shifts = random.integers(0, 2**32, (bands * rows, 1), "u4")
    weights = random.integers(1, 2**63, rows, "u8") | np.uint64(1)
    marks = random.integers(1, 2**63, bands, "u8")

    def smallest(grams: np.ndarray) -> np.ndarray:
        low = np.full(bands * rows, 2**32 - 1, "u4")
        values = (grams >> np.uint64(32)).astype("u4")
        for i in range(0, len(values), 2_000):
            np.minimum(low, (values[i : i + 2_000] * factors ^ shifts).min(axis=1), out=low)
        return low

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_kept, same, lows = [], [], []
            for row, text in enumerate(batch.column(2)):
                grams = ngram_set(text.as_py(), n)
                if len(grams):
                    rows_kept.append(row)
                    same.append(xxhash.xxh3_128_digest(grams.tobytes()))
                    lows.append(smallest(grams))
            if same:
                mixed = (np.stack(lows).reshape(len(same), bands, rows).astype("u8") * weights).sum(axis=2, dtype="u8")
                keys = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) ^ marks
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(same) + 1, dtype="i4") * bands), pa.array(keys.view("i8").ravel()))
                keys = batch.select([0, 1]).take(pa.array(rows_kept, pa.int32())).columns
                yield pa.RecordBatch.from_arrays([*keys, pa.array(same, pa.binary()), lists], ["doc_id", "version", "same", "bands"])

    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), version(F.col("text")).alias("version"), "text")
    return texts.mapInArrow(sign, "doc_id long, version long, same binary, bands array<long>")


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of the pairs with at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), "f4")
    width = max(1, 8_000_000 // len(sets))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), "f4")
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _candidates(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """``texts(id, bands)`` -> ``(id, group, band)``: the groups whose members are to be compared.

    ``band`` is 0 for groups of all texts that hang together.
    """
    banded = texts.select("id", F.explode("bands").alias("key"))
    met = banded.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    met = scratch.write(met, "met")
    edges = banded.join(met, "key").filter("id <> first").select(F.col("id").alias("src"), F.col("first").alias("dst"))
    hanging = scratch.write(connected_components(None, edges).withColumnRenamed("component", "group"), "hanging")

    large = hanging.groupBy("group").agg(F.count(F.lit(1)).cast("double").alias("n")).filter(F.col("n") > linking.BLOCK)
    in_bands = met.join(hanging.join(large, "group"), F.col("first") == F.col("id")).groupBy("group", "n").agg(F.sum(F.expr("double(size) * (size - 1)")).alias("pairs"))
    chains = scratch.write(in_bands.filter("pairs < n * (n - 1)").select("group"), "chains")
    whole = hanging.join(chains, "group", "left_anti").select("id", "group", F.lit(0).alias("band"))
    spread = texts.join(hanging.join(chains, "group", "left_semi"), "id", "left_semi").select("id", F.posexplode("bands").alias("band", "key"))
    return whole.unionByName(spread.join(met.select("key"), "key").select("id", F.col("key").alias("group"), "band"))


def _verify(texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """``texts(group, low, high, side, id, copies, band, bands, text)`` in cells -> ``(id, linked, root)``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in linking.whole_cells(batches):
            ids, copies, side, band = (table.column(c).to_numpy() for c in ("id", "copies", "side", "band"))
            across = table.column("low").to_numpy() != table.column("high").to_numpy()
            texts, bands = table.column("text"), table.column("bands")
            for a, b in zip(at[:-1], at[1:], strict=True):
                rows = a + np.unique(ids[a:b], return_index=True)[1]  # a repeated row counts once
                similar = _similar([ngram_set(texts[int(i)].as_py(), n) for i in rows], threshold)
                np.fill_diagonal(similar, False)
                if across[a]:
                    similar &= side[rows, None] != side[None, rows]
                if band[a]:
                    earlier = np.array([bands[int(i)].as_py()[: band[a]] for i in rows])
                    for keys in earlier.T:
                        similar &= keys[:, None] != keys[None, :]
                left, right = np.nonzero(similar)
                yield linking.link_rows(ids[rows], similar @ copies[rows], linking.smallest_reachable(ids[rows], left, right))

    return texts.mapInArrow(verify, linking.LINKS)


def near_duplicates(documents: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """``documents(doc_id, text)`` -> ``(doc_id, version, class_id, n_links)``, for documents with an id and words.

    ``version`` tells rows apart that share an id but not their text, and equal
    rows have one row.  ``class_id`` is the smallest id that links lead to,
    ``n_links`` counts the other documents linked directly, copies included.
    """
    scratch = Scratch(documents.sparkSession, "near-documents")
    signed = scratch.write(_signatures(documents, n, *bands_for(threshold, recall)), "signatures")
    texts = signed.groupBy("same").agg(F.min(F.struct("doc_id", "version")).alias("of"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    texts = scratch.write(texts.select(F.monotonically_increasing_id().alias("id"), "same", "of.*", "copies", "bands"), "texts")

    bands = F.when(F.col("band") > 0, F.col("bands")).otherwise(F.array().cast("array<long>"))
    members = _candidates(texts, scratch).join(texts, "id").select("id", "group", "band", bands.alias("bands"), "copies", "doc_id", "version")
    whole = documents.select(F.col("doc_id").cast("long"), version(F.col("text")).alias("version"), "text").join(members, ["doc_id", "version"])
    links = scratch.write(_verify(linking.in_cells(whole.drop("doc_id", "version")), n, threshold), "links")

    found = connected_components(None, links.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    smallest = found.join(texts.select("id", "doc_id"), "id").groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("texts"))
    named = look_up(found, scratch.write(smallest, "classes"), "component", "texts", FREQUENT_CLASSES).select("id", "class_id")
    counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    classes = (
        texts.select("same", "id", "doc_id", "copies")
        .join(named, "id", "left")
        .join(counts, "id", "left")
        .select("same", F.coalesce("class_id", "doc_id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    )
    each = signed.select("doc_id", "version", "same").join(classes, "same")
    return each.groupBy("doc_id", "version").agg(F.first("class_id").alias("class_id"), F.first("n_links").alias("n_links"))


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """The documents, as they are, without all but the one with the smallest id of each class."""
    gone = near_duplicates(documents, threshold, n).filter("class_id <> doc_id").select(F.struct("doc_id", "version").alias("gone"))
    of = F.struct(F.col("doc_id").cast("long").alias("doc_id"), version(F.col("text")).alias("version"))
    return documents.join(gone, of == F.col("gone"), "left_anti")
