"""Toxicity scores from the nearest labelled examples.

1. At most ``MAX_EXAMPLES`` labelled documents of either label, chosen by a hash
   of their id, are the examples.
2. Terms are words and the first four letters of words.  Those that are
   ``LEAST_LIFT`` times as common under one label, and beyond chance (likelihood
   ratio), make up the vocabulary, however rare they are.  Copies of a text
   count once here.
3. All documents are counted over the vocabulary, and all of them give the
   inverse document frequencies.
4. Each document looks up the ``k`` examples with the highest TF-IDF cosine in
   an inverted index with block maxima.  A block of examples is scored only
   while its upper bound can still reach the best ``k``, so the result is exact.
5. The neighbours vote, weighted by their cosine and by how many labelled
   documents an example stands for; a few votes at the overall rate temper
   weak evidence.

Documents without a term of the vocabulary, empty and null texts among them,
get the rate of the examples without one.  Labels that are null are ignored,
repeated labels of a document count once, the higher one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.expressions import version
from railyard.session import Scratch

WORDS = re.compile(r"[^\W\d_]+")
STEM = 4
MAX_EXAMPLES = 4_000
LEAST_RATIO = 12.0
LEAST_LIFT = 3.0
BLOCK = 64
NEIGHBOURS = 15
TEMPER = 0.2


def _terms(text: str | None) -> Iterator[str]:
    for word in WORDS.findall((text or "").lower()):
        yield word
        if len(word) >= STEM:
            yield word[:STEM] + "*"


def labelled_examples(labels: DataFrame, learn: Column) -> tuple[DataFrame, dict[int, float]]:
    """``labels(doc_id, toxic)`` -> ``(example, label)``, and how many labelled documents each label's examples stand for."""
    usable = labels.filter("doc_id is not null and toxic is not null").filter(learn)
    each = usable.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    totals = {r.label: r.n for r in each.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}  # two rows
    some = [each.filter(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES) for y in (0, 1)]
    return some[0].unionByName(some[1]).select(F.col("doc_id").alias("example"), "label"), {
        y: totals.get(y, 0) / max(1, min(MAX_EXAMPLES, totals.get(y, 0))) for y in (0, 1)
    }


def choose_terms(texts: DataFrame) -> list[str]:
    """``texts(label, text)`` -> the terms that go with label 1 or 0 beyond chance, the strongest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                seen[label].update(set(_terms(text.as_py())))
        terms = list(seen[0] | seen[1])
        columns = [pa.array(terms, pa.string()), *[pa.array([seen[y][t] for t in terms], pa.int64()) for y in (0, 1)]]
        yield pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

    totals = texts.agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")).first()
    if not totals.clean or not totals.toxic:
        return []
    n = totals.clean + totals.toxic
    counts = texts.select("label", "text").mapInArrow(count, "term string, clean long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))

    def part(seen: Column, of: int) -> Column:
        """Counts that have the term, and those that lack it, against what chance would give."""
        have = F.col("clean") + F.col("toxic")
        cell = lambda found, expected: F.when(found > 0, found * F.log(found / expected)).otherwise(0.0)
        return cell(seen, have * of / n) + cell(of - seen, (n - have) * of / n)

    ratio = 2 * (part(F.col("clean"), totals.clean) + part(F.col("toxic"), totals.toxic))
    lift = ((F.col("toxic") + 0.5) / totals.toxic) / ((F.col("clean") + 0.5) / totals.clean)
    apart = (lift >= LEAST_LIFT) | (lift <= 1 / LEAST_LIFT)
    best = counts.filter(apart).select("term", ratio.alias("ratio")).filter(F.col("ratio") >= LEAST_RATIO)
    return [r.term for r in best.orderBy(F.desc("ratio"), "term").collect()]  # terms of 2 * MAX_EXAMPLES texts at most


def count_terms(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``(doc_id, version, terms, counts)`` of every document, terms by their place in the vocabulary."""
    words = {t: i for i, t in enumerate(vocabulary) if not t.endswith("*")}
    stems = {t[:-1]: i for i, t in enumerate(vocabulary) if t.endswith("*")}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = [], []
            for text in batch.column(2):
                found: Counter[int] = Counter()
                for word in WORDS.findall((text.as_py() or "").lower()):
                    if word in words:
                        found[words[word]] += 1
                    if word[:STEM] in stems and len(word) >= STEM:
                        found[stems[word[:STEM]]] += 1
                terms.append(sorted(found))
                counts.append([found[t] for t in terms[-1]])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists], ["doc_id", "version", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("long"), version(F.col("text")).alias("version"), "text")
    return rows.mapInArrow(count, "doc_id long, version long, terms array<int>, counts array<int>")


class ExampleIndex:
    """Examples by TF-IDF, in blocks, with the largest weight of each term in each block.

    ``rows`` has the weights of a term in a block, for terms that occur there;
    ``place`` tells which row that is, the first one being zero.
    """

    def __init__(self, examples: list[tuple[list[int], list[int], int]], idf: np.ndarray, stands_for: dict[int, float]):
        self.idf = idf
        kept = sorted((terms[int(np.argmax(self._weigh(terms, counts)))], label, tuple(terms), tuple(counts)) for terms, counts, label in examples if terms)
        bare = [label for terms, _, label in examples if not terms]
        votes = lambda labels: np.array([stands_for[y] for y in labels], "f8")
        self.labels = np.array([label for _, label, _, _ in kept], "f8")
        self.votes = votes([label for _, label, _, _ in kept])
        everyone = votes([label for _, _, label in examples])
        self.rate = float(everyone @ np.array([label for _, _, label in examples], "f8") / everyone.sum()) if examples else 0.0
        self.bare_rate = float((votes(bare) @ np.array(bare, "f8") + TEMPER * self.rate) / (votes(bare).sum() + TEMPER))
        blocks = -(-len(kept) // BLOCK)
        example = np.repeat(np.arange(len(kept)), [len(terms) for _, _, terms, _ in kept])
        term = np.array([t for _, _, terms, _ in kept for t in terms], "i8")
        used, row = np.unique(term * blocks + example // BLOCK, return_inverse=True)
        self.rows = np.zeros((len(used) + 1, BLOCK), "f4")
        if kept:
            self.rows[row + 1, example % BLOCK] = np.concatenate([self._weigh(terms, counts) for _, _, terms, counts in kept])
        self.place = np.zeros(len(idf) * blocks, "i4")
        self.place[used] = np.arange(1, len(used) + 1)
        self.place = self.place.reshape(len(idf), blocks)
        self.maxima = self.rows.max(axis=1)[self.place]

    @property
    def weights(self) -> np.ndarray:
        """The whole matrix, a row for each term and a column for each example."""
        return self.rows[self.place].reshape(len(self.idf), -1)

    def _weigh(self, terms, counts) -> np.ndarray:
        weights = (1 + np.log(np.asarray(counts, "f8"))) * self.idf[list(terms)]
        return weights / np.linalg.norm(weights)

    def nearest(self, terms: list[int], counts: list[int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest cosine above 0, and the cosines; ties go to the first in the index."""
        query = self._weigh(terms, counts).astype("f4")
        bounds = query @ self.maxima[terms]
        best, scores = np.zeros(0, "i8"), np.zeros(0, "f4")
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(scores) == k and bounds[block] * 1.00001 < scores[-1]):
                break
            first = block * BLOCK
            found = query @ self.rows[self.place[terms, block]]
            best = np.concatenate([best, first + np.arange(BLOCK)[found > 0]])
            scores = np.concatenate([scores, found[found > 0]])
            order = np.lexsort([best, -scores])[:k]
            best, scores = best[order], scores[order]
        return best, scores

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, int, float]:
        """Calibrated score, number of neighbours, and the highest cosine."""
        if not terms:
            return self.bare_rate, 0, 0.0
        near, cosines = self.nearest(terms, counts)
        votes = cosines * self.votes[near]
        share = (votes @ self.labels[near] + TEMPER * self.rate) / (votes.sum() + TEMPER)
        return float(min(1.0, max(0.0, share))), len(near), float(cosines[0]) if len(near) else 0.0


def toxicity(documents: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """``documents(doc_id, text)``, ``labels(doc_id, toxic)`` -> ``(doc_id, version, score, neighbours, nearest)``.

    A row for each document.  Only labels for which ``learn`` holds are used.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    examples, stands_for = labelled_examples(labels, F.lit(True) if learn is None else learn)
    examples = scratch.write(examples, "examples")
    texts = documents.select("doc_id", "text").join(F.broadcast(examples), F.col("doc_id") == F.col("example"))  # 2 * MAX_EXAMPLES rows
    texts = scratch.write(texts.groupBy("text").agg(F.max("label").alias("label")), "texts")
    vocabulary = choose_terms(texts)

    counted = scratch.write(count_terms(documents, vocabulary), "counted")
    frequencies = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()  # a row for each term of the vocabulary
    found_in = np.ones(len(vocabulary))
    for row in frequencies:
        found_in[row.term] = row.n
    idf = np.log1p(counted.count() / found_in)
    vectors = counted.join(F.broadcast(examples), F.col("doc_id") == F.col("example")).select("terms", "counts", "label").collect()
    index = ExampleIndex([tuple(v) for v in vectors], idf, stands_for)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.score(t, c) for t, c in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.float64(), pa.int32(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["doc_id", "version", "score", "neighbours", "nearest"])

    return counted.mapInArrow(score, "doc_id long, version long, score double, neighbours int, nearest double")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, as they are."""
    toxic = toxicity(documents, labels).filter(F.col("score") >= threshold).select(F.struct("doc_id", "version").alias("toxic"))
    of = F.struct(F.col("doc_id").cast("long").alias("doc_id"), version(F.col("text")).alias("version"))
    return documents.join(toxic.distinct(), of == F.col("toxic"), "left_anti")
