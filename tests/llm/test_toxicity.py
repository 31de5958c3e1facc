"""Toxicity scores: exact neighbours, and accuracy on held-out documents.  All words are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents, sentence

from railyard.llm import toxicity as T

BAD = ["grumblor", "snarkwit", "fumblord", "drivelix"]


def corpus(n: int = 400) -> tuple[dict[int, str | None], dict[int, int]]:
    rng = random.Random(13)
    texts, labels = {}, {}
    for i in range(n):
        words = sentence(rng, rng.randint(5, 120)).split()
        labels[i] = int(i % 5 == 0)
        for _ in range(rng.randint(2, 5) * labels[i]):
            words.insert(rng.randrange(len(words)), rng.choice(BAD) + rng.choice(["", "s"]))
        texts[i] = " ".join(words)
    return texts | dict(enumerate(ODD_TEXTS, 10_000)), labels


def test_held_out_documents(spark):
    texts, labels = corpus()
    rows = [(i, y) for i, y in labels.items()] + [(None, 1), (10_000, None), (0, 1), (77_777, 1)]
    table = spark.createDataFrame(rows, "doc_id long, toxic int")
    docs = documents(spark, texts)
    scores = {r.doc_id: r.score for r in T.toxicity(docs, table, F.col("doc_id") % 3 != 1).collect()}
    assert set(scores) == set(texts) and all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i in labels if i % 3 == 1]
    right = [(scores[i] >= 0.7) == labels[i] for i in held_out]
    assert np.mean(right) >= 0.97
    kept = T.drop_toxic(docs, table)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert left >= set(range(10_000, 10_000 + len(ODD_TEXTS))) and len(left & {i for i, y in labels.items() if y}) <= 3


def test_without_labels_or_documents(spark):
    docs, none = documents(spark, {1: "some text", 2: None}), spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in T.toxicity(docs, none).collect()] == [0.0, 0.0]
    assert T.drop_toxic(docs.limit(0), none).count() == 0


def test_rare_terms_count_however_many_there_are(spark):
    """Each of 1,200 words stands in 15 of 2,000 toxic texts and in no clean one."""
    letters = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(3))
    words = [f"{letters(i)}grumbl" for i in range(1_200)]
    toxic = [" ".join(words[(i * 9 + k) % 1_200] for k in range(9)) for i in range(2_000)]
    rows = [(1, text) for text in toxic] + [(0, f"plain {letters(i)}") for i in range(2_000)]
    assert set(T.choose_terms(spark.createDataFrame(rows, "label int, text string"))) >= set(words)


def test_index_finds_the_exact_neighbours():
    rng = np.random.default_rng(14)
    rows = [(sorted(rng.choice(40, rng.integers(1, 8), replace=False).tolist()), int(rng.integers(2))) for _ in range(1_000)]
    examples = [(terms, rng.integers(1, 4, len(terms)).tolist(), label) for terms, label in rows] + [([], [], 0)]
    index = T.ExampleIndex(examples, rng.uniform(0.5, 3, 40), {0: 2.0, 1: 1.0})
    for terms, counts, _ in examples[:200]:
        near, cosines = index.nearest(terms, counts)
        query = np.zeros(40, "f4")
        query[terms] = index._weigh(terms, counts)
        want = np.sort(query @ index.weights)[::-1][: T.NEIGHBOURS]
        assert np.allclose(cosines, want[want > 0], atol=1e-5) and len(set(near.tolist())) == len(near)
