"""Benchmark passages against a plain window scan."""

from __future__ import annotations

import random
import re

from rows import ODD_TEXTS, documents, sentence

from railyard.llm import decontamination as D


def words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, n=13):
    found, hit, hit_items = words(text), set(), set()
    for item_id, item in items:
        item_words = words(item)
        size = min(n, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(found) - size + 1):
            if size and item_id is not None and tuple(found[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                hit_items.add(str(item_id))
    return len(found), sorted(hit), sorted(hit_items)


def test_windows_hit_as_in_a_plain_scan(spark, monkeypatch):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.randint(13, 30))) for i in range(12)]
    items += [(20, "only four words here"), (21, ""), (22, None), (None, sentence(rng, 20)), items[0], (10, items[3][1])]
    texts = dict(enumerate(ODD_TEXTS, 100))
    for i in range(40):
        passage = words(rng.choice(items[:12])[1])
        start = rng.randint(0, 8)
        texts[i] = " ".join([sentence(rng, rng.randint(0, 60)), ", ".join(passage[start:]).upper() if i % 3 else "Only FOUR-words; here", sentence(rng, 9)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    for limit in (D.MAX_BROADCAST, 0):  # the shuffled join gives the same
        monkeypatch.setattr(D, "MAX_BROADCAST", limit)
        got = {r.row.doc_id: (r.n_words, sorted(r.hit_words), r["items"]) for r in D.contamination(docs, benchmark).collect()}
        assert got == {d: expected(t, items) for d, t in texts.items()}
    assert sum(bool(hit) for _, hit, _ in got.values()) > 10


def test_documents_or_spans_are_removed(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = documents(spark, {1: f"Before, {passage}! After", 2: f"{passage} " + "clean " * 400, 3: "Clean text.", 4: None})
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = D.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    cut = {r.doc_id: r.text for r in D.cut_contaminated_spans(docs, benchmark).collect()}
    assert cut[1].split() == ["Before,", "!", "After"] and cut[3] == "Clean text." and cut[4] is None


def test_empty_tables(spark):
    docs, none = documents(spark, {1: "some words"}), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hit_words, r["items"]) for r in D.contamination(docs, none).collect()] == [(2, [], [])]
    assert D.contamination(docs.limit(0), none).count() == 0
