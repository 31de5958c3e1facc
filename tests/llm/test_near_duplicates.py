"""Near-duplicate documents and vectors against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from rows import ODD_TEXTS, documents, sentence

from railyard.llm import linking, near_documents, near_vectors


def classes(ids: list[int], linked: np.ndarray) -> dict[int, int]:
    """Smallest id that links lead to."""
    label = np.array(ids)
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], max(ids) + 1).min(axis=1))
        if np.array_equal(lower, label):
            return dict(zip(ids, label.tolist()))
        label = lower


def check_documents(spark, texts):
    ids = sorted(texts)
    sets = [set(near_documents.ngram_set(texts[i], 5).tolist()) for i in ids]
    linked = np.array([[a is not b and bool(a) and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])
    got = near_documents.near_duplicates(documents(spark, texts)).collect()
    want = {i: (c, n) for (i, c), n, s in zip(classes(ids, linked).items(), linked.sum(axis=1).tolist(), sets) if s}
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == want
    return linked


def test_documents_against_all_pairs(spark, monkeypatch):
    rng, texts = random.Random(9), dict(enumerate(ODD_TEXTS, 1_000))
    for group in range(6):
        base = sentence(rng, rng.choice([5, 80, 200])).split()
        for i in range(8):
            copy = list(base)
            for _ in range(i // 2):
                copy[rng.randrange(len(copy))] = "edit"
            texts[group * 100 + i] = " ".join(copy)
    monkeypatch.setattr(linking, "BLOCK", 3)
    assert check_documents(spark, texts).sum() > 30


def test_large_group_is_compared_in_cells(spark):
    """More members than a cell holds: every pair still counts once."""
    rng = random.Random(10)
    base = sentence(rng, 150).split()
    texts = {i: " ".join([*base[: i % 150], f"n{i}", *base[i % 150 :]]) for i in range(700)}
    got = near_documents.near_duplicates(documents(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 699)}


def test_one_document_of_each_class_stays(spark):
    rng = random.Random(11)
    text = sentence(rng, 60)
    docs = documents(spark, [(5, text), (3, text), (3, text), (None, text), (9, "other"), (10, None), (11, "")])
    kept = near_documents.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, 3, 3, 9, 10, 11]
    assert near_documents.drop_near_duplicates(docs.limit(0)).count() == 0


def test_texts_under_a_repeated_id_are_judged_apart(spark):
    rng = random.Random(15)
    a, b, c = (sentence(rng, 60) for _ in range(3))
    docs = documents(spark, [(3, a), (5, a), (5, b), (5, c), (7, c), (7, c)])
    got = {tuple(r)[::2] + (r.n_links,) for r in near_documents.near_duplicates(docs).collect()}
    assert got == {(3, 3, 1), (5, 3, 1), (5, 5, 0), (5, 5, 2), (7, 5, 2)}
    kept = near_documents.drop_near_duplicates(docs)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(3, a), (5, b), (5, c)])


def test_long_chains_are_compared_band_by_band(spark, monkeypatch):
    """Each text shares most words with its neighbours in the chain and none with texts further away."""
    words = sentence(random.Random(16), 5_000).split()
    words = [f"{w}{i}" for i, w in enumerate(words)]
    texts = {i: " ".join(words[i * 20 : i * 20 + 200]) for i in range(60)}
    texts |= {100 + i: " ".join(words[3_000 + i * 8 : 3_200 + i * 8]) for i in range(60)}
    monkeypatch.setattr(linking, "BLOCK", 10)
    compared = []
    in_cells = linking.in_cells
    monkeypatch.setattr(linking, "in_cells", lambda members: compared.append(in_cells(members).select("*")) or compared[-1])
    assert check_documents(spark, texts).sum() > 200
    assert compared[0].filter("band > 0").count() > 0


def test_bands_reach_the_target():
    for threshold, recall in ((0.8, 0.999), (0.5, 0.9), (0.9, 0.99)):
        bands, rows = near_documents.bands_for(threshold, recall)
        assert bands * rows <= near_documents.MAX_HASHES and 1 - (1 - threshold**rows) ** bands >= recall


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "id", 3) for i, v in rows], "vec_id long, embedding array<float>, id string, code int")


def test_vectors_against_all_pairs(spark):
    random_ = np.random.default_rng(12)
    centres = random_.normal(size=(60, 64))
    points = np.concatenate([c + random_.normal(size=(1 + i % 20, 64)) * 0.15 for i, c in enumerate(centres)]).astype("f4")
    points = np.concatenate([points, points[:5], points[:5] * 2])
    unit = points.astype("f8") / np.linalg.norm(points.astype("f8"), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    n = len(points)
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None, *[1.0] * 63], [float("inf")] * 64, [1.0] * 3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(n + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(vectors(spark, rows)).collect()}
    assert len(got) == len(rows) and all(got[n + i] == (0, n + i) for i in range(len(odd)))
    counts = np.array([got[i][0] for i in range(n)])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.98 * linked.sum() > 1_000
    want = classes(list(range(n)), linked)
    assert sum(got[i][1] == want[i] for i in range(n)) >= 0.99 * n


def test_vectors_without_any_usable(spark):
    assert [tuple(r) for r in near_vectors.near_vectors(vectors(spark, [(4, None)])).collect()] == [(4, 0, 4)]
    assert near_vectors.near_vectors(vectors(spark, [])).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0]), (3, [2.0, 4.0, 6.0]), (4, [1.0, 2.0]), (5, [1.0, 2.01]), (6, [1.0, 2.0, 0.0]), (7, [5.0] * 9)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(vectors(spark, rows)).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7)}


@pytest.mark.parametrize("common", [0.0, 1.0, 2.0])
def test_pairs_at_the_threshold_are_found_despite_a_common_direction(spark, common):
    """``common`` is the length of the mean against the spread around it."""
    random_ = np.random.default_rng(17)
    spread = random_.normal(size=(1_500, 64))
    spread[:, 0] += common * 8
    unit = spread / np.linalg.norm(spread, axis=1, keepdims=True)
    other = near_vectors.partners(unit, 0.9501)[1]
    points = np.concatenate([unit, other]).astype("f4")
    exact = points.astype("f8") / np.linalg.norm(points.astype("f8"), axis=1, keepdims=True)
    linked = exact @ exact.T >= 0.95
    np.fill_diagonal(linked, False)
    got = near_vectors.near_vectors(vectors(spark, [(i, p.tolist()) for i, p in enumerate(points)])).agg({"n_links": "sum"}).first()[0]
    assert 0.9 * linked.sum() <= got <= linked.sum() and linked.sum() >= 3_000
