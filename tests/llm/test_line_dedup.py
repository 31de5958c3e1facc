"""Boilerplate lines against a plain count."""

from __future__ import annotations

import random
from collections import defaultdict

from rows import ODD_TEXTS, documents, sentence

from railyard.llm.line_dedup import drop_bitmaps, drop_repeated_lines

WHITE = " \t\n\x0b\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def expected(texts: dict[int, str | None]) -> dict[int, tuple[str, int, int]]:
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        stay = lambda k: len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == doc_id
        kept = [line for line in lines if stay(key(line))]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_repeated_lines_stay_in_the_last_document_only(spark):
    rng = random.Random(1)
    common = ["x" * 39, "y" * 40, "Z" * 40, "É" * 41, sentence(rng, 30)]
    texts = {i: "\n".join(rng.choice([*common, "\t" + common[2].lower() + " \r", sentence(rng, 12), ""]) for _ in range(rng.randint(1, 150))) for i in range(40)}
    texts |= dict(enumerate(ODD_TEXTS, 100))
    got = drop_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text or "", r.line_dedup.n_lines, r.line_dedup.n_dropped) for r in got} == expected(texts)
    assert sum(r.line_dedup.n_dropped for r in got) > 100
    assert {(r.row, r.version, r.of, r.words) for r in got} == {("x", 1, "of", "key")}


def test_rows_without_id_and_repeated_rows(spark):
    line = "b" * 50
    rows = [(None, line)] * 6 + [(i, line) for i in range(5)] + [(0, line), (0, "other\n" + line)]
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in drop_repeated_lines(documents(spark, rows)).collect())
    assert got == [(-1, line)] * 6 + [(0, ""), (0, ""), (0, "other")] + [(1, ""), (2, ""), (3, ""), (4, line)]


def test_no_documents(spark):
    assert drop_bitmaps(documents(spark, []).limit(0)).count() == 0
    assert drop_repeated_lines(documents(spark, []).limit(0)).count() == 0
