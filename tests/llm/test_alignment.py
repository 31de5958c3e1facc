"""Token alignment against a version that encodes whole texts and lists every link."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest
from rows import ODD_TEXTS, documents, sentence

from railyard.llm import alignment
from railyard.llm.tokens import default_tokenizer

PARTS = ["a", "B", "the", "Word", " ", "  ", "\n", "\t", ",", "'s", "é", "0", "12", "<|endoftext|>", "<s>", "</s>", "<0x41>", "\x1c", "\x85", "　", "ß", "日本", "😀", "==="]
PATHS = [default_tokenizer(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def encoded(text: str) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b, letters = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1]), alignment._byte_letters()
    a.encode_special_tokens = True
    spelled = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
    found = a.encode(" " + text, add_special_tokens=False)
    return [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)], [(i, spelled(b.id_to_piece(i))) for i in b.encode(text)]


def groups_of(text: str | None) -> list[tuple[list[int], list[int]]]:
    a, b = encoded(text) if text else ([], [])
    if any(b"".join(t for _, t in tokens) != (" " + (text or "")).encode() for tokens in (a, b)):
        return []
    ends = [set(accumulate(len(t) for _, t in tokens)) for tokens in (a, b)]
    found, start = [], 0
    for end in sorted(ends[0] & ends[1]):
        inside = lambda tokens: [i for (i, _), e in zip(tokens, accumulate(len(t) for _, t in tokens)) if start < e <= end]
        found.append((inside(a), inside(b)))
        start = end
    return found


def plain(texts: list[str | None]) -> list[tuple]:
    groups = [groups_of(t) for t in texts]
    links = [Counter((a, b) for of_a, of_b in g for a in of_a for b in of_b) for g in groups]
    counts = Counter(pair for link in links for pair in link)
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    rows = []
    for g, link in zip(groups, links, strict=True):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        best = sum(n for (a, b), n in link.items() if counts[a, b] == highest[a])
        rows.append(
            (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), link.total(), best, sum(n * counts[p] for p, n in link.items()))
            + (hashlib.sha256(text.encode()).hexdigest() if g else "",)
        )
    return rows


@pytest.mark.parametrize("broadcast", [1, 1_000_000])
def test_equals_whole_texts(spark, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    monkeypatch.setattr(alignment, "BROADCAST_TEXTS", broadcast)
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(25))) for _ in range(60)]
    texts += [*ODD_TEXTS, "a▁b", "a▁b", "end of\nline", sentence(rng, 2_000), *["The same text."] * 40]
    rows = [(None if i % 9 == 0 else i % 50, t) for i, t in enumerate(texts)]
    got = alignment.align_documents(documents(spark, rows), *PATHS).collect()
    assert Counter(map(tuple, got)) == Counter((d, *m) for (d, _), m in zip(rows, plain(texts), strict=True))


def test_words_keep_the_alignment_of_whole_texts(monkeypatch):
    monkeypatch.setattr(alignment, "CHARACTERS_KEPT", 2_000)
    rng, aligner = random.Random(6), alignment.Aligner(*PATHS)
    for _ in range(8):
        texts = ["".join(rng.choice([*PARTS, " word", " Word"]) for _ in range(rng.randrange(30))) for _ in range(25)]
        measures, sums, *_ = aligner.align(texts)
        expected = plain(texts)
        assert [tuple(m) for m in measures.T.tolist()] == [e[:4] for e in expected] and sums == [e[6] for e in expected]


def test_no_documents(spark):
    assert alignment.align_documents(documents(spark, []).limit(0), *PATHS).count() == 0
