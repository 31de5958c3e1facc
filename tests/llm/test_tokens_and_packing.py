"""Token tables and packed sequences: exact round trips with the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from rows import ODD_TEXTS, documents, sentence

from railyard.llm import packing, tokens
from railyard.session import Scratch

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PARTS = ["a", "B", "the", " ", "  ", "\n", "\t", ",", ".", "'s", "é", "é", "0", "12", "<|endoftext|>", "\x1c", "\x85", "　", "ß", "İ", "Σ", "_", "日本", "😀"]


def plain_ids(name: str, text: str | None) -> list[int]:
    return [*tokens.encoder(tokens.default_tokenizer(name)).tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", FILES)
def test_chunks_give_the_ids_of_the_whole_text(name):
    rng = random.Random(7)
    texts = ["".join(rng.choice([*PARTS, " word", " Word"]) for _ in range(rng.randrange(20))) for _ in range(3_000)]
    texts += [sentence(rng, 300), *(t or "" for t in ODD_TEXTS)]
    got = tokens.Encoder(tokens.default_tokenizer(name)).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain_ids(name, t)[:-1] for t in texts]


def some_texts() -> dict[int, str | None]:
    rng = random.Random(8)
    return {7 * i % 101: sentence(rng, rng.choice([0, 1, 20, 20, 20, 150, 900])) for i in range(101)} | dict(enumerate(ODD_TEXTS, 200))


def test_token_table_round_trip(spark):
    texts, path = some_texts(), Scratch(spark, "test").path("tokens")
    tokens.write_token_table(documents(spark, texts), path, tokens.default_tokenizer(FILES[1]))
    table = tokens.read_token_table(spark, path)
    start = 0
    for row, doc_id in zip(table.orderBy("doc_id").collect(), sorted(texts), strict=True):
        ids = plain_ids(FILES[1], texts[doc_id])
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        start += len(ids)
    sums = {r.doc_id: r.ids_crc32 for r in tokens.checksummed(table).collect()}
    assert sums == {d: zlib.crc32(np.array(plain_ids(FILES[1], t), "<u4").tobytes()) for d, t in texts.items()}


def test_pieces_fill_sequences_without_gaps(spark):
    texts = some_texts()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents(spark, texts), tokens.default_tokenizer(FILES[0])).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
    total = 0
    for doc_id, text in texts.items():
        ids = plain_ids(FILES[0], text)
        cut = sorted(pieces[doc_id])
        assert [i for _, _, part in cut for i in part] == ids
        assert [(p, s) for p, s, _ in cut] == [(n, sum(len(c[2]) for c in cut[:n])) for n in range(len(cut))]
        assert all(len(part) == packing.CAPACITY for _, _, part in cut[1:])
        total += len(ids)
    for slots in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(slots))])
        assert [o for o, _ in sorted(slots)] == ends[:-1].tolist() and ends[-1] <= packing.CAPACITY
    assert len(sequences) <= -(-total // packing.CAPACITY) + 1


@pytest.mark.parametrize("seed", range(5))
def test_plan_gives_every_piece_its_own_slot(seed):
    rng, capacity = random.Random(seed), 50
    counts = Counter(rng.choice([rng.randint(1, capacity), 7, 26]) for _ in range(3_000))
    used = defaultdict(list)
    placed = Counter()
    for length, first, n, sequence, in_each, at in packing.plan_slots(counts, capacity):
        assert first == placed[length]
        placed[length] += n
        for rank in range(n):
            used[sequence + rank // in_each].append((at + rank % in_each * length, length))
    assert placed == counts
    for slots in used.values():
        ends = np.cumsum([0, *(n for _, n in sorted(slots))])
        assert [o for o, _ in sorted(slots)] == ends[:-1].tolist() and ends[-1] <= capacity
    volume = sum(length * n for length, n in counts.items()) / capacity
    large = sum(n for length, n in counts.items() if 2 * length > capacity)  # no two of them share a sequence
    assert len(used) <= 1.02 * max(volume, large) + 2


def test_no_and_repeated_documents(spark):
    path = tokens.default_tokenizer(FILES[0])
    assert packing.pack_documents(documents(spark, []).limit(0), path).count() == 0
    rows = packing.pack_documents(documents(spark, [(1, "same"), (1, "same"), (None, "x")]), path).collect()
    assert Counter(r.doc_id for r in rows) == {1: 2, None: 1} and len({(r.sequence_id, r.offset) for r in rows}) == 3
