"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

The first tokenizer is byte-level BPE in a file of the ``tokenizers`` library,
the second a ``sentencepiece`` model.  Byte offsets at which tokens of both end
cut a text into groups; each token of the first in a group is linked with each
token of the second there.  A link counts for as many documents as hold it, so
frequent links show which tokens of the two vocabularies stand for each other.

1. Rows with equal texts are one text with a number of copies: the shuffle is by
   the full text, with the copies of a task added up before.
2. Each text is tokenized and aligned once.  Both tokenizers start a new word
   at a space that follows another character, so a text is cut there and each
   process aligns a word once and keeps the result.
3. The linked pairs of ids are counted over all texts, times their copies, and
   each text looks up the counts of its own pairs.
4. Documents find the measures of their text by its SHA-256.

Lookups in 3 and 4 broadcast the entries that more than a fixed share of all
rows ask for.  There can only be so many of those; all others go through a
shuffle, in which no key is frequent.

Texts that are null or empty, and texts that either tokenizer changes (a
U+2581 becomes a space), have no tokens.  Every row is a document, also where
ids are null or repeated.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.expressions import look_up
from railyard.session import Scratch

# Cuts a text that starts with a space before each space that follows a character other than white space.
WORD = re.compile(r"\s*+\S++(?:(?! )\s++\S*+)*+|\s++")
# The same for byte-level tokenizers, in the syntax of tiktoken.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Letters that every version of Unicode knows; tiktoken takes these words, several times faster than the tokenizer itself.
FAMILIAR = re.compile(r"[\x00-\u024f]*")
CHARACTERS_KEPT = 30_000_000
TEXTS_AT_ONCE = 500
BROADCAST_PAIRS = 1_000_000
BROADCAST_TEXTS = 100_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = "text_id long, digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, links array<int>"


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and the size of each list."""
    sizes = np.fromiter(map(len, lists), "i8", len(lists))
    return np.fromiter(chain.from_iterable(lists), "i8", int(sizes.sum())), sizes


def _members(sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` for each size in turn."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class Grown:
    """An array to which values are added at the end."""

    def __init__(self, *shape: int):
        self.size, self.room = 0, np.zeros((1024, *shape), "i8")

    def add(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.room):
            self.room = np.concatenate([self.room[: self.size], np.zeros((end, *self.room.shape[1:]), "i8")])
        self.room[self.size : end] = values
        self.size = end


class Aligner:
    """Aligns words and keeps the results, until they hold more than ``CHARACTERS_KEPT`` characters.

    Each word has a number.  ``counts`` has its tokens and groups, ``groups``
    the ids of each group as text, and ``links`` its different pairs of ids,
    by their own numbers, with how often each is linked.  The row of a word that
    a tokenizer changes is all zeros.
    """

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        tokens = {i: token for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [bytes(letters.get(c, 0) for c in tokens.get(i, "")) for i in range(max(tokens) + 1)]
        ranks = {token: i for i, token in enumerate(self.a_bytes) if token}
        self.a_fast = Encoding("a", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.b = SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_space = self.b.piece_to_id("▁")
        self.sizes = [np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes)]
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{i}{end}" for end in ",|;" for i in range(self.ids)]
        self.forget()

    def forget(self) -> None:
        self.kept = 0
        self.words: dict[str, int] = {}
        self.pairs: dict[int, int] = {}
        self.groups: list[str] = []
        self.counts, self.codes, self.links, self.ends = Grown(3), Grown(), Grown(2), Grown()
        self.ends.add(np.zeros(1))

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of words that start with a space, by both tokenizers."""
        odd = [w for w in words if not FAMILIAR.fullmatch(w)]
        slow = {w: e.ids for w, e in zip(odd, self.a.encode_batch_fast(odd, add_special_tokens=False), strict=True)}
        # The model puts the first space back, except before nothing.
        b_ids = self.b.encode([w[1:] for w in words], num_threads=1)
        return [slow[w] if w in slow else self.a_fast(w) for w in words], [ids or [self.b_space] for ids in b_ids]

    def learn(self, words: list[str]) -> None:
        """Aligns different words that are new."""
        a_ids, b_ids = self.encode(words)
        same = [
            b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b]) == w.encode()
            for w, a, b in zip(words, a_ids, b_ids, strict=True)
        ]
        if not all(same):
            a_ids, b_ids = ([ids if s else [] for ids, s in zip(some, same, strict=True)] for some in (a_ids, b_ids))

        # Offsets run on from word to word, so that groups of different words stay apart.
        (a, n_a), (b, n_b) = _flat(a_ids), _flat(b_ids)
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        of_word = np.repeat(np.arange(len(words)), n_a)
        n_groups = np.bincount(of_word[np.isin(a_ends, cuts, assume_unique=True)], minlength=len(words))

        in_b = np.bincount(b_group, minlength=len(cuts))
        partners = in_b[a_group]
        partner = _members(partners, (np.cumsum(in_b) - in_b)[a_group])
        codes, code = np.unique(np.repeat(a, partners) << 32 | b[partner], return_inverse=True)
        known = len(self.pairs)
        number = np.array([self.pairs.setdefault(c, len(self.pairs)) for c in codes.tolist()], "i8")
        self.codes.add(codes[number >= known])
        links, n_links = np.unique(np.repeat(of_word, partners) << 32 | number[code], return_counts=True)

        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        side = np.concatenate([2 * a_group, 2 * b_group + 1])[order]
        last = np.diff(side, append=-1) != 0
        parts = [self.written[i] for i in (np.where(last, 1 + side % 2, 0) * self.ids + np.concatenate([a, b])[order]).tolist()]
        groups = ["".join(parts[p:q])[:-1] for p, q in pairwise([0, *np.cumsum(n_a + n_b).tolist()])]

        self.words |= zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True)
        self.groups += groups
        self.counts.add(np.stack([n_a, n_b, n_groups], axis=1))
        self.ends.add(self.links.size + np.searchsorted(links >> 32, np.arange(1, len(words) + 1)))
        self.links.add(np.stack([links & 0xFFFFFFFF, n_links], axis=1))
        self.kept += sum(map(len, words)) + sum(map(len, groups))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], pa.Array, pa.Array, pa.Array]:
        """Measures and a checksum of the groups for each text, and its linked ids with their numbers of links."""
        if self.kept > CHARACTERS_KEPT:
            self.forget()
        cut = [WORD.findall(" " + t) if t else [] for t in texts]
        found = list(map(self.words.get, chain.from_iterable(cut)))
        if None in found:
            self.learn(list(dict.fromkeys(w for w, n in zip(chain.from_iterable(cut), found, strict=True) if n is None)))
            found = list(map(self.words.__getitem__, chain.from_iterable(cut)))
        word, text = np.array(found, "i8"), np.repeat(np.arange(len(cut)), [len(c) for c in cut])
        changed = np.bincount(text, self.counts.room[word, 0] == 0, len(cut)) > 0

        sums = [
            hashlib.sha256(";".join(map(self.groups.__getitem__, found[start:end])).encode()).hexdigest() if end > start and not none else ""
            for (start, end), none in zip(pairwise([0, *accumulate(map(len, cut))]), changed, strict=True)
        ]

        # Words in texts become pairs of ids in texts, then equal pairs of a text are added up.
        whole = ~changed[text]
        text_word, times = np.unique(text[whole] << 32 | word[whole], return_counts=True)
        text, word = text_word >> 32, text_word & 0xFFFFFFFF
        first, size = self.ends.room[word], np.diff(self.ends.room[: self.ends.size])[word]
        links = self.links.room[_members(size, first)]
        pairs, own = np.unique(np.repeat(text, size) << 32 | links[:, 0], return_inverse=True)
        n_links = np.bincount(own, links[:, 1] * np.repeat(times, size), len(pairs)).astype("i8")
        of_text, code = pairs >> 32, self.codes.room[pairs & 0xFFFFFFFF]

        counts = self.counts.room[word] * times[:, None]
        measures = [np.bincount(text, c, len(cut)) for c in counts.T] + [np.bincount(of_text, n_links, len(cut))]
        ends = pa.array(np.searchsorted(of_text, np.arange(len(cut) + 1)).astype("i4"))
        lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype("i4"))) for v in (code >> 32, code & 0xFFFFFFFF, n_links)]
        return np.array(measures).astype("i8"), sums, *lists


@cache
def aligner(a_path: str, b_path: str) -> Aligner:
    """One per process, with all the words that it has seen."""
    return Aligner(a_path, b_path)


def align_texts(texts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``texts(text, digest, copies)`` -> a row for each, as in ``ALIGNED``: ``a``, ``b`` and ``links`` list its different pairs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                measures, sums, *lists = aligner(a_path, b_path).align(some.column(0).to_pylist())
                ids = pa.array(np.arange(text_id, text_id + some.num_rows))
                text_id += some.num_rows
                yield pa.RecordBatch.from_arrays(
                    [ids, some.column(1), some.column(2), *map(pa.array, measures), pa.array(sums, pa.string()), *lists],
                    ["text_id", "digest", "copies", *MEASURES, "groups_sha256", "a", "b", "links"],
                )

    return texts.select("text", "digest", "copies").mapInArrow(align, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: documents that hold a pair of ids linked, and whether no pair with its first id has more."""
    pairs = aligned.select("copies", F.inline(F.arrays_zip("a", "b")))
    counts = pairs.groupBy("a", "b").agg(F.sum("copies").alias("n"))
    highest = counts.groupBy(F.col("a").alias("own")).agg(F.max("n").alias("highest"))
    return counts.join(highest, F.col("a") == F.col("own")).select(_pair(), "n", (F.col("n") == F.col("highest")).alias("best"))


def _pair():
    return (F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair")


def align_documents(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``documents(doc_id, text)`` -> ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``.

    ``n_a`` and ``n_b`` count tokens.  ``count_sum`` adds up, over the links of
    a document, how many documents hold the same pair of ids linked; ``n_best``
    counts the links whose pair is the most frequent of its first id.
    """
    scratch = Scratch(documents.sparkSession, "alignment")
    text = F.coalesce("text", F.lit(""))
    texts = documents.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("copies")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    aligned = scratch.write(align_texts(texts, a_path, b_path), "texts", compression="zstd")

    counts = scratch.write(count_links(aligned), "counts")
    links = aligned.select("text_id", F.inline(F.arrays_zip("a", "b", "links"))).select("text_id", "links", _pair())
    best = F.sum(F.when(F.col("best"), F.col("links")).otherwise(0))
    sums = look_up(links, counts, "pair", "n", BROADCAST_PAIRS).groupBy("text_id").agg(best.alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    measured = aligned.drop("a", "b", "links").join(sums, "text_id", "left")
    measured = scratch.write(measured.select("digest", "copies", *MEASURES, zero("n_best"), zero("count_sum"), "groups_sha256"), "measures")

    keyed = scratch.write(documents.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")), "documents")
    found = look_up(keyed, measured, "digest", "copies", BROADCAST_TEXTS)
    return found.select("doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256")
