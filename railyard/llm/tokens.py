"""Token ids of whole texts, and token tables in Parquet.

Texts are cut into chunks, mostly a word with the space before it, which the
tokenizer would part anyway.  Each process encodes a chunk once and keeps its
ids, so common words cost a lookup.  This holds for tokenizers that split texts
into words before merging and give a space to the word that follows it or drop
it; ``Encoder`` gives the same ids as the tokenizer itself.

A token table has a row per document, in ascending order of ids: the files are
dealt out by range, and file ``part`` holds only ids below those of part + 1.
``ids`` is a list column with dictionary encoding, the integer columns are
delta encoded, and row groups and pages are small enough that a range of
documents, or the columns without ids, can be read alone.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# White space as the tokenizers see it, and letters that stay one letter in normal form and lower case.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
CHUNK = re.compile(f" ?[{LETTER}]++(?![^{SPACE},.])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
PLAIN = re.compile(f" ?[{LETTER}]+")
CHUNKS_KEPT = 800_000
LONGEST_KEPT = 60

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Chunks of plain letters go to the merging step directly, spelled as the
    steps before it would spell them; all others go through the whole
    tokenizer.  The first ``CHUNKS_KEPT`` chunks are kept: common words come
    early.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.spelling = {i: self._spelled(chr(i)) for i in range(0x250) if re.match(f"[{LETTER}]", chr(i))}
        self.space = self._spelled(" a").removesuffix(self._spelled("a"))
        self.known: dict[str, bytes] = {}

    def _spelled(self, text: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _plain(self, chunk: str) -> bytes:
        spelled = self.space + chunk[1:].translate(self.spelling) if chunk[0] == " " else chunk.translate(self.spelling)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def _encode_chunks(self, chunks: set[str]) -> dict[str, bytes]:
        found = {c: self._plain(c) for c in chunks if PLAIN.fullmatch(c)}
        others = [c for c in chunks if c not in found]
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        return found | {c: array("I", e.ids).tobytes() for c, e in zip(others, encoded, strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [[t] if self.special.search(t) else CHUNK.findall(t) for t in texts]  # special tokens part texts in their own way
        parts = [list(map(self.known.get, chunks)) for chunks in cut]
        gaps = [[i for i, ids in enumerate(found) if ids is None] if None in found else [] for found in parts]
        new = self._encode_chunks({chunks[i] for chunks, missing in zip(cut, gaps, strict=True) for i in missing})
        for chunks, found, missing in zip(cut, parts, gaps, strict=True):
            for i in missing:
                found[i] = new[chunks[i]]
        if len(self.known) < CHUNKS_KEPT:
            self.known.update((c, ids) for c, ids in new.items() if len(c) <= LONGEST_KEPT)
        return [b"".join(found) for found in parts]


@cache
def encoder(path: str) -> Encoder:
    """One per process, with all the chunks that it has seen."""
    return Encoder(path)


def default_tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names; every node needs it under this path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(batch: pa.RecordBatch, path: str, end_id: int) -> Iterator[tuple[int | None, bytes]]:
    """Document id and ids, with the end id, for each row of ``(doc_id, text)``."""
    end = np.array([end_id], "<u4").tobytes()
    for start in range(0, batch.num_rows, 200):
        part = batch.slice(start, 200)
        texts = [t or "" for t in part.column(1).to_pylist()]
        yield from zip(part.column(0).to_pylist(), (ids + end for ids in encoder(path).encode(texts)), strict=True)


def id_lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype("i4")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def write_token_table(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """``documents(doc_id, text)`` -> files with ``(doc_id, part, start_in_part, n_tokens, ids)`` at ``path``.

    Null texts count as empty.  Null document ids come first; rows that repeat
    an id follow each other, ordered by their text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = list(encoded(batch, tokenizer, end_id))
            for i in range(0, len(rows), 500):
                some = rows[i : i + 500]
                sizes = np.array([len(ids) // 4 for _, ids in some], "i8")
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in some], pa.int64()), pa.array(np.full(len(some), part, "i4")), pa.array(starts), pa.array(sizes), id_lists([ids for _, ids in some])],
                    ["doc_id", "part", "start_in_part", "n_tokens", "ids"],
                )

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>").write.options(
        **{
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "true",
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.size": PAGE_BYTES,
        }
    ).parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``; ``start`` counts the ids of all documents before.

    Filters on ``doc_id`` skip row groups and pages, and ``ids`` is read only
    when it is used.
    """
    table = spark.read.parquet(path)
    sizes = table.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.expr("coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0)")
    starts = sizes.select("part", before.alias("before"))
    # A row for each file: broadcast, so that no ids are shuffled.
    return table.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def checksummed(rows: DataFrame, ids: str = "ids") -> DataFrame:
    """The rows with ``n_ids`` and ``ids_crc32`` in place of a list of ids."""
    others = [c for c in rows.columns if c != ids]

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others))
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(others)], pa.array(np.diff(ends).astype("i8")), pa.array(sums, pa.int64())], [*others, "n_ids", "ids_crc32"]
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*others).schema)
    return rows.select(*others, ids).mapInArrow(checksum, f"{kept}, n_ids long, ids_crc32 long")
