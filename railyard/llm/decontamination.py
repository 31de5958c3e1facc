"""Removal of benchmark passages from training documents.

Texts are compared as normalised words (see ``expressions.words``).  A window
is ``n`` consecutive words of a benchmark item; an item with fewer words is one
window.  The windows form a hash set that goes to every executor.  All word
windows of the documents are scanned against it, the hits are verified word by
word, and either the hit spans or whole documents are removed.

The hash set is broadcast only while it holds at most ``MAX_BROADCAST``
windows; a larger benchmark is joined by shuffling, with the same result.

Null texts have no words.  Benchmark rows without an item id or words are
ignored, repeated rows count once.  Documents that share an id but not their
text are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.expressions import let, positions, version, words
from railyard.session import Scratch

# 40 bytes each in a broadcast table: under 100 MB.
MAX_BROADCAST = 2_000_000

# The same words before A-Z are put in lower case, to cut spans from the text itself.
WORD_AS_WRITTEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _window_hash(hashes: Column, start: Column, n: int | Column) -> Column:
    return F.xxhash64(F.slice(hashes, start + 1, n))


def benchmark_windows(benchmark: DataFrame, n: int) -> DataFrame:
    """``benchmark(item_id, text)`` -> ``(hash, length, window, items)``, a row for each distinct window."""
    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
    cut = items.filter(F.size("words") > 0).select(
        "item", "words", F.least(F.size("words"), F.lit(n)).alias("length"), F.explode(positions(F.lit(0), F.greatest(F.size("words") - n + 1, F.lit(1)))).alias("start")
    )
    windows = cut.select("item", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("window"))
    return windows.groupBy("length", "window").agg(F.sort_array(F.collect_set("item")).alias("items")).select(
        F.xxhash64(F.transform("window", lambda w: F.xxhash64(w))).alias("hash"), "length", "window", "items"
    )


def contamination(documents: DataFrame, benchmark: DataFrame, n: int = 13) -> DataFrame:
    """``documents(doc_id, text, ...)`` -> all its columns as ``row``, ``n_words``, ``hit_words``, ``items``.

    ``hit_words`` has the positions of the words inside any occurrence of a
    window, ``items`` the ids (as strings, sorted) of the items with an
    occurring window.
    """
    scratch = Scratch(documents.sparkSession, "decontamination")
    windows = scratch.write(benchmark_windows(benchmark, n), "windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # n values at most
    small = windows.count() <= MAX_BROADCAST

    def of_length(hashes: Column, size: int) -> Column:
        starts = positions(F.lit(0), F.size(hashes) - size + 1)
        return F.transform(starts, lambda i: F.struct(i.alias("start"), _window_hash(hashes, i, F.lit(size)).alias("hash")))

    key = F.struct("doc_id", version(F.col("text")).alias("version"))
    none = F.array().cast("array<struct<start:int,hash:bigint>>")
    scanned = documents.select(
        key.alias("of"),
        F.explode(
            let(
                F.transform(words(F.col("text")), lambda w: F.xxhash64(w)),
                lambda hashes: F.concat(none, *[of_length(hashes, size) for size in lengths]),
            )
        ).alias("at"),
    ).select("of", "at.start", "at.hash")
    hits = (
        scanned.join(F.broadcast(windows) if small else windows, "hash")
        .groupBy("of")
        .agg(F.collect_set(F.struct("start", "length", "window", "items")).alias("hits"))
    )
    rows = documents.select(F.struct("*").alias("row"), key.alias("of")).join(hits, "of", "left")
    found = rows.select("row", "hits", words(F.col("row.text")).alias("words")).select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        let(
            F.col("words"),
            lambda all_words: F.filter("hits", lambda h: F.slice(all_words, h["start"] + 1, h["length"]) == h["window"]),
        ).alias("hits"),
    )
    hit_words = F.array_distinct(F.flatten(F.transform("hits", lambda h: positions(h["start"], h["length"]))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    return found.select(
        "row",
        "n_words",
        F.coalesce(hit_words, F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce(items, F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(least_share: float = 0.05) -> Column:
    """Over the columns of ``contamination``: some word is hit, and at least this share of all words."""
    n_hit = F.size("hit_words")
    return (n_hit > 0) & (n_hit >= F.lit(least_share) * F.col("n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, n: int = 13, least_share: float = 0.05) -> DataFrame:
    """The documents that are not contaminated, as they are."""
    return contamination(documents, benchmark, n).filter(~is_contaminated(least_share)).select("row.*")


def cut_contaminated_spans(documents: DataFrame, benchmark: DataFrame, n: int = 13) -> DataFrame:
    """All documents, with the hit words cut from ``text``; what stands between words stays."""
    found = contamination(documents, benchmark, n)
    text = F.col("row.text")
    cut = let(
        F.struct(F.split(text, WORD_AS_WRITTEN).alias("gaps"), F.regexp_extract_all(text, F.lit(WORD_AS_WRITTEN), F.lit(0)).alias("words")),
        lambda t: let(
            F.array_except(positions(F.lit(0), F.size(t["words"])), F.col("hit_words")),
            lambda kept: F.array_join(
                F.transform(
                    F.array_sort(F.concat(F.transform(positions(F.lit(0), F.size(t["gaps"])), lambda i: i * 2), F.transform(kept, lambda i: i * 2 + 1))),
                    lambda i: F.when(i % 2 == 0, F.get(t["gaps"], F.floor(i / 2).cast("int"))).otherwise(F.get(t["words"], F.floor(i / 2).cast("int"))),
                ),
                "",
            ),
        ),
    )
    return found.select(
        *[F.when(F.size("hit_words") > 0, cut).otherwise(text).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    )
