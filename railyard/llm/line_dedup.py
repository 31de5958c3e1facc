"""Removal of lines that many documents repeat.

A line's key is the line without surrounding ASCII white space and with A-Z in
lower case.  Keys of at least ``min_chars`` characters that occur in at least
``min_documents`` documents are boilerplate: their lines go from all documents
but the one with the largest id.

Only hashes of the keys are shuffled, never lines.  They are dealt out by range
over (key, shard of the document), so a line that a third of all documents hold
is spread over many tasks, and sorted by document and position within them.  The
first line of each document with a key is read off in that order.  The result is
a sparse bitmap per document, with one 64-bit word for each 64 lines in which
something goes.

Null and empty texts are one empty line.  Rows without a document id keep all
lines and do not count.  Rows that repeat an id with the same text are one
document; with another text each row gets its own bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.expressions import let, lower_ascii, positions, version
from railyard.session import Scratch

WHITE = " \t\n\x0b\f\r"
SHARDS = 64
KEYS = ["doc_id", "version"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_positions(documents: DataFrame, min_chars: int) -> DataFrame:
    """``(key, shard, doc_id, version, position)`` of every line long enough to count."""
    lines = documents.filter("doc_id is not null").select(
        "doc_id", version(F.col("text")).alias("version"), F.posexplode(_lines(F.col("text"))).alias("position", "line")
    )
    key = lower_ascii(F.trim("line", F.lit(WHITE)))
    return (
        lines.filter(F.char_length("line") >= min_chars)
        .withColumn("key", key)
        .filter(F.char_length("key") >= min_chars)
        .select(F.unhex(F.md5("key")).alias("key"), F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).cast("int").alias("shard"), *KEYS, "position")
    )


def drop_bitmaps(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``documents(doc_id, text)`` -> ``(doc_id, version, n_dropped, dropped)``.

    ``dropped`` holds ``(word, bits)``: bit b of word w stands for line
    ``64 * w + b``.  Documents that keep all lines have no row.
    """
    scratch = Scratch(documents.sparkSession, "line-dedup")
    order = [F.desc("doc_id"), F.asc("version"), F.asc("position")]
    ranged = line_positions(documents, min_chars).repartitionByRange("key", "shard").sortWithinPartitions("key", "shard", *order)
    before = F.lag("doc_id").over(Window.partitionBy("key", "shard").orderBy(*order))
    ranged = scratch.write(ranged.withColumn("first", ~before.eqNullSafe(F.col("doc_id"))), "lines")
    repeated = (
        ranged.filter("first")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_documents") >= min_documents)
        .select("key", "keeper")
    )
    dropped = ranged.join(repeated, "key").filter("doc_id <> keeper")
    bit = F.expr("shiftleft(1L, position % 64)")
    by_word = dropped.groupBy(*KEYS, F.expr("position div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return by_word.groupBy(*KEYS).agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"), F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("dropped")
    )


def _kept_text(text: Column, dropped: Column) -> Column:
    gone = F.flatten(
        F.transform(
            dropped,
            lambda w: F.transform(
                F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit(w["bits"], b) == 1), lambda b: w["word"] * 64 + b
            ),
        )
    )
    return let(
        _lines(text),
        lambda lines: F.array_join(
            F.transform(F.array_except(positions(F.lit(0), F.size(lines)), gone), lambda i: F.get(lines, i)), "\n"
        ),
    )


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """The documents with all their columns, boilerplate lines gone from ``text``.

    Adds ``line_dedup`` with ``n_lines`` (before) and ``n_dropped``, in place of
    any column of that name.
    """
    bitmaps = drop_bitmaps(documents, min_chars, min_documents).select(F.struct(*KEYS).alias("of"), "n_dropped", "dropped")
    rows = documents.select(F.struct("*").alias("row"), F.struct("doc_id", version(F.col("text")).alias("version")).alias("of"))
    joined = rows.join(bitmaps, "of", "left")
    kept = [c for c in documents.columns if c != "line_dedup"]
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(_kept_text(F.col("row.text"), F.col("dropped")))
    counts = F.struct(
        F.size(_lines(F.col("row.text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in kept], counts.alias("line_dedup"))
