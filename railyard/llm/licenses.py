"""Search for license notices in whole texts.

A notice is compared by its shingles, pairs of consecutive words.  Documents
are cut into windows of ``WINDOW`` words that overlap by half, so that any
notice of up to seven words, or the larger part of a longer one, lies in one
window.  Each window has ``BANDS`` MinHash values, one row a band.  A window
and a notice that share a part ``s`` of their shingles meet in some band with
probability ``1 - (1 - s) ** BANDS``: 0.999 for the shortest notice inside a
full window (s = 4/11).  Notices that a window meets are verified by exact
containment: the share of the notice's shingles that stand in the window and
its surroundings.

Notices longer than a window are looked up by each of their own windows and
verified as a whole.  Tags of the form ``SPDX-License-Identifier: MIT`` are read
by an expression instead, since any identifier may follow.  Null and one-word texts have no shingles and match
nothing.  Rows that repeat an id are searched one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.expressions import let, positions, words
from railyard.llm.license_notices import NOTICES

WINDOW = 12
STEP = WINDOW // 2
BANDS = 16
MAX_NOTICES = 2_000

TAG = "(?i)SPDX-License-Identifier:"
LICENSE_ID = "[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
EXPRESSION = rf"^[ \t(]*({LICENSE_ID}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{LICENSE_ID})*)"


def _shingles(text: Column) -> Column:
    """A hash for each pair of consecutive words."""
    return let(words(text), lambda w: F.transform(positions(F.lit(0), F.size(w) - 1), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))))


def _windows(shingles: Column) -> Column:
    """``(start, bands)`` of each window; the last one may be shorter.

    The smallest and the largest value of one permutation are two bands.
    """
    size = WINDOW - 1
    orders = [F.transform(shingles, lambda h: F.xxhash64(h, F.lit(k))) for k in range(BANDS // 2)]
    starts = F.transform(positions(F.lit(0), F.ceil((F.greatest(F.size(shingles) - size, F.lit(0)) + STEP) / STEP)), lambda i: i * STEP)

    def window(by_order: Column) -> Column:
        def bands(start: Column) -> Column:
            parts = [F.slice(by_order[k], start + 1, size) for k in range(BANDS // 2)]
            return F.struct(start.alias("start"), F.array(*[f(p) for p in parts for f in (F.array_min, F.array_max)]).alias("bands"))

        return F.transform(starts, bands)

    return F.when(F.size(shingles) > 0, let(F.array(*orders), window))


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``(notice, license, shingles, bands)``, with the bands of all its windows."""
    if len(notices) > MAX_NOTICES:
        raise ValueError(f"{len(notices)} notices; every executor gets the list, which may hold {MAX_NOTICES}")
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, text string")
    cut = rows.select("notice", "license", _shingles(F.col("text")).alias("shingles")).filter(F.size("shingles") > 0)
    return cut.select(
        "notice", "license", F.array_distinct("shingles").alias("shingles"), F.flatten(F.transform(let(F.col("shingles"), _windows), lambda w: w["bands"])).alias("bands")
    )


def tagged_licenses(documents: DataFrame) -> DataFrame:
    """``(doc_id, license, start, containment)`` of each license in SPDX tags.

    "Only" and "or later" are not told apart, exceptions are left out.
    """

    def licenses(part: Column) -> Column:
        named = F.regexp_replace(F.regexp_extract(part, EXPRESSION, 1), rf"[ \t)]+WITH[ \t(]+{LICENSE_ID}", "")
        ids = F.filter(F.split(named, r"[ \t)]+(?:AND|OR)[ \t(]+"), lambda i: i != "")
        return F.transform(ids, lambda i: F.regexp_replace(i, r"(?:-only|-or-later|\+)$", ""))

    parts = documents.filter(F.col("text").rlike(TAG)).select("doc_id", F.split("text", TAG).alias("parts"))
    sized = parts.select("doc_id", "parts", F.transform("parts", lambda p: F.size(words(p))).alias("sizes"))
    before = lambda i: F.aggregate(F.slice("sizes", 1, i), F.lit(0), lambda total, n: total + n) + 3 * (i - 1)
    tags = F.transform("parts", lambda p, i: F.struct(F.when(i > 0, before(i)).alias("start"), F.when(i > 0, licenses(p)).alias("licenses")))
    each = sized.select("doc_id", F.explode(tags).alias("tag"))
    return each.select("doc_id", F.explode("tag.licenses").alias("license"), "tag.start", F.lit(1.0).alias("containment"))


def find_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.95) -> DataFrame:
    """``documents(doc_id, text)`` -> ``(doc_id, license, containment, first_word)``.

    A row for each license whose notice a document contains to at least
    ``least``, with its best containment and the first word of the earliest
    window, or of the tag, that has it.
    """
    spark = documents.sparkSession
    table = notice_table(spark, notices)
    known = [r.band for r in table.select(F.explode("bands").alias("band")).distinct().collect()]  # bounded by MAX_NOTICES
    longest = max((len(r.shingles) for r in table.select("shingles").collect()), default=0)

    def met(shingles: Column) -> Column:
        near = F.filter(_windows(shingles), lambda w: F.exists(w["bands"], lambda b: b.isin(known)))
        around = lambda w: F.slice(shingles, F.greatest(w["start"] - longest, F.lit(0)) + 1, WINDOW + 2 * longest)
        return F.transform(near, lambda w: F.struct(w["start"].alias("start"), w["bands"].alias("bands"), around(w).alias("around")))

    windows = documents.select("doc_id", F.explode(let(_shingles(F.col("text")), met)).alias("w")).select("doc_id", "w.*")
    by_band = table.select("notice", "license", "shingles", F.explode("bands").alias("band"))
    pairs = windows.select("doc_id", "start", "around", F.explode("bands").alias("band")).join(F.broadcast(by_band), "band")
    size = F.size("shingles")
    skipped = F.greatest(F.col("start") - size, F.lit(0)) - F.greatest(F.col("start") - longest, F.lit(0))
    near = F.slice("around", skipped + 1, WINDOW + 2 * size)  # as far as this notice reaches
    containment = F.size(F.array_intersect("shingles", near)) / size
    return (
        pairs.select("doc_id", "license", "start", containment.alias("containment"))
        .filter(F.col("containment") >= least)
        .unionByName(tagged_licenses(documents))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("start").cast("long").alias("first_word"))
    )
