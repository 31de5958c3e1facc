"""Line catalog and the record decoders of the line (timetable) files.

Each active line variant of the catalog names one line file.  A line file is
a sequence of records whose order matters:

* ``FW`` – stop pattern: count, direction, then ``count`` station numbers of
  equal width;
* ``ST`` – platforms: direction, 3-digit count, then pairs of a 3-digit index
  (0-based) and a platform code of 5 characters, appended to the current stop
  list;
* ``FT`` – timing pattern: direction, 5-digit id, two characters without
  meaning, then minute deltas and skip marks, repeated ones with a count;
* ``FA`` – trip: columns of fixed width up to the timing pattern, then fields
  between blanks: vehicle type, restriction, train number, flag and type;
* ``EE`` – headsign rule: a quoted text, then columns of fixed width;
* ``BU`` – route description: seven quoted fields and a closing mark.

Columns of fixed width are cut by position, fields by their separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.text import empty_to_null, leading_digits
from railyard.operators.keep_last import keep_last
from railyard.sources.export_files import Staging
from railyard.sources.tables import ExportTables

RECORD_KINDS = ("FW", "ST", "FT", "FA", "EE", "BU")

REST = 1 << 30

# A timing token: two digits (minutes) or a skip mark, after '*' and two digits
# if it is repeated so often.
TIMING_TOKEN = r"(\*[0-9]{2})?([0-9]{2}|[-|$])"


def _digits(text: Column, count: int) -> Column:
    return text.rlike(f"^[0-9]{{{count}}}$")


def _is_direction(text: Column) -> Column:
    return text.isin("H", "R")


def _rtrim_ws(col: Column) -> Column:
    return F.regexp_replace(col, r"\s+$", "")


def line_key_of(lierg: Column) -> Column:
    """Line key: ``lierg`` with its first white-space character made '_'."""
    return F.regexp_replace(lierg, r"^(\S*)\s", "$1_")


def active_lines(stg: Staging) -> DataFrame:
    """Active line variants, one row per ``lierg``.

    The catalog row last in load order wins; the line is kept if that row is
    active.  Columns: lierg, line_key, agency_id, route_id, short_name,
    long_name, file, catalog_file, catalog_line, catalog_pos.
    """
    rows = stg.table("TabelleLnrlit").filter(F.col("lierg").isNotNull())
    latest = keep_last(rows, ["lierg"], ["file", "line_no"]).filter(F.col("aktiv") == "Y")
    short = _rtrim_ws(F.col("textpfp"))
    long_ = _rtrim_ws(F.col("TextBAlang"))
    cat = latest.select(
        "lierg",
        line_key_of(F.col("lierg")).alias("line_key"),
        F.substring("lierg", 1, 2).alias("agency_id"),
        short.alias("short_name"),
        F.when((long_ == "") | (long_ == short), F.lit(None).cast("string")).otherwise(long_).alias("long_name"),
        F.col("uvz"),
        F.col("kbez"),
        F.struct(F.col("file"), F.col("line_no")).alias("catalog_pos"),
        F.col("file").alias("catalog_file"),
        F.col("line_no").alias("catalog_line"),
    )
    cat = cat.withColumn("route_id", F.concat(F.col("agency_id"), F.lit("-"), F.col("short_name"))).withColumn(
        "file", F.concat(F.col("uvz"), F.lit("/"), F.col("line_key"), F.lit("."), F.col("kbez"))
    )
    return cat.select(
        "lierg",
        "line_key",
        "agency_id",
        "route_id",
        "short_name",
        "long_name",
        "file",
        "catalog_file",
        "catalog_line",
        "catalog_pos",
    )


def line_catalog(tables: ExportTables, active: DataFrame) -> DataFrame:
    """Active line variants with ``has_file``: whether their line file exists."""
    present = tables.line_file_lines.select("file").distinct().withColumn("has_file", F.lit(True))
    cat = active.join(present, "file", "left").withColumn("has_file", F.coalesce(F.col("has_file"), F.lit(False)))
    return cat.select(*active.columns[:7], "has_file", *active.columns[7:])


LINE_CATALOG_COLUMNS = ["lierg", "line_key", "agency_id", "route_id", "short_name", "long_name", "file", "has_file"]


def catalog_lines(tables: ExportTables, active: DataFrame) -> DataFrame:
    """Lines of the files the catalog names, with line_key and route_id.

    The inner join itself drops catalog lines whose file is absent, so the
    line table is scanned once here and not again for an existence check.
    The catalog has one short row per file and is broadcast: otherwise the text
    of all files would be shuffled by file, the largest file into one task.
    """
    keys = active.select("file", "line_key", "route_id", "catalog_pos")
    return tables.line_file_lines.join(F.broadcast(keys), "file", "inner")


# Record kinds that describe a file's state (stop lists, platforms, timing
# patterns, headsign rules, route descriptions), as opposed to trip records.
HEADER_KINDS = ("FW", "ST", "FT", "EE", "BU")


def header_lines(cat_lines: DataFrame) -> DataFrame:
    """Header records of the catalog's files, hash-partitioned by ``file``.

    Header records are few next to trip records, and the FW, ST, FT, EE and
    BU decoders all start from this table.  The records are shuffled by file
    once and then grouped by every column but ``text``: a decoder's filter
    on ``text`` cannot be pushed below that aggregate, and grouping columns
    are never pruned, so every decoder reads the same exchange and Spark
    reuses it instead of scanning the line table once per decoder.  The
    grouping needs no second shuffle (the data is already partitioned by
    file), keeps the partitioning for the per-file interval windows, and
    collapses repeated copies of a line.
    """
    heads = cat_lines.filter(F.substring("text", 1, 2).isin(*HEADER_KINDS)).repartition("file")
    keys = [c for c in cat_lines.columns if c != "text"]
    return heads.groupBy(*keys).agg(F.max("text").alias("text")).select(*cat_lines.columns)


def record_kind(text: Column) -> Column:
    prefix = F.substring(text, 1, 2)
    return F.when(prefix.isin(*RECORD_KINDS), prefix).otherwise(F.lit("other"))


def classify_line_records(tables: ExportTables, catalog: DataFrame) -> DataFrame:
    return catalog_lines(tables, catalog).select(
        "line_key", "file", "line_no", record_kind(F.col("text")).alias("kind")
    )


# --------------------------------------------------------------------------
# Record decoders.  Each takes a DataFrame of (file, line_no, text, ...).
# --------------------------------------------------------------------------


def fw_records(lines: DataFrame) -> DataFrame:
    """FW headers: file, line_no, direction, n, width, valid, stations.

    ``valid`` is false when the payload cannot be cut into ``n`` equal fields;
    records with count 0 are left out (the earlier stop list stays in force).
    """
    cnt = leading_digits(F.substring("text", 3, REST))
    fw = lines.filter(F.col("text").startswith("FW")).select("file", "line_no", "text", cnt.alias("cnt"))
    after = 3 + F.length("cnt")
    fw = fw.select(
        "file",
        "line_no",
        "cnt",
        F.substring("text", after, F.lit(1)).alias("direction"),
        F.substring("text", after + 1, F.lit(REST)).alias("payload"),
    ).withColumn("matched", _is_direction(F.col("direction")))
    fw = fw.withColumn("n", F.expr("try_cast(nullif(cnt, '') as int)"))
    fw = fw.withColumn("len", F.length("payload"))
    valid = F.col("matched") & (F.col("n") > 0) & (F.col("len") >= F.col("n")) & (F.col("len") % F.col("n") == 0)
    fw = fw.withColumn("valid", F.coalesce(valid, F.lit(False)))
    fw = fw.withColumn("width", F.when(F.col("valid"), (F.col("len") / F.col("n")).cast("int")))
    stations = F.when(
        F.col("valid"),
        F.transform(
            F.sequence(F.lit(0), F.col("n") - 1),
            lambda i: F.regexp_replace(F.substring(F.col("payload"), i * F.col("width") + 1, F.col("width")), "^0+", ""),
        ),
    )
    return fw.select(
        "file",
        "line_no",
        F.when(F.col("matched"), F.col("direction")).alias("direction"),
        "n",
        "valid",
        stations.alias("stations"),
    )


def stop_patterns(lines: DataFrame) -> DataFrame:
    """Decoded FW records: one row per position of each valid record."""
    fw = fw_records(lines).filter("valid")
    return fw.select("file", "line_no", "direction", F.posexplode("stations").alias("pos", "station_id")).select(
        "file", "line_no", "direction", F.col("pos").cast("int").alias("pos"), "station_id"
    )


def st_records(lines: DataFrame) -> DataFrame:
    """ST records: file, line_no, entries array<struct<idx int, plat string>>.

    Entries keep their order; codes are right-trimmed, '-' and '0' dropped.
    """
    text = F.col("text")
    valid = text.startswith("ST") & _is_direction(F.substring(text, 3, 1)) & _digits(F.substring(text, 4, 3), 3)
    st = lines.filter(valid & (F.substring(text, 4, 3) != "000")).select("file", "line_no", F.substring(text, 7, REST).alias("payload"))
    pair = lambda i: F.substring(F.col("payload"), i * 8 + 1, F.lit(8))
    whole = F.floor(F.length("payload") / 8).cast("int")
    pairs = F.when(whole > 0, F.transform(F.sequence(F.lit(0), whole - 1), pair)).otherwise(F.array().cast("array<string>"))
    entries = F.transform(
        F.filter(pairs, lambda p: _digits(F.substring(p, 1, 3), 3)),
        lambda p: F.struct(F.substring(p, 1, 3).cast("int").alias("idx"), _rtrim_ws(F.substring(p, 4, 5)).alias("plat")),
    )
    entries = F.filter(entries, lambda e: ~e["plat"].isin("-", "0"))
    return st.select("file", "line_no", entries.alias("entries"))


def ft_records(lines: DataFrame) -> DataFrame:
    """FT records: file, line_no, pattern_id, deltas (array<int>, NULL = skip).

    The tokens end at the last blank, comma or 'N' of the record.
    """
    text = F.col("text")
    body = F.substring(text, 11, REST)
    valid = text.startswith("FT") & _is_direction(F.substring(text, 3, 1)) & _digits(F.substring(text, 4, 5), 5)
    ft = lines.filter(valid & body.rlike("[ ,N]")).select(
        "file", "line_no", F.substring(text, 3, 6).alias("pattern_id"), F.regexp_replace(body, "[ ,N][^ ,N]*$", "").alias("body")
    )
    part = lambda group: F.regexp_extract_all("body", F.lit(TIMING_TOKEN), F.lit(group))
    repeated = F.zip_with(
        part(1),
        part(2),
        lambda times, token: F.array_repeat(
            F.when(_digits(token, 2), token.cast("int")),
            F.when(times == "", 1).otherwise(F.substring(times, 2, 2).cast("int")),
        ),
    )
    return ft.select("file", "line_no", "pattern_id", F.flatten(repeated).alias("deltas"))


def timing_patterns(lines: DataFrame) -> DataFrame:
    ft = ft_records(lines)
    return ft.select("file", "line_no", "pattern_id", F.posexplode("deltas").alias("pos", "delta_min")).select(
        "file", "line_no", "pattern_id", F.col("pos").cast("int").alias("pos"), F.col("delta_min").cast("int")
    )


# What follows the timing pattern of a trip: a vehicle type of one or two capitals or digits after one blank at most,
# then a restriction of a letter and one or two letters or digits.  Both may be missing; a blank ends them.
TRIP_MARKS = "^ ?([A-Z0-9]{0,2}) *((?:[A-Za-z][A-Za-z0-9]{1,2})?) "


# A trip record up to its trip marks; digits stand somewhere after the timing pattern.
TRIP_LAYOUT = r"(?s)^FA[HR].[0-9]{4}00000%s[0-9]{4}.[0-9]{5}(?=.*?[0-9]{3})" + TRIP_MARKS.removeprefix("^")


def _is_late(text: Column) -> Column:
    """Whether four characters stand between the zeros and the start time."""
    return text.rlike(TRIP_LAYOUT % ".{4}")


def _is_trip(text: Column) -> Column:
    return _is_late(text) | text.rlike(TRIP_LAYOUT % "")


def trip_records(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Decoded FA records (only those matching the layout).

    A notice counts only directly after the closing digits.
    """
    others = [c for c in lines.columns if c != "text"]
    text, start = F.col("text"), F.col("__start")
    fa = lines.filter(text.startswith("FA") & _is_trip(text)).withColumn("__start", F.when(_is_late(text), 18).otherwise(14))
    at = lambda offset, count: F.substring(text, start + offset, F.lit(count))
    fa = fa.withColumn("__rest", at(10, REST))
    marks = lambda n: empty_to_null(F.regexp_extract("__rest", TRIP_MARKS, n))
    after = F.regexp_replace(F.regexp_replace("__rest", TRIP_MARKS, ""), '".*$', "")
    fa = fa.withColumn("__train", F.split(F.trim(after), " +"))
    part = lambda i: F.coalesce(F.get("__train", F.lit(i)), F.lit(""))
    letters = lambda i: part(i).rlike("^[A-Z]+$")
    train_type = F.when((F.length(part(1)) == 1) & letters(1) & letters(2), part(2)).when(letters(1), part(1))
    train = F.when(part(0).rlike("^[A-Z]?[1-9][0-9]{0,5}$"), F.concat(train_type, part(0)))
    direction = F.substring(text, 3, 1)
    return fa.select(
        *others,
        direction.alias("direction"),
        F.substring(text, 4, 1).alias("day_type"),
        F.substring(text, 5, 4).alias("trip_key"),
        (at(0, 2).cast("int") * 60 + at(2, 2).cast("int")).alias("start_min"),
        F.concat(direction, at(5, 5)).alias("pattern_id"),
        marks(1).alias("vehicle_type"),
        marks(2).alias("restriction"),
        train.alias("train"),
        empty_to_null(F.regexp_extract("__rest", '[0-9]{3}(".*")', 1)).alias("notice"),
        *([text] if keep_text else []),
    )


TRIP_RECORD_COLUMNS = [
    "file",
    "line_no",
    "direction",
    "day_type",
    "trip_key",
    "start_min",
    "pattern_id",
    "vehicle_type",
    "restriction",
    "train",
    "notice",
]


def _headsign_fields(text: Column) -> Column:
    """The fields of an EE record, NULL if its layout is not met.

    The headsign runs from the first to the last quote.  Three digits before
    the last '_' tell the stop it starts at.
    """
    quotes = F.split(text, '"')
    tail = F.ltrim(F.element_at(quotes, -1))
    before = F.substring(tail, F.lit(1), F.length(tail) - F.locate("_", F.reverse(tail)))
    valid = (
        text.startswith("EE")
        & _is_direction(F.substring(text, 3, 1))
        & (F.get(quotes, F.lit(0)) == F.concat(F.substring(text, 1, 3), F.lit(" ")))
        & (F.size(quotes) > 2)
        & F.element_at(quotes, -1).startswith(" ")
        & _digits(F.substring(tail, 2, 4), 4)
        & tail.contains("_")
        & (F.length(before) >= 8)
        & _digits(F.right(before, F.lit(3)), 3)
    )
    return F.when(
        valid,
        F.struct(
            F.substring(text, 3, 1).alias("direction"),
            F.array_join(F.slice(quotes, 2, F.size(quotes) - 2), '"').alias("headsign"),
            F.substring(tail, 1, 1).alias("day_type"),
            F.substring(tail, 2, 4).alias("trip_key"),
            F.right(before, F.lit(3)).cast("int").alias("start_stop"),
            (F.substring(tail, 2, 4) == "0000").alias("all_trips"),
        ),
    )


def _decoded(lines: DataFrame, kind: str, fields: Column) -> DataFrame:
    """The records of a kind that meet their layout, with their fields as columns."""
    others = [c for c in lines.columns if c != "text"]
    return lines.filter(F.col("text").startswith(kind)).select(*others, fields.alias("__f")).filter("__f is not null").select(*others, "__f.*")


def headsign_rules(lines: DataFrame) -> DataFrame:
    return _decoded(lines, "EE", _headsign_fields(F.col("text")))


HEADSIGN_RULE_COLUMNS = ["file", "line_no", "direction", "headsign", "day_type", "trip_key", "start_stop", "all_trips"]


def _route_fields(text: Column) -> Column:
    """The fields of a BU record, NULL if its layout is not met."""
    pieces = F.split(text, '"')  # what stands before, between and after the seven quoted fields
    between = F.filter(pieces, lambda p, i: (i > 0) & (i % 2 == 0) & (i < 14))
    valid = (
        text.startswith("BU")
        & _is_direction(F.substring(text, 3, 1))
        & (F.size(pieces) == 15)
        & (F.get(pieces, F.lit(0)) == F.concat(F.substring(text, 1, 3), F.lit(" ")))
        & F.forall(between, lambda p: p == " ")
        & F.get(pieces, F.lit(14)).rlike("^ [0-9]*[NY]")
    )
    quoted = lambda n: F.get(pieces, F.lit(2 * n - 1))
    return F.when(
        valid,
        F.struct(
            F.substring(text, 3, 1).alias("direction"),
            quoted(1).alias("short_id"),
            quoted(2).alias("source_type"),
            empty_to_null(F.concat(quoted(4), quoted(5))).alias("long_name"),
        ),
    )


def route_descriptions(lines: DataFrame) -> DataFrame:
    return _decoded(lines, "BU", _route_fields(F.col("text")))


ROUTE_DESCRIPTION_COLUMNS = ["file", "line_no", "direction", "short_id", "source_type", "long_name"]


def unparsed_records(lines: DataFrame) -> DataFrame:
    """FA, EE and BU records that do not match their layout: file, line_no, reason."""
    text = F.col("text")
    layouts = {"FA": _is_trip(text), "EE": _headsign_fields(text).isNotNull(), "BU": _route_fields(text).isNotNull()}
    reason = F.coalesce(*[F.when(text.startswith(kind) & ~met, F.lit(f"{kind.lower()}_unparsed")) for kind, met in layouts.items()])
    return lines.select("file", "line_no", reason.alias("reason")).filter("reason is not null")
