"""Search for credentials in whole texts.

Each rule is a regular expression.  From it follows a Boolean query over
trigrams (runs of three characters that any match must contain): for
``(secret|token)=`` that is (``sec`` and ``ecr`` and ...) or (``tok`` and
``oke`` and ...).  An inverted index holds, for each trigram that some rule
asks for, the documents that contain it.  The postings of a query are
intersected, and only the documents left are searched with the expression.
Rules without mandatory trigrams, such as a run of hexadecimal digits, search
every document.

Positions count characters from 0, ends are exclusive.  Null texts count as
empty.  Rows that repeat an id with another text are searched one by one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.expressions import let, version

# A part of an expression is spelled out while it stands for at most so many strings.
MAX_STRINGS = 64
# An alternative asks for so many of its trigrams at most, one bit each; fewer only let more documents through.
MAX_TERMS = 62


@dataclass(frozen=True)
class Rule:
    """``group`` is the part of a match that must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX_KEY = Rule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_KEY)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:RSA |EC |OPENSSH )?PRIVATE KEY-----"),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _strings(node: tuple) -> set[str] | None:
    """All strings, in lower case, that a parsed part can match; None if they are too many to list."""
    op, value = str(node[0]), node[1]
    if op == "LITERAL":
        return {chr(value).lower()}
    if op == "IN":
        if all(str(o) == "LITERAL" for o, _ in value):
            return {chr(v).lower() for _, v in value}
        return None
    if op == "SUBPATTERN":
        return _sequence(value[3])
    if op == "BRANCH":
        parts = [_sequence(branch) for branch in value[1]]
        return None if any(p is None for p in parts) else set().union(*parts)
    if op == "MAX_REPEAT" and value[1] == 1:
        inner = _sequence(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _sequence(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        part = _strings(node)
        if part is None or len(found) * len(part) > MAX_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each with the trigrams that it needs together; none if a match needs no trigram.

    The query comes from the run of listable parts whose weakest alternative
    has the most trigrams.
    """
    runs, run = [], {""}
    for node in re._parser.parse(pattern):
        part = _strings(node)
        if part is None or len(run) * len(part) > MAX_STRINGS:
            runs.append(run)
            run = part if part is not None else {""}
        else:
            run = {a + b for a, b in product(run, part)}
    best = max([*runs, run], key=lambda r: min(len(_trigrams(s)) for s in r))
    needs = {_trigrams(s) for s in best}
    if frozenset() in needs:
        return []
    return sorted((n for n in needs if not any(o < n for o in needs)), key=sorted)


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index of lower-cased texts: ``(trigram, of)`` with ``of`` = ``(doc_id, version)``."""
    present = let(
        F.lower(F.col("text")), lambda text: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(text, t))
    )
    return documents.select(F.explode(present).alias("trigram"), F.struct("doc_id", version(F.col("text")).alias("version")).alias("of"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(of, kinds)``: the documents whose trigrams satisfy the query of at least one rule, and those rules."""
    spark = documents.sparkSession
    terms = []
    for rule in rules:
        for alternative, need in enumerate(trigram_query(rule.pattern)):
            asked = sorted(need)[:MAX_TERMS]
            terms += [(rule.kind, alternative, t, 1 << bit, (1 << len(asked)) - 1) for bit, t in enumerate(asked)]
    queries = spark.createDataFrame(terms, "kind string, alternative int, trigram string, bit long, all_bits long")
    postings = trigram_postings(documents, sorted({t[2] for t in terms}))
    return (
        postings.join(F.broadcast(queries), "trigram")  # as long as the list of rules
        .groupBy("of", "kind", "alternative", "all_bits")
        .agg(F.bit_or("bit").alias("found"))
        .filter("found = all_bits")
        .groupBy("of")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches from left to right, without overlaps, as ``(start, order, end, kind)``."""
    pattern = F.lit(rule.pattern)
    kind = "struct<start:int,order:int,end:int,kind:string>"
    none = F.array().cast(f"array<{kind}>")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.char_length(m["gap"])
        end = start + F.char_length(m["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")).cast(kind)
        good = F.char_length(m["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def located(matches: Column) -> Column:
        values = matches if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
        parts = F.arrays_zip(F.slice(F.split(text, rule.pattern), 1, F.size(matches)).alias("gap"), matches.alias("match"), values.alias("value"))
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.when(F.size(matches) > 0, F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(none)

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), located)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents(doc_id, text, ...)`` -> its columns as ``row``, and ``spans``.

    ``spans`` has ``(start, order, end, kind)`` of every match, sorted by start
    and then by the order of the rules.
    """
    found = candidates(documents, rules)
    rows = documents.select(F.struct("*").alias("row"), F.struct("doc_id", version(F.col("text")).alias("version")).alias("of"))
    text = F.coalesce("row.text", F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    by_rule = [
        F.when(F.array_contains("kinds", r.kind), _spans(text, r, i)).otherwise(none) if trigram_query(r.pattern) else _spans(text, r, i)
        for i, r in enumerate(rules)
    ]
    return rows.join(found, "of", "left").select("row", F.array_sort(F.concat(*by_rule)).alias("spans"))
