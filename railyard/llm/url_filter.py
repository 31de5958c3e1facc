"""Allow or block pages by url rules and by the company their hosts keep.

A rule names a host and the start of a path.  It fits the host and its
subdomains; of several rules that fit, the longest decides.  Pages that no rule
fits are judged by their host's place in the link graph:

* Trust is a personalised PageRank: it starts at hosts whose pages the rules
  mostly allow and follows links.
* Distrust starts at hosts whose pages the rules mostly block and runs against
  the links, from a blocked host to those that link to it.

A host whose pages are all blocked starts with a distrust of ``1 - DAMPING``.  A
host is blocked when its distrust exceeds its trust by ``threshold`` times that
or more, so links between other hosts don't matter to it; a host that neither
reaches is allowed.

Links are counted per pair of hosts before any join, so a host with a third of
all pages adds few rows.  A page without ``://`` in its url has an empty host
and path.  Rows that repeat a page id are judged one by one, and a table
without pages gives one without rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.expressions import lower_ascii
from railyard.session import Scratch

DAMPING = 0.85
ROUNDS = 20
ROUNDS_PER_TABLE = 5


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``pages(url, html)`` -> ``(source, target, links)`` between different hosts."""
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?((?:https?:)?//[^/?#"'\s>]+)"""), F.lit(1)))
    links = pages.select(host_of(F.col("url")).alias("source"), target.alias("link"))
    hosts = links.select("source", lower_ascii(F.regexp_replace("link", r"^(?i:https?:)?//", "")).alias("target"))
    return hosts.filter("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def propagate(seeds: DataFrame, links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Personalised PageRank: ``seeds(host, weight)``, ``links(source, target, links)`` -> ``(host, score)``.

    Scores sum up to the weights at most; what reaches a host without links ends there.
    """
    start = seeds.select("host", F.col("weight").alias("start"))
    out = links.groupBy("source").agg(F.sum("links").alias("out"))
    shares = scratch.write(links.join(out, "source").select("source", "target", (F.col("links") / F.col("out")).alias("share")), f"{name}-shares")
    if shares.isEmpty():  # every round would leave the same
        return start.select("host", ((1 - DAMPING) * F.col("start")).alias("score"))
    scores = start.select("host", F.col("start").alias("score"))
    for done in range(1, ROUNDS + 1):
        moved = shares.join(scores, F.col("source") == F.col("host")).select(F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        back = start.select("host", ((1 - DAMPING) * F.col("start")).alias("score"))
        scores = moved.unionByName(back).groupBy("host").agg(F.sum("score").alias("score"))
        if done % ROUNDS_PER_TABLE == 0:
            scores = scratch.write(scores, f"{name}-{done}")
    return scores


def judge_hosts(judged: DataFrame, links: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``judged(host, verdict)`` with a row for each page -> ``(host, trust, distrust, host_verdict)``."""
    scratch = Scratch(judged.sparkSession, "url-filter")
    share = lambda verdict: F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0))
    hosts = scratch.write(judged.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "hosts")
    links = scratch.write(links, "links")
    seeds = lambda column: hosts.filter(F.col(column) > 0.5).select("host", F.col(column).alias("weight"))
    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    trust = propagate(seeds("allowed"), links, scratch, "trust").withColumnRenamed("score", "trust")
    distrust = propagate(seeds("blocked"), backwards, scratch, "distrust").withColumnRenamed("score", "distrust")
    scored = hosts.select("host").join(trust, "host", "left").join(distrust, "host", "left").na.fill(0.0, ["trust", "distrust"])
    bad = F.col("distrust") - F.col("trust") >= threshold * (1 - DAMPING)
    return scored.select("host", "trust", "distrust", F.when(bad, "block").otherwise("allow").alias("host_verdict"))


def filter_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """``pages(page_id, url, html)`` -> ``(page_id, host, path, rule, verdict, trust, distrust)``."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).select("*", _by_rule(F.col("host"), F.col("path"), rules).alias("by"))
    hosts = judge_hosts(parsed.select("host", "by.verdict"), host_links(pages), threshold)
    return parsed.join(hosts, "host", "left").select(
        "page_id", "host", "path", "by.rule", F.coalesce("by.verdict", "host_verdict").alias("verdict"), "trust", "distrust"
    )
