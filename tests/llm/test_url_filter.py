"""Url rules by hand, and rank propagation against a dense matrix."""

from __future__ import annotations

import numpy as np

from railyard.llm import url_filter as U
from railyard.session import Scratch


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_rules(spark):
    urls = {
        "https://www.a.example.com/en/1": ("www.a.example.com", "/en/1", "example.com/en/", "block"),
        "http://WWW.example.com/en/x?q#f": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "https://example.com/de/": ("example.com", "/de/", "com/", "allow"),
        "https://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://b.example.org/en/": ("b.example.org", "/en/", None, "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "x://y/a://b/c": ("y", "/a://b/c", None, "allow"),
        "no host": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, None) for i, u in enumerate(urls)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in U.filter_urls(pages(spark, rows)).collect()}
    assert got == dict(enumerate(urls.values()))
    assert U.filter_urls(pages(spark, rows).limit(0)).count() == 0


def test_distrust_runs_against_links_and_trust_with_them(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">y</a>' for h in hosts)
    rows = [
        (1, "https://bad.net/es/1", ""),  # blocked seed
        (2, "https://farm.org/1", link("bad.net")),  # links to it
        (3, "https://good.com/1", link("fine.org")),  # trusted seed
        (4, "https://fine.org/1", "<a href='/local'>"),  # linked from it
        (5, "https://far.org/1", link("elsewhere.org")),
        (6, "https://bad.net/xx", ""),
    ]
    rows += [(10 + i, "https://bad.net/fr/1", None) for i in range(3)]
    got = {r.page_id: (r.rule, r.verdict) for r in U.filter_urls(pages(spark, rows)).collect()}
    assert got[2] == (None, "block") and got[4] == (None, "allow") and got[5] == (None, "allow") and got[6] == (None, "block")


def test_propagation_equals_power_iteration(spark):
    rng, n = np.random.default_rng(6), 30
    counts = rng.integers(0, 3, (n, n)) * (rng.random((n, n)) < 0.15)
    np.fill_diagonal(counts, 0)
    edges = [(f"h{i}", f"h{j}", int(counts[i, j])) for i, j in zip(*np.nonzero(counts))]
    start = np.zeros(n)
    start[:3] = [0.5, 0.3, 0.2]
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    want = start
    for _ in range(U.ROUNDS):
        want = U.DAMPING * want @ share + (1 - U.DAMPING) * start
    seeds = spark.createDataFrame([(f"h{i}", float(start[i] * 7)) for i in range(3)], "host string, weight double")
    links = spark.createDataFrame(edges, "source string, target string, links long")
    got = {r.host: r.score for r in U.propagate(seeds, links, Scratch(spark, "test"), "t").collect()}
    assert np.allclose([got.get(f"h{i}", 0.0) for i in range(n)], want * 7)


def test_links_between_other_hosts_change_no_verdict(spark):
    """Many blocked hosts, a page of each without a rule, and one link elsewhere."""
    rows = [(i, f"https://h{i % 8}.net/{'fr' if i < 16 else 'xx'}/{i}", "") for i in range(24)] + [(30, "https://a.org/1", ""), (31, "https://b.org/1", "")]
    linked = [*rows[:-1], (31, "https://b.org/1", '<a href="https://a.org/1">x</a>')]
    verdicts = [{r.page_id: r.verdict for r in U.filter_urls(pages(spark, t)).collect()} for t in (rows, linked)]
    assert verdicts[0] == verdicts[1] == {i: "block" if i < 24 else "allow" for i, _, _ in rows}
