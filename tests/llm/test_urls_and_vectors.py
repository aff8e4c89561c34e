"""Url rules and vector search against brute force on small made-up tables."""

import math
import random

import numpy as np

from reelsim.llm import topk_search, url_filters
from reelsim.operators import components

URLS = ["http://a.com/x", "https://WWW.Example.com/en/1?q#f", "http://example.com/en", "http://example.com/en/", "http://com/", "http://com", "ftp://x.com?y=/en/",
        "nothing", "", None, "http:///path", "http://notexample.com/en/", "x://b.example.com/en/a/b#", "http://a.b.c.d.com/x/y/z", "http://xcom/", "http://\u00c9.com/"]


def brute(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(h.count("."), len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules_match_brute_force(spark):
    rng = random.Random(1)
    hosts, paths = ["com", "example.com", "www.example.com", "b.c.com", "net"], ["", "/", "/e", "/en/", "/en/a", "/x/y"]
    urls = URLS + [f"http://{rng.choice(['', 'a.', 'www.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'z', '?en'])}" for _ in range(200)]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts for p in paths if rng.random() < 0.5]
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls)] + [(0, urls[0], "k")], "page_id long, url string, key string")
    got = url_filters.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls) + 1
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: brute(u, rules) for i, u in enumerate(urls)}
    none = url_filters.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert {r.verdict for r in none.collect()} == {"allow"}
    assert url_filters.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(600, 20))]
    vectors[10:40] = [vectors[0]] * 30  # ties
    odd = [None, [], [1.0, None], [math.nan] * 20, [math.inf] * 20, [1.0, 2.0], [3.0, 1.0], [0.0] * 20]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in topk_search.nearest(table, table.where("vec_id % 5 = 0 or vec_id > 600"), k=4).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    valid = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = {}
    for q in valid:
        if q % 5 == 0 or q > 600:
            best = sorted((-sum(a * b for a, b in zip(valid[q], v)), i) for i, v in valid.items() if i != q and len(v) == len(valid[q]))[:4]
            if best:
                want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert {q: sorted(v) for q, v in got.items()} == want
    assert topk_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (301, 300)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 300: 300, 301: 300}
