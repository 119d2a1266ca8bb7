"""Address verdicts, vector codes and ranked search against brute force.

All addresses, texts and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskdesk.llm import ranking, url_filter, vector_codes
from riskdesk.llm.url_filter import Rule

RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"))
LABELLED = "host string, n long, bad long"


def test_rules_by_length(spark):
    expected = {
        "http://WWW.Example.com/en/a?x#y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://blog.example.com/en/": ("blog.example.com", "/en/", "example.com/en/", "block"),
        "https://blog.example.com/EN/": ("blog.example.com", "/EN/", "com/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "ftp://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.com?q=/en/": ("x.com", "", None, "allow"),
        "http://É.org://a/b": ("É.org:", "//a/b", None, "allow"),
        "http:///path": ("", "/path", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate([*expected, None])], "page_id long, url string, rule string, n int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES, spark.createDataFrame([], LABELLED)).collect()}
    assert found == {i: expected[u] for i, u in enumerate([*expected, None])}
    assert url_filter.judge_urls(pages.limit(0), RULES, spark.createDataFrame([], LABELLED)).count() == 0


def test_reputation_is_shrunk_to_the_parents(spark):
    bad_farm = [(f"h{i}.farm.org", 20, 19) for i in range(20)]
    clean = [(f"h{i}.site{i % 5}.org", 20, 1) for i in range(60)]
    hosts = spark.createDataFrame([*bad_farm, *clean, ("new.farm.org", 0, 0), ("new.site1.org", 0, 0), ("one.site2.org", 1, 1), ("1.2.3.4:80", 0, 0)], LABELLED)
    found = {r.host: r for r in url_filter.host_reputation(hosts.where("n > 0"), hosts).collect()}
    assert len(found) == hosts.count()
    blocked = {h for h, r in found.items() if r.bad_share_low >= url_filter.BAD_SHARE}
    assert blocked == {h for h, *_ in bad_farm} | {"new.farm.org"}
    assert found["new.site1.org"].bad_share < found["one.site2.org"].bad_share < 0.5


def test_parents(spark):
    names = ["a.b.example.org", "a.example.co.uk", "example.com:8080", "localhost", "10.0.0.1", "me@x.net"]
    host = spark.createDataFrame([(n,) for n in names], "host string").select("host", *url_filter.parents(url_filter.F.col("host"))).collect()
    assert [tuple(r)[1:] for r in host] == [("example.org", "org"), ("example.co.uk", "co.uk"), ("example.com", "com"), ("localhost", "localhost"),
                                           ("10.0.0.1", "10.0.0.1"), ("x.net", "net")]


def test_pages_take_the_label_of_their_document(spark):
    docs = spark.createDataFrame([(1, "a < b &\nc", "x"), (2, "fine text", "x"), (3, None, "x"), (4, "finetext", "x")], "doc_id long, text string, url string")
    labels = spark.createDataFrame([(1, 0, 0), (2, 1, 0), (4, 1, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    page = lambda host, text: (f"http://{host}/x", f"<nav>n</nav><h1>t</h1><p><b>{text}</p></article>foot")
    pages = spark.createDataFrame([page("a.org", "a &lt; b &amp; c"), page("a.org", "fine <i>text"), page("b.org", "fine text"), page("b.org", "other"),
                                   (None, None)], "url string, html string")
    assert {tuple(r) for r in url_filter.page_labels(pages, docs, labels).collect()} == {("a.org", 2, 1), ("b.org", 1, 0)}


def codes_by_brute_force(vectors, parts, entries, rounds):
    whole = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    cut = np.split(whole, parts, axis=1)
    books, nearest = [c[:entries].copy() for c in cut], lambda c, b: ((c[:, None] - b) ** 2).sum(axis=2)
    for _ in range(rounds):
        for c, b in zip(cut, books):
            at = nearest(c, b).argmin(axis=1)
            for e in set(at):
                b[e] = c[at == e].sum(axis=0) // (at == e).sum()
    distance = [nearest(c, b) for c, b in zip(cut, books)]
    return books, np.stack([d.argmin(axis=1) for d in distance], axis=1), sum(d.min(axis=1) for d in distance)


@pytest.mark.parametrize("rows, entries", [(700, 32), (9, 32), (700, 1)])
def test_vector_codes(spark, rows, entries):
    chosen = np.random.default_rng(7)
    vectors = (chosen.standard_normal((rows, 16)) * chosen.choice([0.02, 0.2, 3], (rows, 1))).astype(np.float32)
    vectors[5:8] = vectors[5]
    labels = [None if i % 7 == 0 else i % 3 for i in range(rows)]
    odd = [(-5, None, 1), (-4, [float("nan")] * 16, 1), (-3, [None] * 16, 1), (-2, [float("inf")] * 16, 1), (-1, [1.0], 1), (-6, [], 1)]
    table = spark.createDataFrame([(i, v.tolist(), x) for i, (v, x) in enumerate(zip(vectors, labels))] + odd, "vec_id long, embedding array<float>, label int")
    found = vector_codes.encode_vectors(table, entries=entries).toPandas().sort_values("vec_id")
    books, codes, error = codes_by_brute_force(vectors, 4, entries, vector_codes.ROUNDS)
    assert found.vec_id.tolist() == list(range(rows)) and found.error.tolist() == error.tolist()
    assert found.code.tolist() == [c.astype(np.uint8).tobytes().hex() for c in codes]
    assert found.label_error.tolist() == [int(error[[x == y for x in labels]].sum()) for y in labels]
    numbers = ",".join(str(x) for b in books for e in b for x in e)
    assert set(found.codebooks_sha256) == {hashlib.sha256(numbers.encode()).hexdigest()}


def test_vector_codes_of_large_and_missing_vectors(spark):
    table = spark.createDataFrame([(1, [1e30, -1e30, 0.0, 1.0], None), (None, [0.5] * 4, None)], "vec_id long, embedding array<double>, label string")
    assert vector_codes.encode_vectors(table).select("error").collect() == [(0,), (0,)]
    assert vector_codes.encode_vectors(table.limit(0)).count() == 0


def best_by_brute_force(docs, queries, count):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    terms = [(i, Counter(split(t))) for i, t in docs if i is not None]
    terms = [(i, t) for i, t in terms if t]
    number, total = len(terms), sum(t.total() for _, t in terms)
    holding = Counter(x for _, t in terms for x in t)
    found = []
    for item, text in queries:
        scores = []
        for i, t in terms:
            m = 75 + 25 * t.total() * number // total
            scores.append((-sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[x] + 1))) * (10**9 * t[x] // (1000 * t[x] + 12 * m))
                                for x in split(text) if x in t), i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:count], start=1)]
    return sorted(found, key=str)


def test_ranked_search(spark, monkeypatch):
    chosen = random.Random(3)
    words = [f"w{i}é" if i % 3 else f"W{i}" for i in range(60)]
    text = lambda n: chosen.choice([" ", ", ", "\n\x85", "_"]).join(chosen.choices(words, [1 / (i + 1) for i in range(60)], k=n))
    docs = [(i, text(chosen.randint(1, 60))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(200)] + [(3000, None), (3001, ""), (3002, " -- "), (3003, text(30_000)), (None, text(9)), (5, text(9))]
    queries = [(i, text(chosen.randint(1, 25))) for i in range(12)] + [(12, docs[7][1]), (13, "nothing known"), (14, ""), (0, "w1é w1é")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    asked = spark.createDataFrame([*queries, (15, None), queries[1]], "item_id long, text string")
    monkeypatch.setattr(ranking, "SMALL_INTERVAL", 8)
    monkeypatch.setattr(ranking, "QUERY_BLOCK", 9)
    found = ranking.search_documents(table, asked, 5).collect()
    assert sorted((tuple(r) for r in found), key=str) == best_by_brute_force(docs, queries, 5)
    assert ranking.search_documents(table.limit(0), asked).count() == 0 == ranking.search_documents(table, asked.limit(0)).count()
