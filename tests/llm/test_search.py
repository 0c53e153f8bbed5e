"""Ranked search, URL filter and vector clusters against brute force, on rows made up here."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinilake.llm.lexical_search import search
from clinilake.llm.url_filter import canonical, judge_urls
from clinilake.llm.vector_clusters import cluster


def terms(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def ranked(docs, items, best):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in set(terms(text)) if c[t]), i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:best], 1))


@pytest.mark.parametrize("best", [1, 7, 1000])
def test_ranks_as_brute_force(spark, best):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdeÉghiß1", k=draw.randint(1, 3))) for _ in range(150)]
    prose = lambda n: draw.choice([" ", "-", "\n"]).join(w.upper() if draw.random() < 0.1 else w for w in draw.choices(words, k=n))
    docs = [(i, prose(draw.choice([1, 5, 60, 400]))) for i in range(300)]
    docs += [(300 + i, docs[i % 5][1]) for i in range(120)] + [(500, None), (501, ""), (502, " ?! "), (503, "É" * 4000)]
    items = [(i, prose(draw.choice([2, 12, 90]))) for i in range(12)] + [(12, None), (13, "..."), (14, "never-seen")]
    found = search(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(3),
                   spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc string"), best)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, best))


def test_search_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (4, "one two"), (2, "one two"), (9, "three"), (10, "four"), (11, "five")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (1, "two"), (None, "three")], "item_id long, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in search(docs, items).orderBy("item_id", "rank").collect()]
    assert found == [(None, 1, 9), (1, 1, 2), (1, 2, 4), (1, 3, 4), (1, 4, None)]
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}


def test_judges_urls(spark):
    urls = ["https://a.EXAMPLE.org/es/1?x#y", "https://example.org/en/12", "https://example.org/en/2", "https://notexample.org/es/1",
            "http://shop.example.net/a/?utm_source=feed&b=2&a=1#top", "http://shop.example.net/a?b=2", "HTTP://WWW.bad.example.net:80", None, "", "no host",
            "://", "http://org", "ftp://org/", "http://ÄB.example.net/%2F", "http://bad.example.net/" + "x" * 9000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, urls[6]])], "page_id long, url string, host string")
    listed = spark.createDataFrame([("https://www.shop.example.net/a?a=1&b=2",), ("http://bad.example.net/",), (None,), ("nothing",), ("http://bad.example.net",),
                                    ("http://example.org/en/2",)], "url string")
    found = {r.page_id: r for r in judge_urls(pages, RULES, listed).collect()}
    assert len(found) == 16
    assert (found[0].host, found[0].path) == ("a.example.org", "/es/1") and (found[9].host, found[9].path) == ("", "")
    assert found[13].host == "Äb.example.net"
    assert [found[i].rule for i in range(16)] == ["example.org/es/", "example.org/en/1", "org/", "org/", *[None] * 8, "org/", *[None] * 3]
    assert [i for i in range(16) if found[i].verdict == "block"] == [0, 1, 4, 6, 15]
    assert all(found[i].verdict == "allow" for i in (7, 8, 9, 10, 11)) and found[2].listed
    assert judge_urls(pages.limit(0), RULES, listed).count() == 0
    assert judge_urls(pages, {}, listed.limit(0)).where("verdict = 'allow' and rule is null").count() == 16


def test_false_positives_of_the_filter_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("clinilake.llm.bloom.MAX_BLOCKS", 1)  # all bits of the only block are soon set
    pages = spark.range(2000).selectExpr("id page_id", "concat('http://h', id, '.example.net/') url")
    found = judge_urls(pages, {}, pages.where("page_id % 3 = 0").select("url"))
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == set(range(0, 2000, 3))
    assert found.count() == 2000


def test_one_spelling_for_a_page(spark):
    same = ["http://user@www.a.example/x/?b=1&a=2&utm_medium=m#f", "https://A.example:443/x?a=2&b=1", "//no", None]
    rows = spark.createDataFrame([(u,) for u in same], "url string")
    assert [r[0] for r in rows.select(canonical(F.col("url"))).collect()] == ["a.example/x?a=2&b=1"] * 2 + [None] * 2


def by_hand(rows, centroids, rounds, seed):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    places = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:centroids]]
    nearest = lambda v: min(range(len(places)), key=lambda k: (apart(v, places[k]), k))
    for _ in range(rounds):
        own = {i: nearest(v) for i, v in whole.items()}
        groups = [[whole[i] for i in own if own[i] == k] for k in range(len(places))]
        places = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else p for g, p in zip(groups, places, strict=True)]
    own = {i: nearest(v) for i, v in whole.items()}
    inertia = Counter()
    for i, k in own.items():
        inertia[k] += apart(whole[i], places[k])
    return {i: (k, apart(whole[i], places[k]), inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, places[k])).encode()).hexdigest())
            for i, k in own.items()}


def test_clusters_as_by_hand(spark):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(i % 4, 0.7) for _ in range(6)]) for i in range(240)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(400, [0.0] * 6), (401, [-9000.5] + [0.0] * 5)]
    odd = [(500, None), (501, []), (502, [1.0] * 5), (503, [None] + [1.0] * 5), (504, [float("nan")] * 6), (505, [float("inf")] * 6), (506, [1e30] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(3)
    for centroids, rounds in ((8, 10), (3, 2), (1, 1), (500, 2)):
        found = cluster(table, centroids, rounds, dimensions=6)
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == by_hand(rows, centroids, rounds, 3)
    assert cluster(table.limit(0), dimensions=6).count() == cluster(table.where("vec_id >= 500"), dimensions=6).count() == 0
