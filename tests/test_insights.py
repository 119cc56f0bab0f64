"""Papers, persons and institutions against brute force on small stores, and strict document parsing."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quire.operators import records as R
from quire.plans import authors as A
from quire.plans import documents, insights


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_text_after_the_document_is_malformed(spark):
    # made-up documents, most of them deliberately corrupted
    texts = ['{"a":1}', ' {} ', '{"a":1}} trailing', '{"a":1},', '{"a":1}, 5', '{"a":1}]', "[1] x", "[1]", "null", "", None, '{"a":']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, doc string")
    got = {r.doc_id: r.reason for r in R.quarantined(docs).collect()}
    bad, other = "malformed", "not_object"
    assert got == {2: bad, 3: bad, 4: bad, 5: bad, 6: bad, 7: other, 8: other, 9: "empty", 10: "empty", 11: bad}


def test_paper_keywords(spark, root):
    held = {}
    for p in documents.paper_table(spark, root).collect():
        text = " ".join([p.article_title or "", p.abstract or ""]).lower()
        for c in "\t\n\v\f\r":
            text = text.replace(c, " ")
        held[p.doc_id] = Counter(t for t in text.split(" ") if t)
    papers = Counter(t for terms in held.values() for t in terms)
    want = {}
    for doc, terms in held.items():
        weights = [(-n * math.log((len(held) + 1) / (papers[t] + 1)), t.encode()) for t, n in terms.items()]
        want |= {(doc, t.decode()): -w for w, t in sorted(weights)[:10]}
    got = {(r.doc_id, r.term): r.weight for r in insights.paper_keywords(spark, root).collect()}
    assert got == pytest.approx(want)


def test_institution_links(spark, root):
    article = {}
    for r in documents.store_rows(spark, root).collect():
        try:
            number = json.loads(r.doc)["articleInfo"]["@article-id"]
        except (TypeError, ValueError, KeyError):
            continue
        if number and isinstance(number, str):
            article[r.doc_id] = number
    members = defaultdict(set)
    for r in documents.author_table(spark, root).collect():
        if r.affiliation:
            members[article.get(r.doc_id, r.doc_id)].add(r.affiliation.encode())
    want = Counter(pair for found in members.values() for pair in combinations(sorted(found), 2))
    got = {(r.institution_a.encode(), r.institution_b.encode()): r.articles for r in insights.institution_links(spark, root).collect()}
    assert got == want


def test_author_identities(spark, root):
    rows = sorted(documents.author_table(spark, root).collect(), key=lambda r: (r.doc_id, r.author_pos))
    names = defaultdict(set)
    for r in rows:
        names[r.doc_id].add(r.author)
    top = {(r.doc_id, r.author_pos): (r.doc_id, r.author_pos) for r in rows}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    same = defaultdict(list)
    for r in rows:
        if r.author:
            same[r.author].append(r)
    for found in same.values():
        for a, b in combinations(found, 2):
            if (a.affiliation and a.affiliation == b.affiliation) or (names[a.doc_id] & names[b.doc_id]) - {"", a.author}:
                x, y = sorted([find((a.doc_id, a.author_pos)), find((b.doc_id, b.author_pos))])
                top[y] = x
    got = {(r.doc_id, r.author_pos): (r.person_doc_id, r.person_author_pos) for r in insights.author_identities(spark, root).collect()}
    assert got == {x: find(x) for x in top}


def test_cluster_scatter_and_profile(spark, sf001):
    table = documents.author_table(spark, sf001).count()
    plot = A.author_cluster_scatter(spark, sf001).toPandas()
    points, centers = plot[plot.kind == "point"], plot[plot.kind == "center"].set_index("cluster")
    assert len(points) == table and not points.duplicated(["doc_id", "author_pos"]).any()
    means = points.groupby("cluster")[["x", "y"]].mean()
    assert (means - centers[["x", "y"]]).abs().max().max() < 1e-9 and set(means.index) == set(centers.index)

    profile = A.author_cluster_profile(spark, sf001)
    sizes = profile.select("cluster", "cluster_rows").distinct().toPandas()
    assert sizes.cluster.is_unique and sizes.cluster_rows.sum() == table
    for r in profile.groupBy("cluster", "field").agg(F.count("*").alias("n"), F.sum("author_rows").alias("s"), F.max("cluster_rows").alias("all")).collect():
        assert r.n <= 10 and (r.s == r["all"] or r.n == 10)
