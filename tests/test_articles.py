"""The catalogue, the search, suggested categories and the ranking of persons against plain Python."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators import catalogue as C
from quire.operators import categories
from quire.operators import harvest as H
from quire.operators.ranking import shared_group_rank
from quire.operators.search import search, write_index
from quire.plans import documents, insights
from quire.session import work_dir
from quire.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def article_ids(rows, key="doc_id") -> dict:
    """The non-empty article id of every readable document."""
    found = {}
    for r in rows:
        try:
            number = json.loads(r.doc)["articleInfo"]["@article-id"]
        except (TypeError, ValueError, KeyError):
            continue
        if number and isinstance(number, str):
            found[r[key]] = number
    return found


def first_copies(spark, root) -> set:
    """Documents that are the first one of their article, or have no article id."""
    rows = documents.store_rows(spark, root).collect()
    ids, first = article_ids(rows), {}
    for doc, number in ids.items():
        first[number] = min(doc, first.get(number, doc))
    return {r.doc_id for r in rows if r.doc_id not in ids or first[ids[r.doc_id]] == r.doc_id}


def tokens(text: str) -> list[str]:
    text = text.lower()
    for c in "\t\n\v\f\r":
        text = text.replace(c, " ")
    return [t for t in text.split(" ") if t]


def test_search_papers(spark, root):
    kept = first_copies(spark, root)
    papers = {
        p.doc_id: Counter(tokens(f"{p.article_title} {p.abstract}")) for p in documents.paper_table(spark, root).collect() if p.doc_id in kept
    }
    holding = Counter(t for held in papers.values() for t in held)
    mean = sum(sum(held.values()) for held in papers.values()) / len(papers)
    want = {}
    for r in read_table(spark, root, "search_terms").collect():
        scores = Counter()
        for t in set(tokens(r.keyword)):
            for doc, held in papers.items():
                if n := held[t]:
                    rarity = math.log(1 + (len(papers) - holding[t] + 0.5) / (holding[t] + 0.5))
                    scores[doc] += rarity * 2.2 * n / (n + 0.3 + 0.9 * sum(held.values()) / mean)
        best = sorted((-round(s, 6), doc) for doc, s in scores.items())[:10]
        want |= {(r.term_id, i + 1): (doc, -s) for i, (s, doc) in enumerate(best)}
    got = {(r.term_id, r.rank): (r.doc_id, r.score) for r in insights.search_papers(spark, root).collect()}
    assert want and {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert [got[k][1] for k in want] == pytest.approx([v[1] for v in want.values()], abs=2e-6)


def test_search_index_answers_new_keywords(spark):
    # made-up papers and keywords
    papers = spark.createDataFrame([(1, "Red fox", "a fox runs"), (2, "Blue whale", None), (3, "", ""), (4, "red", "red whale")], "doc_id long, title string, abstract string")
    index = work_dir(spark, "index")
    write_index(papers, ["title", "abstract"], index)
    ask = spark.createDataFrame([(1, " FOX "), (2, "fox"), (3, None), (4, "  "), (5, "unicorn"), (6, "red whale whale")], "term_id long, keyword string")
    found = defaultdict(list)
    for r in search(ask, index).orderBy("term_id", "rank").collect():
        found[r.term_id].append(r.doc_id)
    assert found == {1: [1], 2: [1], 6: [4, 2, 1]}
    assert search(ask.where("false"), index).isEmpty()


def test_article_catalogue(spark, root):
    """Field values come from the tested record readers; which version counts is decided here."""
    typed = {r.doc_id: r for r in documents._records(spark, root).collect()}
    stored = read_table(spark, root, documents.DOCS).dropDuplicates(["doc_id"]).collect()
    ids = article_ids(stored)
    found = defaultdict(list)
    fields = lambda r: tuple(r[c] for c in C.VERSION)
    for r in stored:
        if r.doc_id in ids:
            found[ids[r.doc_id]].append(((-r.fetched_at.timestamp(), 0, -r.doc_id), r, fields(typed[r.doc_id])))
    pages = H.accepted_records(read_table(spark, root, "api_pages")).select("*", "rec.doc", F.col("page_fetched_at").alias("fetched_at"))
    harvest = pages.collect()
    ids = article_ids(harvest, "record_id")
    docs = spark.createDataFrame([(i, r.doc) for i, r in enumerate(harvest)], "doc_id long, doc string")
    typed = {r.doc_id: r for r in C.R.records(docs).collect()}
    for i, r in enumerate(harvest):
        if r.record_id in ids:
            order = (-r.fetched_at.timestamp(), 1, -r.crawl_id, r.keyword.encode(), r.page, r.position)
            found[ids[r.record_id]].append((order, r, fields(typed[i])))
    want = {}
    for number, versions in found.items():
        rows = [r for _, r, _ in versions]
        want[number] = (
            *min(versions, key=lambda v: v[0])[2], sorted({r.keyword for r in rows}, key=str.encode),
            min(r.fetched_at for r in rows), max(r.fetched_at for r in rows),
        )
    got = {r.article_id: tuple(r)[1:] for r in insights.article_catalogue(spark, root).collect()}
    assert got == want


def test_catalogue_grows_by_merging(spark):
    # made-up records
    doc = lambda number, year: json.dumps({"journalInfo": {"pub-year": year}, "articleInfo": {"@article-id": number}})
    rows = [
        (1, "b", datetime(2024, 1, 1), doc("A", "1")), (2, "a", datetime(2024, 1, 2), doc("A", "2")), (3, "a", datetime(2024, 1, 2), doc("A", "3")),
        (4, "a", datetime(2024, 1, 1), doc("B", "4")), (5, "a", datetime(2024, 1, 3), doc("", "5")), (6, "a", datetime(2024, 1, 3), "no document"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, keyword string, fetched_at timestamp, doc string")
    want = [("A", "3", ["a", "b"], 1, 2), ("B", "4", ["a"], 1, 1)]

    def read(path):
        return [(r.article_id, r.pub_year, r.keywords, r.first_fetched_at.day, r.last_fetched_at.day) for r in C.read_catalogue(spark, path).orderBy("article_id").collect()]

    for parts in (["true"], ["doc_id < 2 OR doc_id = 4", "doc_id IN (2, 3)"], ["doc_id = 3", "doc_id <> 3", "doc_id = 2"]):
        path = work_dir(spark, "catalogue")
        for part in parts:
            C.merge(C.stored_entries(docs.where(part)), path)
        assert read(path) == want
        C.compact(spark, path, f"{path}-compact")
        assert read(f"{path}-compact") == want and spark.read.parquet(f"{path}-compact").count() == 2


def solved(members: list[tuple[int, int]]) -> dict[int, float]:
    """The scores as the solution of a system of linear equations."""
    groups = defaultdict(set)
    for m, g in members:
        groups[g].add(m)
    names = sorted({m for m, _ in members})
    at, w = {m: i for i, m in enumerate(names)}, np.zeros((len(names), len(names)))
    for found in groups.values():
        for a, b in permutations(found, 2):
            w[at[a], at[b]] += 1
    links = w.sum(axis=0)
    flow = np.where(links > 0, w / np.maximum(links, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))))


@pytest.mark.parametrize("members", [
    [(1, 1), (2, 1), (2, 2), (3, 2), (4, 2), (5, 3), (1, 1), (6, 4), (7, 4), (6, 5), (7, 5), (7, 6), (8, 6)],
    [(1, 1), (2, 2)],
    [(i, 0) for i in range(40)] + [(0, 1), (50, 1)],
    [],
])
def test_shared_group_rank(spark, members):
    table = spark.createDataFrame(members, "person long, article long")
    got = {r.person: r.score for r in shared_group_rank(table, "person", "article").collect()}
    assert got == pytest.approx(solved(members) if members else {}, abs=1e-9)


def test_author_ranking(spark, sf001):
    kept = first_copies(spark, sf001)
    rows = insights.identified(documents.author_table(spark, sf001).where(F.col("doc_id").isin(*kept))).collect()
    held = defaultdict(set)
    for r in rows:
        held[r.person_doc_id, r.person_author_pos].add(r.doc_id)
    names = {(r.doc_id, r.author_pos): r.author for r in rows}
    got = {(r.person_doc_id, r.person_author_pos): r for r in insights.author_ranking(spark, sf001).collect()}
    assert {p: (r.author, r.articles) for p, r in got.items()} == {p: (names[p], len(docs)) for p, docs in held.items()}
    assert {p: r.score for p, r in got.items()} == pytest.approx(solved([(p, d) for p, docs in held.items() for d in docs]), abs=1e-9)


def test_suggest_categories(spark, root):
    records = documents.records_table(spark, root).persist()
    blank = {r.doc_id for r in records.collect() if not (r.article_categories or "").strip()}
    known = {r.article_categories for r in records.collect()}
    got = insights.suggest_categories(spark, root).collect()
    assert sorted(r.doc_id for r in got) == sorted(blank)
    assert all(r.suggested_category in known and r.suggested_category.strip() and 0 < r.confidence <= 1 for r in got)
    with pytest.raises(ValueError, match="no record has a category"):
        categories.suggestions(records.where(~categories.labelled()))
    records.unpersist()


def test_category_trial(spark, sf001):
    # made-up texts: the subject shows in the words of half of the records, in the journal of the others
    subjects = ["law", "art", "law", "sea"]
    rows = [
        (i, subjects[i % 4], [(None, f"on {subjects[i % 4]} part {i % 7}")] if i % 3 else None, None if i % 3 else f"{subjects[i % 4]} journal")
        for i in range(200)
    ]
    records = spark.createDataFrame(rows, "doc_id long, article_categories string, titles array<struct<lang:string,text:string>>, journal_name string")
    records = records.withColumn("abstracts", F.col("titles"))
    result = categories.trial(records, "doc_id")
    assert 20 < result.records < 60 and result.accuracy == 1 and result.commonest < 0.8
    articles = documents.distinct_articles(spark, sf001)
    result = categories.trial(articles, "doc_id")
    assert result.records > 50 and 0 <= result.accuracy <= 1 and 0 < result.commonest < 1
