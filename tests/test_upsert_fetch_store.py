"""Keyed merge, document store round trips and the page fetcher."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from quire.operators import upsert as U
from quire.plans import harvest as Q
from quire.sources.fetch import SavedPagesTransport, fetch_pages


def _winners(rows):
    best = {}
    for r in rows:
        k = (r.keyword, r.page, r.position)
        order = (r.fetched_at, r.crawl_id, r.fetch_id)
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {(k, v[1].record_id, v[1].crawl_id, v[1].fetch_id) for k, v in best.items()}


def test_merge_by_crawl_in_any_order_is_idempotent(spark, odd):
    cands = Q.upsert_candidates(spark.read.parquet(f"{odd}/api_pages.parquet")).persist()
    crawls = sorted(r[0] for r in cands.select("crawl_id").distinct().collect())
    want = _winners(cands.collect())
    for order in (crawls, list(reversed(crawls))):
        base = tempfile.mkdtemp(prefix="merge-")
        for c in order:
            U.merge(cands.where(F.col("crawl_id") == c), f"{base}/t", buckets=8)
        stored = spark.read.parquet(f"{base}/t").count()
        U.merge(cands, f"{base}/t", buckets=8)
        assert spark.read.parquet(f"{base}/t").count() == stored
        got = {((r.keyword, r.page, r.position), r.record_id, r.crawl_id, r.fetch_id)
               for r in U.read_current(spark, f"{base}/t").collect()}
        assert got == want
        assert U.read_current(spark, f"{base}/t").count() == len(want)
    cands.unpersist()


def test_merge_keeps_absent_keys(spark):
    base = tempfile.mkdtemp(prefix="merge-")
    schema = "keyword string, page int, position int, record_id string, crawl_id long, fetch_id long, fetched_at timestamp"
    first = spark.createDataFrame([("a", 1, 0, "r1", 1, 10, None), ("b", 1, 0, "r2", 1, 11, None)], schema)
    second = spark.createDataFrame([("a", 1, 0, "r3", 2, 20, None)], schema)
    U.merge(first, f"{base}/t", buckets=4)
    U.merge(second, f"{base}/t", buckets=4)
    U.merge(second, f"{base}/t", buckets=4)
    assert spark.read.parquet(f"{base}/t").count() == 3
    got = sorted((r.keyword, r.record_id) for r in U.read_current(spark, f"{base}/t").collect())
    assert got == [("a", "r3"), ("b", "r2")]


def test_store_keywords_round_trip(spark, sf001):
    got = spark_rows(Q.store_keywords(spark, sf001))
    terms = spark.read.parquet(f"{sf001}/search_terms.parquet")
    assert got == spark_rows(terms.select("term_id", F.col("keyword").alias("item")))


def test_fetch_pages_keeps_errors_as_rows(spark):
    root = tempfile.mkdtemp(prefix="saved-")
    page = os.path.join(root, f"kw={'k 1'.encode().hex().upper()}", "page=1")
    os.makedirs(page)
    with open(os.path.join(page, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("<MetaData/>\n")
    reqs = spark.createDataFrame(
        [(1, "saved://s?key=SECRET&title=k%201&page=1"), (2, "saved://s?key=SECRET&title=none&page=1"), (3, None)],
        "term_id long, url string",
    )
    got = {r.term_id: (r.status, r.body, r.error) for r in fetch_pages(reqs, lambda: SavedPagesTransport(root), 2).collect()}
    assert got[1] == (200, "<MetaData/>", None)
    assert got[2] == (404, None, None)
    assert got[3][0] is None and "SECRET" not in (got[3][2] or "")
    assert "url" not in fetch_pages(reqs, lambda: SavedPagesTransport(root), 2).columns


def test_keyword_requests_encoding(spark, sf001):
    rows = {r.keyword: r.url for r in Q.keyword_requests(spark, sf001, base="B", key="K").collect()}
    from urllib.parse import quote

    for kw, url in rows.items():
        assert url == f"B?apiCode=articleSearch&key=K&title={quote(kw, safe='-._~')}&displayCount=100&page=1"


def test_resume_crawl_appends_only_missing_pages(spark):
    # Made-up log: keyword "a" has page 1 of 3 logged; keyword "b" was never fetched.
    import datetime

    from quire.plans.harvest import resume_crawl

    base = tempfile.mkdtemp(prefix="resume-")
    body = "<MetaData><outputData><result><total>250</total></result><record/></outputData></MetaData>"
    log = spark.createDataFrame(
        [(10, 7, "a", 1, 200, datetime.datetime(2025, 1, 1), body, None)],
        "fetch_id long, crawl_id long, keyword string, page int, status int, fetched_at timestamp, body string, error string",
    )
    log.write.parquet(f"{base}/log")
    saved = f"{base}/saved"
    for kw, page in (("a", 2), ("a", 3), ("b", 1)):
        d = os.path.join(saved, f"kw={kw.encode().hex().upper()}", f"page={page}")
        os.makedirs(d)
        with open(os.path.join(d, "part-0.txt"), "w", encoding="utf-8") as fh:
            fh.write(body + "\n")
    terms = spark.createDataFrame([("a",), ("b",)], "keyword string")
    new = resume_crawl(spark, f"{base}/log", terms, lambda: SavedPagesTransport(saved), "saved://s", "K", 2)
    got = sorted((r.keyword, r.page, r.status) for r in new.collect())
    assert got == [("a", 2, 200), ("a", 3, 200), ("b", 1, 200)]
    all_rows = spark.read.parquet(f"{base}/log")
    assert all_rows.count() == 4 and all_rows.select("fetch_id").distinct().count() == 4
    # Page 1 of "b" reports 250 hits, so its pages 2 and 3 are planned next; none is saved.
    again = resume_crawl(spark, f"{base}/log", terms, lambda: SavedPagesTransport(saved), "saved://s", "K", 2)
    assert sorted((r.keyword, r.page, r.status) for r in again.collect()) == [("b", 2, 404), ("b", 3, 404)]
    # Everything planned is now logged (page 2 of "b" failed), so nothing is fetched again.
    assert resume_crawl(spark, f"{base}/log", terms, lambda: SavedPagesTransport(saved), "saved://s", "K", 2).count() == 0
