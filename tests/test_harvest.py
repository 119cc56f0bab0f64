"""Harvest plans against a row-by-row Python model of the same rules."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import pyarrow.parquet as pq
import pytest

import harvest_model as M
from compare import spark_rows
from quire.plans import harvest as Q

SCALES = ["sf001", "odd"]


@pytest.fixture(params=SCALES)
def root(request):
    return request.getfixturevalue(request.param)


def test_accepted_pages(spark, root):
    rows = M.load_pages(root)
    want = Counter((k[0], k[1], k[2], r["fetch_id"]) for k, r in M.accepted(rows).items())
    got = Counter((r.crawl_id, r.keyword, r.page, r.fetch_id) for r in Q.accepted_pages(spark, root).collect())
    assert got == want


def test_harvest_records(spark, root):
    rows = M.load_pages(root)
    cols = Q.REPLAY_COLUMNS
    want = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in M.harvest(rows))
    got = spark_rows(Q.harvested(spark, root).select(*cols))
    assert got == want


def test_harvest_job_outputs(spark, root):
    import tempfile

    rows = M.load_pages(root)
    base = tempfile.mkdtemp(prefix="harvest-")
    out = Q.write_harvest(spark.read.parquet(f"{root}/api_pages.parquet"), f"{base}/run", f"{base}/store")
    cols = Q.REPLAY_COLUMNS
    want = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in M.harvest(rows))
    assert spark_rows(Q.read_records(spark, out).select(*cols)) == want
    assert spark.read.parquet(f"{base}/store").count() == sum(want.values())
    c, a = M.counted(rows), M.accepted(rows)
    counted_ids = {r["fetch_id"] for r in c.values()}
    accepted_ids = {r["fetch_id"] for r in a.values()}
    status = Counter()
    for r in rows:
        parsed = total = n = corrupt = None
        if r["status"] == 200:
            parsed, total, recs = M.parse(r["body"])
            n = len(recs) if parsed else None
            corrupt = None if parsed else r["body"]
        status[(r["fetch_id"], r["status"], r["error"], r["fetch_id"] in counted_ids,
                r["fetch_id"] in accepted_ids, parsed, total, n, corrupt)] += 1
    got = spark_rows(Q.read_page_status(spark, out).select(
        "fetch_id", "status", "error", "counted", "accepted", "parsed", "total", "record_count", "corrupt_record"))
    assert got == status


def test_page_plan(spark, root):
    want = Counter(M.plan(M.load_pages(root)))
    got = spark_rows(Q.page_plan(spark, root))
    assert got == want


def test_parse_responses(spark, root):
    rows = M.load_pages(root)
    want = Counter()
    for r in rows:
        if r["status"] != 200:
            continue
        ok, total, recs = M.parse(r["body"])
        corrupt = r["body"] if (not ok and r["body"] is not None) else None
        want[(r["fetch_id"], ok, total, len(recs) if ok else None, corrupt)] += 1
    got = spark_rows(Q.parse_responses(spark, root))
    assert got == want


def test_explode_records(spark, root):
    rows = M.load_pages(root)
    want = Counter()
    for r in rows:
        if r["status"] != 200:
            continue
        ok, _, recs = M.parse(r["body"])
        for pos, rec in enumerate(recs or []):
            ai = rec.find("articleInfo")
            want[(r["fetch_id"], pos, ai.get("article-id") if ai is not None else None)] += 1
    assert spark_rows(Q.explode_records(spark, root)) == want


def test_coverage(spark, root):
    want = Counter(M.coverage(M.load_pages(root)))
    assert spark_rows(Q.harvest_coverage(spark, root)) == want


def test_corrupt_pages(spark, root):
    want = Counter(M.corrupt(M.load_pages(root)))
    assert spark_rows(Q.corrupt_pages(spark, root)) == want


def test_resume(spark, root):
    kws = [r["keyword"] for r in pq.read_table(f"{root}/search_terms.parquet").to_pylist()]
    want = Counter(M.resume(M.load_pages(root), kws))
    assert spark_rows(Q.harvest_resume(spark, root)) == want


def test_page_author_rows_drop_incomplete(spark, sf001):
    df = Q.page_author_rows(spark, sf001)
    fields = ["journal_name", "publisher_name", "pub_year", "article_categories", "author", "affiliation"]
    assert df.dropna(subset=fields).count() == df.count()
    keys = df.select("record_id", "author_pos")
    assert keys.distinct().count() == df.count()


def test_append_documents_counts_authors(spark, sf001):
    df = Q.append_documents_query(spark, sf001)
    rows = M.load_pages(sf001)
    want = Counter()
    for (crawl, kw, page), r in M.accepted(rows).items():
        ok, _, recs = M.parse(r["body"])
        for pos, rec in enumerate(recs or []):
            ai = rec.find("articleInfo")
            g = ai.find("author-group") if ai is not None else None
            want[(f"{crawl}/{kw}/{page}/{pos}", len(g.findall("author")) if g is not None else 0)] += 1
    assert spark_rows(df) == want


def test_xml_records_table(spark, root):
    rows = M.load_pages(root)
    cols = ["record_id", "journal_name", "publisher_name", "pub_year", "article_categories", "titles", "abstracts", "authors"]

    def norm(v):
        if isinstance(v, list):
            return tuple(tuple(x) if isinstance(x, tuple) else x for x in v)
        return v

    want = Counter(tuple(norm(r[c]) for c in cols) for r in M.xml_records(rows))
    got = spark_rows(Q.xml_records_table(spark, root).select(*cols))
    assert got == want


def test_page_author_rows(spark, root):
    want = Counter(M.page_author_rows(M.load_pages(root)))
    assert spark_rows(Q.page_author_rows(spark, root)) == want


def test_page_status(spark, root):
    rows = M.load_pages(root)
    c, a = M.counted(rows), M.accepted(rows)
    counted_ids = {r["fetch_id"] for r in c.values()}
    accepted_ids = {r["fetch_id"] for r in a.values()}
    want = Counter()
    for r in rows:
        parsed = total = n = None
        if r["status"] == 200:
            parsed, total, recs = M.parse(r["body"])
            n = len(recs) if parsed else None
        want[(r["fetch_id"], r["status"], r["error"], r["fetch_id"] in counted_ids,
              r["fetch_id"] in accepted_ids, parsed, total, n)] += 1
    got = spark_rows(Q.page_status(spark, root).select(
        "fetch_id", "status", "error", "counted", "accepted", "parsed", "total", "record_count"))
    assert got == want


def test_keyword_yield(spark, root):
    rows = M.load_pages(root)
    stats = {}
    for r in rows:
        s = stats.setdefault(r["keyword"], [0, 0, 0, set()])
        s[0] += 1
        s[1] += 0 if r["status"] == 200 else 1
    for (crawl, kw, page), r in M.accepted(rows).items():
        ok, _, recs = M.parse(r["body"])
        for rec in recs or []:
            ai = rec.find("articleInfo")
            stats[kw][2] += 1
            if ai is not None and ai.get("article-id") is not None:
                stats[kw][3].add(ai.get("article-id"))
    want = {k: (v[0], round(v[1] / v[0], 9), v[2], len(v[3])) for k, v in stats.items()}
    got = {r.keyword: (r.fetches, round(r.failed_share, 9), r.records, r.articles)
           for r in Q.keyword_yield(spark, root).collect()}
    assert got == want


def test_tag_case_matters(spark):
    # Made-up bodies whose tags differ from the service's only in case.
    from pyspark.sql import functions as F

    from quire.operators.harvest import parse_responses

    bodies = [
        (1, '<MetaData><outputData><result><Total>5</Total></result><Record/><record/></outputData></MetaData>'),
        (2, '<MetaData><OutputData><result><total>5</total></result></OutputData></MetaData>'),
        (3, '<metadata><outputData><result><total>5</total></result></outputData></metadata>'),
        (4, '<MetaData><outputData><result><total> 7 </total></result><record/></outputData></MetaData>'),
    ]
    pages = spark.createDataFrame(bodies, "fetch_id long, body string").select(
        "fetch_id", F.lit(1).cast("long").alias("crawl_id"), F.lit("k").alias("keyword"),
        F.lit(1).alias("page"), F.lit(200).alias("status"), "body",
    )
    got = {r.fetch_id: (r.parsed, r.total, r.record_count) for r in parse_responses(pages).collect()}
    assert got == {1: (True, None, 1), 2: (False, None, None), 3: (False, None, None), 4: (True, 7, 1)}


def test_stored_documents_extract_like_pages(spark, root):
    """Records stored as documents read back through the JSON path give the same fields."""
    from quire.operators import records as R

    recs = Q.harvested(spark, root)
    docs = recs.select(F.col("record_id").alias("doc_id"), F.lit("k").alias("keyword"), "doc")
    cols = ["journal_name", "publisher_name", "pub_year", "article_categories", "titles", "abstracts", "authors"]
    via_json = spark_rows(R.records(docs).select(F.col("doc_id").alias("record_id"), *cols))
    via_xml = spark_rows(recs.select("record_id", *cols))
    assert via_json == via_xml


def test_page_requests(spark, root):
    from urllib.parse import quote

    want = Counter(
        (crawl, kw, page, f"B?apiCode=articleSearch&key=K&title={quote(kw, safe='-._~')}&displayCount=100&page={page}")
        for crawl, kw, page, _ in M.plan(M.load_pages(root))
    )
    assert spark_rows(Q.page_requests(spark, root, base="B", key="K")) == want


def test_attribute_case_matters(spark):
    # Made-up body: attribute names that differ from the service's only in case.
    from quire.operators.harvest import explode_records

    body = ('<MetaData><outputData><result><total>2</total></result>'
            '<record><articleInfo Article-ID="x"/></record><record><articleInfo article-id="y"/></record>'
            '</outputData></MetaData>')
    pages = spark.createDataFrame([(1, 1, "k", 1, 200, body)], "fetch_id long, crawl_id long, keyword string, page int, status int, body string")
    got = sorted((r.position, r.article_id) for r in explode_records(pages).collect())
    assert got == [(0, None), (1, "y")]
