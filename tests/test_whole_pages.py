"""Strict page checks, whole records, crawls and their comparison against plain-Python models."""

from __future__ import annotations

import math
import tracemalloc
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import harvest_model as M
from compare import spark_rows
from quire.functions import pages as P
from quire.operators import harvest as H
from quire.plans import crawl, documents, harvest
from quire.sources import fetch

LOG = "fetch_id long, crawl_id long, keyword string, page int, status int, fetched_at timestamp, body string, error string"


def _page(records: str, total: object = 2, before: str = "", after: str = "") -> str:
    return f"{before}<MetaData><inputData/><outputData><result><total>{total}</total></result>{records}</outputData></MetaData>{after}"


def _log(spark, bodies: list[str]):
    rows = [(i, 1, f"k{i}", 1, 200, None, body, None) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, LOG)


def test_pages_are_checked_to_their_last_character(spark):
    # Made-up bodies, right and wrong in one way each.
    bodies = {
        _page("<record/>", before="﻿<?xml version='1.0' encoding='EUC-KR'?><!-- a --><?note b?>", after="\n<!-- end -->"): True,
        _page("<record/>", before="<!DOCTYPE MetaData [<!ENTITY e 'x'>]>"): True,
        _page("<record/>", after="text"): False,
        _page("<record/>", after="<MetaData/>"): False,
        _page("<record>&nothing;</record>"): False,
        _page("<record></Record>"): False,
        "<MetaData><inputData><outputData/></inputData></MetaData>": False,
        "<MetaData><outputData/></MetaData>": True,
        "": False,
    }
    got = {r.fetch_id: (r.parsed, r.corrupt) for r in H.parse_responses(_log(spark, list(bodies))).collect()}
    assert got == {i: (ok, None if ok else body) for i, (body, ok) in enumerate(bodies.items())}


def test_every_element_and_piece_of_text_is_kept(spark, tmp_path):
    # A made-up record with mixed text, CDATA, comments, unknown elements and wrongly cased attributes.
    record = (
        '<record seen="once"><journalInfo><journal-name>J<!-- c -->K</journal-name><pub-year era="AD"/><issn>1-2</issn></journalInfo>'
        '<articleInfo Article-ID="no" article-ID="nor this"><doi> 10.1/x </doi><title-group><article-title lang="original">one <b>two</b> three</article-title>'
        "</title-group><note><![CDATA[a <Record> b]]></note><author-group><editor>E</editor></author-group><x:y xmlns:x='u'/></articleInfo></record>"
    )
    pages = _log(spark, [_page(record, 1)]).withColumn("fetched_at", F.current_timestamp())
    pages.write.parquet(str(tmp_path / "api_pages.parquet"))
    got = {r.path: r.value for r in harvest.whole_records(spark, str(tmp_path)).collect()}
    article = "articleInfo[1]"
    assert got == {
        "": None, "@seen": "once", "journalInfo[1]": None, "journalInfo[1]/journal-name[1]": "JK",
        "journalInfo[1]/pub-year[1]": None, "journalInfo[1]/pub-year[1]/@era": "AD", "journalInfo[1]/issn[1]": "1-2",
        article: None, f"{article}/@Article-ID": "no", f"{article}/@article-ID": "nor this", f"{article}/doi[1]": "10.1/x",
        f"{article}/title-group[1]": None, f"{article}/title-group[1]/article-title[1]": "one  three",
        f"{article}/title-group[1]/article-title[1]/@lang": "original", f"{article}/title-group[1]/article-title[1]/b[1]": "two",
        f"{article}/note[1]": "a <Record> b", f"{article}/author-group[1]": None, f"{article}/author-group[1]/editor[1]": "E",
        f"{article}/x:y[1]": None, f"{article}/x:y[1]/@xmlns:x": "u",
    }
    row = H.harvested_records(pages).first()
    assert (row.journal_name, row.pub_year, row.authors, row.titles[0].text) == ("JK", "", [""], "one  three")
    assert H.explode_records(pages).first().article_id is None


def _elements(rec, path=""):
    text = "".join([rec.text or "", *(c.tail or "" for c in rec)]).strip()
    yield path, text or None
    seen = Counter()
    below = f"{path}/" if path else ""
    for name, value in rec.attrib.items():
        yield f"{below}@{name}", value
    for child in rec:
        seen[child.tag] += 1
        yield from _elements(child, f"{below}{child.tag}[{seen[child.tag]}]")


def _records(rows):
    for (crawl_id, keyword, page), row in M.accepted(rows).items():
        for position, rec in enumerate(M.parse(row["body"])[2] or []):
            yield crawl_id, keyword, page, position, rec


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_whole_records(spark, root):
    want = Counter((f"{c}/{k}/{p}/{i}", *e) for c, k, p, i, rec in _records(M.load_pages(root)) for e in _elements(rec))
    assert spark_rows(harvest.whole_records(spark, root)) == want


def test_crawl_changes(spark, root):
    rows = M.load_pages(root)
    accepted, articles = M.accepted(rows), {}
    for c, k, p, i, rec in sorted(_records(rows), key=lambda r: r[:4]):
        info = rec.find("articleInfo")
        if info is not None and info.get("article-id") is not None:
            articles.setdefault((c, k), {}).setdefault(info.get("article-id"), frozenset(_elements(rec)))
    broken = {key[:2] for key, row in accepted.items() if not M.parse(row["body"])[0]}
    crawls = {}
    for c, k, *_, complete in M.coverage(rows):
        if complete and (c, k) not in broken:
            crawls.setdefault(k, []).append((accepted[(c, k, 1)]["fetched_at"], c))
    want = Counter()
    for keyword, own in crawls.items():
        before, previous = {}, None
        for _, c in sorted(own):
            now = articles.get((c, keyword), {})
            for article in now.keys() | before.keys():
                change = "new" if article not in before else "gone" if article not in now else "changed"
                if now.get(article) != before.get(article):
                    want[(c, keyword, article, previous, change)] += 1
            before, previous = now, c
    assert spark_rows(harvest.crawl_changes(spark, root)) == want and want


def _crawl(rows, keywords):
    """A crawl one page after the other, as (keyword, page, status, records)."""
    replies = {}
    for row in sorted(rows, key=lambda r: (r["status"] != 200, r["fetch_id"])):
        replies.setdefault((row["keyword"], row["page"]), row)
    for keyword in keywords:
        page, last = 1, 1
        while page <= last:
            reply = replies.get((keyword, page), {"status": None, "body": None})
            ok, total, records = M.parse(reply["body"]) if reply["status"] == 200 else (False, None, None)
            yield keyword, page, reply["status"], len(records or [])
            if reply["status"] != 200:
                break
            if page == 1 and total:
                last = max(1, math.ceil(total / 100))
            page += 1


def test_first_crawl(spark, root):
    keywords = {r.keyword for r in spark.read.parquet(f"{root}/search_terms.parquet").collect()}
    assert spark_rows(crawl.recorded_crawl(spark, root)) == Counter(_crawl(M.load_pages(root), keywords))


def test_crawls_of_a_live_service_share_a_log(spark, tmp_path):
    """A made-up service: ``a`` has 250 hits and fails on page 3, ``b`` never answers."""
    body = _page("<record/>" * 2, 250)

    def answer(url: str) -> tuple:
        title, page = (url.split(f"{name}=")[1].split("&")[0] for name in ("title", "page"))
        if title == "b":
            return None, None, f"no answer from {url}"
        return (503, None, None) if page == "3" else (200, body, None)

    keywords = spark.createDataFrame([("a",), ("b",), ("a",)], "keyword string")
    service = crawl.live_service(lambda: answer, "http://search.invalid/", "SECRET", 2)
    log, store = str(tmp_path / "log"), str(tmp_path / "store")
    for run in (1, 2):
        found = crawl.start_crawl(keywords, service, log, str(tmp_path / f"run{run}"), store)
        assert spark_rows(found) == Counter([("a", 1, 200, 2), ("a", 2, 200, 2), ("a", 3, 503, 0), ("b", 1, None, 0)])
        rows = spark.read.parquet(log).collect()
        assert {r.crawl_id for r in rows} == set(range(1, run + 1)) and len({r.fetch_id for r in rows}) == len(rows) == 4 * run
        assert "SECRET" not in str(rows) and spark.read.parquet(store).count() == 4 * run


def test_http_answers_and_errors(monkeypatch):
    class Reply:
        status = 200
        read = staticmethod(lambda: "é".encode())
        __enter__ = lambda self: self
        __exit__ = lambda self, *_: None

    def opened(url, timeout):
        assert timeout == 5
        if "missing" in url:
            raise fetch.urllib.error.HTTPError(url, 404, "gone", {}, None)
        if "down" in url:
            raise fetch.urllib.error.URLError("refused")
        return Reply()

    monkeypatch.setattr(fetch.urllib.request, "urlopen", opened)
    get = fetch.HttpTransport(timeout=5)
    assert get("http://x.invalid/") == (200, "é", None)
    assert get("http://missing.invalid/")[0] == 404
    assert get("http://down.invalid/") == (None, None, "URLError: refused")


def test_copied_documents(spark, odd):
    assert spark_rows(documents.copied_documents(spark, odd)) == spark_rows(spark.read.parquet(f"{odd}/article_docs.parquet"))


def test_few_pages_are_python_objects_at_a_time():
    # Made-up pages of 40 kB; a batch of them holds far more than Python may keep at once.
    record = "<record><articleInfo article-id='a'><note>" + "x" * 4000 + "</note></articleInfo></record>"
    bodies, kind = pa.array([_page(record * 10)] * 300), P._arrow(P.PAGE)
    docs = P.read_pages(bodies, True, kind).field("records").flatten().field("doc")
    assert len(docs) == 3000
    stored = pa.RecordBatch.from_arrays([pa.array(map(str, range(3000))), docs], ["id", "doc"])
    tracemalloc.start()
    try:
        P.read_pages(bodies, True, kind)
        assert sum(batch.num_rows for batch in P.element_rows([stored])) == 4 * 3000
        assert tracemalloc.get_traced_memory()[1] < 4e6
    finally:
        tracemalloc.stop()
