"""Document-store queries against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_rows, spark_rows
from quire.plans import documents as Q
from quire.operators import records as R
from quire.plans import statements as S

TABLES = ["article_docs", "author_records", "search_terms"]

CHECKED = [
    "record_fields", "normalize_authors", "eligible_records", "author_name", "author_affiliation",
    "author_rows", "original_title", "original_abstract", "first_title", "paper_rows",
    "paper_author_rows", "complete_records", "scan_documents", "document_count",
    "author_table", "paper_table", "quarantine_documents", "records_table",
]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    got = spark_rows(getattr(Q, name)(spark, root))
    want = duck_rows(getattr(S, name.upper()), root, TABLES)
    assert got == want, diff(got, want)


def test_records_table_one_row_per_readable_doc(spark, odd):
    recs = Q.records_table(spark, odd)
    fields = spark_rows(recs.select("doc_id", "journal_name", "publisher_name", "pub_year", "article_categories", "authors"))
    want = spark_rows(Q.record_fields(spark, odd).join(Q.normalize_authors(spark, odd), "doc_id"))
    assert fields == want
    assert recs.select("doc_id").distinct().count() == recs.count()


def test_distinct_documents_groups_content(spark, odd):
    df = Q.distinct_documents(spark, odd)
    rows = df.collect()
    assert sum(r.copies for r in rows) == Q.document_count(spark, odd).first().valid_documents
    assert all(r.copies >= 1 and r.keywords >= 0 for r in rows)


def test_distinct_documents_ignores_key_order_and_id(spark):
    # Made-up documents: the same content with keys reordered and another _id.
    docs = spark.createDataFrame(
        [
            (1, "k1", '{"_id": {"$oid": "a"}, "x": 1, "y": [1, 2]}'),
            (2, "k2", '{ "y": [1, 2],  "x": 1, "_id": {"$oid": "b"}}'),
            (2, "k2", '{ "y": [1, 2],  "x": 1, "_id": {"$oid": "b"}}'),
            (3, "k1", '{"_id": {"$oid": "c"}, "x": 1, "y": [2, 1]}'),
            (4, None, '{"x": 1, "y": [2, 1]}'),
            (5, "k3", "[1]"),
        ],
        "doc_id long, keyword string, doc string",
    )
    from quire.operators.records import content_copies

    got = sorted(tuple(r) for r in content_copies(docs).collect())
    assert got == [(1, 2, 2), (3, 2, 1)]


def test_author_string_rules(spark):
    from pyspark.sql import functions as F

    from quire.functions.text import author_affiliation, author_name

    cases = {
        "Kim(Univ A)": ("Kim", "Univ A"),
        "Kim ( Univ A )": ("Kim", "Univ A"),
        "　Kim (\tUniv A　)": ("Kim", "Univ A"),
        "Kim": ("Kim", None),
        "Kim(Univ": ("Kim", None),
        "Kim()": ("Kim", ""),
        "(Univ)": ("", "Univ"),
        "Kim(Univ(Seoul))": ("Kim", "Univ(Seoul"),
        "Kim((주)Acme)": ("Kim", "(주"),
        "Kim(A)(B)": ("Kim", "A"),
        "Kim)x(y)": ("Kim)x", ""),
        "Kim（Univ）": ("Kim（Univ）", None),
        "": ("", None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: (r.a, r.b) for r in df.select("raw", author_name(F.col("raw")).alias("a"), author_affiliation(F.col("raw")).alias("b")).collect()}
    assert got == cases


def test_tricky_documents(spark):
    # Made-up store rows covering the polymorphic shapes of a stored record.
    from pyspark.sql import functions as F

    from quire.operators.records import records

    docs = [
        (1, '{"journalInfo": null, "articleInfo": {"article-categories": "C", "author-group": {"author": ["A(U)", null, {"#text": "B"}, {"@english": "x"}, 5]}}}'),
        (2, '{"journalInfo": {"journal-name": {"@lang": "o", "#text": "J"}, "publisher-name": null, "pub-year": 2014}, "articleInfo": {"article-categories": null, "author-group": {}}}'),
        (3, '{"articleInfo": {"author-group": {"note": "n"}, "title-group": {"article-title": "bare"}}}'),
        (4, '{"articleInfo": {"author-group": {"author": null}, "title-group": {"article-title": [{"@lang": "english", "#text": "E"}, {"@lang": "original"}, {"@lang": "original", "#text": "O2"}]}}}'),
        (5, '{"articleInfo": {"author-group": {"author": {"@english": "x"}}, "abstract-group": {"abstract": {"@lang": "original", "#text": "A"}}}}'),
        (6, '{"articleInfo": {"author-group": "s", "title-group": {"article-title": [null, "t"]}}}'),
    ]
    df = spark.createDataFrame(docs, "doc_id long, doc string").withColumn("keyword", F.lit("k"))
    got = {r.doc_id: r for r in records(df).collect()}
    assert got[1].journal_name == "" and got[1].article_categories == "C"
    assert got[1].authors == ["A(U)", "", "B", "", ""]
    assert got[2].journal_name == "J" and got[2].publisher_name is None and got[2].pub_year == "2014"
    assert got[2].article_categories is None and got[2].authors is None
    assert got[3].authors == [""] and got[3].article_title is None and got[3].first_title == "bare"
    assert got[3].titles == [(None, "bare")]
    assert got[4].authors == [] and got[4].article_title == "" and got[4].first_title == "E"
    assert got[5].authors == [""] and got[5].abstract == "A" and got[5].article_title is None
    assert got[6].authors is None and got[6].first_title == ""
    assert got[6].titles == [(None, None), (None, "t")]


@pytest.mark.parametrize("name", ["drop_null_rows", "preview_rows", "tokenize_fields", "keyword_requests"])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_author_table_queries_match_sql(spark, request, name, scale):
    from quire.plans import authors, harvest

    root = request.getfixturevalue(scale)
    fn = getattr(authors, name, None) or getattr(harvest, name)
    got = spark_rows(fn(spark, root))
    want = duck_rows(getattr(S, name.upper()), root, TABLES)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_documents_brute_force(spark, request, scale):
    import json
    from collections import defaultdict

    import pyarrow.parquet as pq

    root = request.getfixturevalue(scale)
    groups = defaultdict(lambda: (set(), set()))
    for r in pq.read_table(f"{root}/article_docs.parquet", columns=["doc_id", "keyword", "doc"]).to_pylist():
        try:
            v = json.loads(r["doc"])
        except (TypeError, ValueError):
            continue
        if not isinstance(v, dict):
            continue
        v.pop("_id", None)
        ids, kws = groups[json.dumps(v, sort_keys=True, ensure_ascii=False)]
        ids.add(r["doc_id"])
        if r["keyword"] is not None:
            kws.add(r["keyword"])
    want = sorted((min(ids), len(ids), len(kws)) for ids, kws in groups.values())
    got = sorted(tuple(r) for r in Q.distinct_documents(spark, root).collect())
    assert got == want


def test_numbers_keep_their_text_and_keys_may_repeat(spark):
    # Made-up documents: numbers in several spellings, also in another place first, and a repeated key.
    docs = [
        '{"journalInfo": {"pub-year": 1.50, "journal-name": 1e3}, "articleInfo": {"article-categories": true}}',
        '{"x": {"pub-year": 7}, "journalInfo": {"pub-year": 2.0, "journal-name": -0}}',
        '{"journalInfo": null, "journalInfo": {"pub-year": "1999"}}',
    ]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, doc string").withColumn("keyword", F.lit("k"))
    got = {r.doc_id: (r.pub_year, r.journal_name, r.article_categories) for r in R.records(df).collect()}
    assert got == {0: ("1.50", "1e3", "true"), 1: ("2.0", "-0", ""), 2: ("1999", "", "")}
    assert [r.valid for r in R.scan_flags(df).collect()] == [True] * 3 and spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
