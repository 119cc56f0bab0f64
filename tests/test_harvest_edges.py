"""The harvest and the records table where nothing, or nothing usable, comes in."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.operators import harvest as H
from quire.plans import documents, harvest


def test_no_accepted_page_and_no_quarantine(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/api_pages.parquet").withColumn("status", F.lit(500)).limit(20)
    out = harvest.write_harvest(pages, str(tmp_path / "run"), str(tmp_path / "store"))
    assert harvest.read_records(spark, out).count() == 0 and harvest.read_page_status(spark, out).count() == 20
    docs = spark.createDataFrame([(1, "k", '{"a": 1}')], "doc_id long, keyword string, doc string")
    documents.write_records_table(docs, str(tmp_path / "records"))
    assert documents.read_quarantine(spark, str(tmp_path / "records")).count() == 0


def test_a_total_beyond_the_page_column_stops_only_its_keyword(spark):
    body = "<MetaData><inputData/><outputData><result><total>{}</total></result></outputData></MetaData>"
    rows = [(i, 1, f"k{i}", 1, 200, body.format(n)) for i, n in enumerate((999_999_999_999, 2**63 - 1, 250))]
    pages = spark.createDataFrame(rows, "fetch_id long, crawl_id long, keyword string, page int, status int, body string")
    pages = pages.withColumn("fetched_at", F.current_timestamp())
    assert sorted((r.keyword, r.page) for r in H.page_plan(pages).collect()) == [("k2", 2), ("k2", 3)]
    assert {r.keyword: r.planned_pages for r in H.coverage(pages).collect()} == {"k0": None, "k1": None, "k2": 3}
