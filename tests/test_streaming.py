"""Streaming jobs: same result as the batch jobs, exactly once across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from quire.operators import extract as X
from quire.operators import harvest as H
from quire.operators import records as R
from quire.plans import documents, streams
from quire.streaming import documents as SD
from quire.streaming import harvest as SH


def _slices(df, col, n):
    """Split ``df`` into ``n`` DataFrames in ``col`` order (by rank of distinct values)."""
    vals = sorted({r[0] for r in df.select(col).collect()})
    cuts = [vals[len(vals) * i // n] for i in range(1, n)]
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) >= lo)
        if hi is not None:
            cond = cond & (F.col(col) < hi)
        out.append(df.where(cond))
    return out


def test_author_rows_stream_survives_restart(spark, odd):
    docs = spark.read.parquet(f"{odd}/article_docs.parquet")
    base = tempfile.mkdtemp(prefix="stream-authors-")
    landing = os.path.join(base, "landing")
    parts = _slices(docs, "stored_at", 3)
    parts[0].coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    q = SD.start_author_rows(stream, f"{base}/sink", f"{base}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    for p in parts[1:]:
        p.coalesce(1).write.mode("append").parquet(landing)
    # A fresh query on the same checkpoint picks up where the first stopped.
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    q = SD.start_author_rows(stream, f"{base}/sink", f"{base}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    got = spark_rows(spark.read.parquet(f"{base}/sink"))
    want = spark_rows(X.drop_null_rows(X.author_rows(R.records(docs.select("doc_id", "keyword", "doc")))))
    assert got == want


def test_document_count_stream(spark, odd):
    docs = spark.read.parquet(f"{odd}/article_docs.parquet")
    base = tempfile.mkdtemp(prefix="stream-count-")
    landing = os.path.join(base, "landing")
    for p in _slices(docs, "stored_at", 3):
        p.coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    for q in SD.start_document_count(stream, f"{base}/out", f"{base}/ck", trigger={"availableNow": True}):
        q.awaitTermination()
    got = SD.read_document_count(spark, f"{base}/out").collect()
    want = R.document_count(docs.select("doc_id", "doc")).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


COLUMNS = ["record_id", "crawl_id", "keyword", "page", "position", *R.ARTICLE_FIELDS, "authors"]


def test_harvest_stream_in_any_order(spark, odd, tmp_path):
    """Rows come in a random order, and the stream is stopped and started again half-way."""
    pages = spark.read.parquet(f"{odd}/api_pages.parquet")
    parts = [r.rows for r in pages.select("fetch_id").groupBy(F.pmod(F.xxhash64("fetch_id"), F.lit(4)).alias("part")).agg(F.collect_list("fetch_id").alias("rows")).collect()]
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sink")
    for half in (parts[:2], parts[2:]):
        for part in half:
            pages.where(F.col("fetch_id").isin(part)).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        SH.start_harvest(stream, sink, str(tmp_path / "checkpoint"), trigger={"availableNow": True}).awaitTermination()
    want = spark_rows(H.harvested_records(pages).select(*COLUMNS))
    assert spark_rows(SH.read_harvest(spark, sink).select(*COLUMNS)) == want
    assert spark_rows(streams.stream_harvest(spark, odd).select(*COLUMNS)) == want


def test_a_page_waits_for_lower_ones_and_takes_its_first_fetch(spark, tmp_path):
    # Made-up log: page 2 before page 1, then an earlier fetch of page 2 with other records, then one without any.
    body = "<MetaData><outputData>{}</outputData></MetaData>"
    record = "<record><articleInfo><article-categories>{}</article-categories></articleInfo></record>"
    batches = [
        [(9, 2, body.format(record.format("late"))), (8, 4, body.format(record.format("never")))],
        [(7, 1, body.format(record.format("one")))],
        [(5, 2, body.format(record.format("a") + record.format("b"))), (6, 2, "broken")],
        [(3, 2, body.format(""))],
    ]
    seen = []
    for rows in batches:
        df = spark.createDataFrame([(f, 1, "k", p, 200, b) for f, p, b in rows], "fetch_id long, crawl_id long, keyword string, page int, status int, body string")
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        stream = spark.readStream.schema(df.schema).parquet(str(tmp_path / "landing"))
        SH.start_harvest(stream, str(tmp_path / "sink"), str(tmp_path / "checkpoint"), trigger={"availableNow": True}).awaitTermination()
        seen.append(sorted((r.page, r.article_categories) for r in SH.read_harvest(spark, str(tmp_path / "sink")).collect()))
    assert seen == [[], [(1, "one"), (2, "late")], [(1, "one"), (2, "a"), (2, "b")], [(1, "one")]]


def test_document_streams_over_a_table(spark, odd):
    for streamed, batch in ((streams.stream_author_rows, documents.author_table), (streams.stream_paper_rows, documents.paper_table)):
        want = batch(spark, odd)
        assert spark_rows(streamed(spark, odd).select(want.columns)) == spark_rows(want)
    assert spark_rows(streams.stream_document_count(spark, odd)) == spark_rows(documents.document_count(spark, odd))


def test_an_attempt_that_broke_off_is_not_read(spark, tmp_path):
    path, rows = f"{tmp_path}/sink", spark.range(10).select(F.col("id").alias("fetch_id"))
    rows.write.parquet(f"{path}/_attempts/broken")
    for _ in range(2):
        SH.write_batch(rows, path, 0)
    assert spark.read.parquet(path).count() == 10
