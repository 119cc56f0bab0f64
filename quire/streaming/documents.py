"""Continuous extraction from a growing document store.

The input is a streaming DataFrame with the store's columns (``doc_id``,
``keyword``, ``doc`` ...), from any source: a folder of Parquet files the
store appends to, Kafka, and so on.  No watermark is set, so documents that
arrive late are never dropped; a ``doc_id`` seen again adds nothing because
the de-duplication keeps every seen id in the state store (only the key is
kept, so state grows by one id per document).  Outputs go to file sinks with
checkpoints, which gives exactly-once results across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.operators import extract as X
from quire.operators import records as R
from quire.streaming.harvest import write_batch


def stream_records(stream: DataFrame) -> DataFrame:
    """Readable documents as record rows, each ``doc_id`` once."""
    parsed = R.parse_documents(stream.select("doc_id", "keyword", "doc"))
    recs = R.document_fields(parsed).select(
        "doc_id", *R.ARTICLE_FIELDS, "authors", "article_title", "abstract"
    )
    return recs.dropDuplicates(["doc_id"])


def _start(df: DataFrame, sink: str, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint).queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_author_rows(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append author rows without NULLs (the author table's rows) to ``sink``."""
    rows = X.drop_null_rows(X.author_rows(stream_records(stream)))
    return _start(rows, sink, checkpoint, f"author_rows_{abs(hash(sink)) % 10**8}", trigger)


def start_paper_rows(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append paper rows to ``sink``."""
    papers = X.paper_rows(stream_records(stream))
    return _start(papers, sink, checkpoint, f"paper_rows_{abs(hash(sink)) % 10**8}", trigger)


def start_document_count(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep running counts of rows, distinct documents and distinct readable documents.

    Two queries share the source: one counts every row, the other counts
    first sightings of each ``doc_id``.  After every micro-batch each writes
    its running totals to ``<out>/<metric>/batch_id=<n>`` (a committed batch
    is never rewritten); :func:`read_document_count` reads the latest.
    """
    parsed = R.parse_documents(stream.select("doc_id", "doc")).select("doc_id", "valid")
    rows = parsed.groupBy().agg(F.count(F.lit(1)).alias("rows"))
    docs = parsed.dropDuplicates(["doc_id"]).groupBy().agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum(F.col("valid").cast("long")), F.lit(0)).alias("valid_documents"),
    )
    queries = []
    for name, df in (("rows", rows), ("documents", docs)):
        path = f"{out}/{name}"

        def write(batch: DataFrame, batch_id: int, path: str = path) -> None:
            write_batch(batch, path, batch_id)

        w = df.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", f"{checkpoint}/{name}")
        if trigger:
            w = w.trigger(**trigger)
        queries.append(w.start())
    return queries


def _latest(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(F.broadcast(last), "batch_id").drop("batch_id")


def read_document_count(spark: SparkSession, out: str) -> DataFrame:
    """The latest running counts as one row ``rows, documents, valid_documents``."""
    rows = _latest(spark, f"{out}/rows").select("rows", F.lit(1).alias("_k"))
    docs = _latest(spark, f"{out}/documents").select("documents", "valid_documents", F.lit(1).alias("_k"))
    return F.broadcast(rows).join(docs, "_k").drop("_k")
