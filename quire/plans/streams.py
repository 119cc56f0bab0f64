"""The continuous jobs run over a stored table: its files are read as a stream until none is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.plans.documents import DOCS
from quire.plans.harvest import PAGES
from quire.session import work_dir
from quire.sources.tables import read_table, table_path
from quire.streaming import documents as SD
from quire.streaming import harvest as SH

ALL = {"availableNow": True}


def table_stream(spark: SparkSession, root: str, name: str, files: int = 64) -> DataFrame:
    """The files of a table as a stream, up to ``files`` in a micro-batch."""
    schema = read_table(spark, root, name).schema
    # as a pattern, the path may be a folder or a single file
    path = f"{table_path(root, name)[:-1]}[t]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(path)


def stream_author_rows(spark: SparkSession, root: str) -> DataFrame:
    """Author rows of all documents, extracted as a stream."""
    base = work_dir(spark, "stream_author_rows")
    SD.start_author_rows(table_stream(spark, root, DOCS), f"{base}/sink", f"{base}/checkpoint", trigger=ALL).awaitTermination()
    return spark.read.parquet(f"{base}/sink")


def stream_paper_rows(spark: SparkSession, root: str) -> DataFrame:
    """Paper rows of all documents, extracted as a stream."""
    base = work_dir(spark, "stream_paper_rows")
    SD.start_paper_rows(table_stream(spark, root, DOCS), f"{base}/sink", f"{base}/checkpoint", trigger=ALL).awaitTermination()
    return spark.read.parquet(f"{base}/sink")


def stream_document_count(spark: SparkSession, root: str) -> DataFrame:
    """Running document counts after the whole store has arrived."""
    base = work_dir(spark, "stream_document_count")
    for query in SD.start_document_count(table_stream(spark, root, DOCS), f"{base}/counts", f"{base}/checkpoint", trigger=ALL):
        query.awaitTermination()
    return SD.read_document_count(spark, f"{base}/counts")


def stream_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Harvested records after the whole page log has arrived as a stream."""
    base = work_dir(spark, "stream_harvest")
    SH.start_harvest(table_stream(spark, root, PAGES), f"{base}/sink", f"{base}/checkpoint", trigger=ALL).awaitTermination()
    return SH.read_harvest(spark, f"{base}/sink").drop("doc")
