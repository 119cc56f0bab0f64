"""A catalogue of articles that grows by merging what further crawls find.

The catalogue is an append-only table of partial entries.  An entry holds the
newest version of an article among the records of one merge, with their keywords
and times.  Entries of one article combine into one in any order, so a merge
writes its own articles only and reads nothing of what is there; articles that
newer crawls no longer find keep their entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import documents as D
from quire.operators import harvest as H
from quire.operators import records as R
from quire.session import small_batches

#: The columns that the newest version of an article gives.
VERSION = [*R.ARTICLE_FIELDS, "article_title", "abstract", "authors"]


def _latest_first(number: Column) -> Column:
    """A long whose ascending order is the descending one of ``number``."""
    return F.bitwise_not(number.cast("bigint"))


def _entries(found: DataFrame, *order: Column) -> DataFrame:
    """One entry for each of the ``found`` records that has an article id; ``order`` decides between equal times."""
    parsed = R.parse_documents(found).withColumn("article_id", D.article_id(F.col("_v"))).where("article_id IS NOT NULL")
    return R.document_fields(parsed).select(
        "article_id", F.struct(_latest_first(F.unix_micros("fetched_at")).alias("time"), *order).alias("order"),
        F.struct(*VERSION).alias("version"), F.array("keyword").alias("keywords"),
        F.col("fetched_at").alias("first_fetched_at"), F.col("fetched_at").alias("last_fetched_at"),
    )


def _order(source: int, number: str, keyword: Column, page: Column, position: Column) -> list[Column]:
    long = lambda c: c.cast("bigint")
    return [
        F.lit(source).alias("source"), _latest_first(F.col(number)).alias("number"),
        keyword.alias("keyword"), long(page).alias("page"), long(position).alias("position"),
    ]


def stored_entries(docs: DataFrame) -> DataFrame:
    """Entries of stored documents (doc_id, keyword, fetched_at, doc); at equal times the larger ``doc_id`` is newer."""
    none = F.lit(0)
    return _entries(docs.select("doc_id", "keyword", "fetched_at", "doc"), *_order(0, "doc_id", F.lit(""), none, none))


def harvested_entries(pages: DataFrame) -> DataFrame:
    """Entries of the records on accepted pages.

    At equal times a stored document is newer than any of them; among them it is the
    record of the larger crawl, then the one that comes first by keyword, page and position.
    """
    found = H.accepted_records(pages).select(
        "crawl_id", "keyword", "page", "position", F.col("page_fetched_at").alias("fetched_at"), F.col("rec.doc").alias("doc")
    )
    return _entries(found, *_order(1, "crawl_id", *map(F.col, ("keyword", "page", "position"))))


def combined(entries: DataFrame) -> DataFrame:
    """One entry per article.  Tasks combine their own entries first, so an article found very often is no hot key."""
    return entries.groupBy("article_id").agg(
        F.min("order").alias("order"), F.min_by("version", "order").alias("version"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("keywords")))).alias("keywords"),
        F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at"),
    )


def merge(entries: DataFrame, catalogue: str) -> None:
    """Add ``entries`` to the catalogue at ``catalogue``, which is made if absent.  Repeating a merge changes nothing."""
    with small_batches(entries.sparkSession):
        combined(entries).write.mode("append").parquet(catalogue)


def compact(spark: SparkSession, catalogue: str, out: str) -> None:
    """Write a catalogue of many merges to the unused path ``out`` with one entry per article."""
    combined(spark.read.parquet(catalogue)).write.parquet(out)


def read_catalogue(spark: SparkSession, catalogue: str) -> DataFrame:
    """Every article once: its newest version, all keywords that found it, and when it was first and last fetched."""
    return combined(spark.read.parquet(catalogue)).select(
        "article_id", "version.*", "keywords", "first_fetched_at", "last_fetched_at"
    )
