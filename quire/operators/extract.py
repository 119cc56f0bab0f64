"""Record rows -> author rows and paper rows.

An author row repeats the article fields once per author entry and splits
the raw author string into a name and a bracketed affiliation.  A paper row
keeps one article with its original-language title and abstract.  All of it
is narrow work (``posexplode`` and string functions) on already de-duplicated
records, so these operators add no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import author_affiliation, author_name
from quire.operators.records import ARTICLE_FIELDS, eligible

#: The six author-row fields used by the clustering chain, in feature order.
AUTHOR_FIELDS = ARTICLE_FIELDS + ["author", "affiliation"]

def raw_authors(recs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per record and entry of ``authors``: ``key, author_pos, raw``."""
    return recs.where(F.col("authors").isNotNull()).select(
        key, F.posexplode("authors").alias("author_pos", "raw")
    )


def split_author(df: DataFrame, raw: str = "raw") -> DataFrame:
    """Add ``author`` and ``affiliation`` split from the raw author string."""
    return df.withColumn("author", author_name(F.col(raw))).withColumn(
        "affiliation", author_affiliation(F.col(raw))
    )


def author_rows(recs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per author entry of each eligible record.

    NULL article fields flow through; a blank author string gives ``''``.
    """
    exploded = eligible(recs).select(
        key, *ARTICLE_FIELDS, F.posexplode("authors").alias("author_pos", "raw")
    )
    return split_author(exploded).select(key, "author_pos", *AUTHOR_FIELDS)


def drop_null_rows(rows: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of the six fields; ``''`` survives."""
    return rows.dropna(subset=fields or AUTHOR_FIELDS)


def preview_rows(rows: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-``n`` sort, not a full sort)."""
    return rows.orderBy(*order).limit(n)


def complete_records(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Author rows of records whose every row has all six fields filled.

    Filled means neither NULL nor ``''``; white space counts as filled.  The
    check is a window over the record key: author rows come from records
    already hash-partitioned by that key, so the window adds no exchange.
    """
    filled = F.lit(True)
    for f in AUTHOR_FIELDS:
        filled = filled & F.coalesce(F.col(f) != "", F.lit(False))
    w = Window.partitionBy(key)
    return rows.withColumn("_complete", F.min(filled).over(w)).where("_complete").drop("_complete")


def paper_rows(recs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Eligible records with a non-NULL original title and abstract (``''`` passes)."""
    return eligible(recs).where(
        F.col("article_title").isNotNull() & F.col("abstract").isNotNull()
    ).select(key, *ARTICLE_FIELDS, "article_title", "abstract", "authors")


def paper_author_rows(papers: DataFrame, key: str = "doc_id") -> DataFrame:
    """Paper rows exploded by author: eight fields plus key and position."""
    exploded = papers.select(
        key, *ARTICLE_FIELDS, "article_title", "abstract",
        F.posexplode("authors").alias("author_pos", "raw"),
    )
    return split_author(exploded).select(
        key, "author_pos", *ARTICLE_FIELDS, "article_title", "abstract", "author", "affiliation"
    )
