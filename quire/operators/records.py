"""Stored JSON documents -> typed record rows.

The document store holds one article per row as JSON text.  These operators
parse each document once, classify it (object, malformed, empty, not an
object), project the article fields and normalise the polymorphic author,
title and abstract values.

Rows that repeat a ``doc_id`` are exact copies, so extraction runs per row
on the map side and de-duplication happens afterwards on the compact
extracted columns: the shuffle carries a few strings per record instead of
whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import documents as D
from quire.functions.text import ustrip
from quire.session import settings

#: The four article fields, in output order.
ARTICLE_FIELDS = ["journal_name", "publisher_name", "pub_year", "article_categories"]

_TITLE_PATH = '$["title-group"]["article-title"]'
_ABSTRACT_PATH = '$["abstract-group"]["abstract"]'


def parse_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add ``_v`` (the parsed variant) and ``valid`` (a JSON object) to ``docs``.

    The parse sits in a generator so that later filters and projections
    refer to its single output instead of being rewritten into extra parses.
    Objects may repeat a key, whatever the session says.
    """
    with settings(docs.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        parsed = docs.select("*", F.inline(F.array(F.struct(D.parse(F.col(doc_col)).alias("_v")))))
    return parsed.withColumn("valid", D.is_object_text(F.col(doc_col), F.col("_v")))


def document_fields(parsed: DataFrame, only_valid: bool = True, doc_col: str = "doc") -> DataFrame:
    """Project every record column from parsed documents.

    Output keeps the input columns except ``_v`` and adds the four article
    fields, ``authors``, ``titles``, ``abstracts``, ``article_title``,
    ``abstract`` and ``first_title``.  Catalyst drops the ones a caller does
    not select.  With ``only_valid=False`` unreadable rows are kept (their
    record columns are meaningless) together with the ``valid`` flag.
    """
    src = parsed.where(F.col("valid")) if only_valid else parsed
    base = src.select(
        "*",
        D.get(F.col("_v"), "$.journalInfo").alias("_ji"),
        D.get(F.col("_v"), "$.articleInfo").alias("_ai"),
    )
    ji, ai, doc = F.col("_ji"), F.col("_ai"), F.col(doc_col)
    titles = D.get(ai, _TITLE_PATH)
    abstracts = D.get(ai, _ABSTRACT_PATH)
    out = base.select(
        "*",
        D.scalar_field(ji, "journal-name", doc).alias("journal_name"),
        D.scalar_field(ji, "publisher-name", doc).alias("publisher_name"),
        D.scalar_field(ji, "pub-year", doc).alias("pub_year"),
        D.scalar_field(ai, "article-categories", doc).alias("article_categories"),
        D.author_list(D.get(ai, '$["author-group"]')).alias("authors"),
        D.lang_items(titles).alias("titles"),
        D.lang_items(abstracts).alias("abstracts"),
        D.original_text(titles).alias("article_title"),
        D.original_text(abstracts).alias("abstract"),
        D.first_text(titles).alias("first_title"),
    )
    if only_valid:
        return out.drop("_v", "_ji", "_ai", "valid")
    return out.withColumn("_parsed", F.col("_v").isNotNull()).drop("_v", "_ji", "_ai")


def record_columns(recs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add the article fields, ``titles``, ``abstracts`` and ``authors`` of each record's document."""
    found = document_fields(parse_documents(recs, doc_col), only_valid=False, doc_col=doc_col)
    return found.select(*recs.columns, *ARTICLE_FIELDS, "titles", "abstracts", "authors")


def one_per_doc(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one row per ``key``; the store's repeated rows are exact copies.

    ``dropDuplicates`` on the key (rather than ``distinct`` on all columns)
    lets Catalyst prune every column a caller does not select before the
    shuffle, so wide columns such as abstracts are neither computed nor
    moved unless asked for.
    """
    return df.dropDuplicates([key])


def records(docs: DataFrame) -> DataFrame:
    """One typed row per distinct ``doc_id`` whose document is a JSON object."""
    return one_per_doc(
        document_fields(parse_documents(docs)).select(
            "doc_id", *ARTICLE_FIELDS, "titles", "abstracts", "authors",
            "article_title", "abstract", "first_title",
        )
    )


def eligible(recs: DataFrame) -> DataFrame:
    """Records with a non-NULL category and an author group.

    An absent category (``''``) is kept; an explicit JSON null is dropped.
    """
    return recs.where(F.col("article_categories").isNotNull() & F.col("authors").isNotNull())


def quarantine_reason(doc: str = "doc", parsed_ok: F.Column | None = None) -> F.Column:
    """Why a document is unreadable: ``empty``, ``malformed`` or ``not_object``.

    ``parsed_ok`` tells whether the text parsed as JSON; by default it is
    read off the parsed variant ``_v``.
    """
    d = F.col(doc)
    ok = F.col("_v").isNotNull() if parsed_ok is None else parsed_ok
    return (
        F.when(d.isNull() | (ustrip(d) == ""), F.lit("empty"))
        .when(~ok, F.lit("malformed"))
        .otherwise(F.lit("not_object"))
    )


def quarantined(docs: DataFrame) -> DataFrame:
    """One row per distinct ``doc_id`` whose document is not a JSON object."""
    bad = parse_documents(docs).where(~F.col("valid"))
    return one_per_doc(bad.select("doc_id", quarantine_reason().alias("reason"), F.col("doc").alias("raw")))


def scan_flags(docs: DataFrame) -> DataFrame:
    """Per stored row: parse validity, the store ``$oid`` and top-level keys."""
    p = parse_documents(docs)
    v, valid = F.col("_v"), F.col("valid")
    return p.select(
        "doc_id",
        valid.alias("valid"),
        F.when(valid, F.try_variant_get(v, '$["_id"]["$oid"]', "string")).alias("oid"),
        (valid & D.get(v, "$.journalInfo").isNotNull()).alias("has_journal"),
        (valid & D.get(v, "$.articleInfo").isNotNull()).alias("has_article"),
    )


def document_count(docs: DataFrame) -> DataFrame:
    """Stored rows, distinct ``doc_id`` and distinct ``doc_id`` with a JSON object."""
    p = parse_documents(docs).select("doc_id", "valid")
    return p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("doc_id").alias("documents"),
        F.count_distinct(F.when(F.col("valid"), F.col("doc_id"))).alias("valid_documents"),
    )


def content_copies(docs: DataFrame) -> DataFrame:
    """Group documents holding the same article under different store ids.

    Content identity is the canonical JSON of the document without its
    top-level ``_id``: the variant encoding sorts object keys and drops
    insignificant white space, so ``to_json`` of it is canonical.  Groups are
    keyed by a SHA-256 of that text, so the shuffle moves 32 bytes per row.

    One article may be stored a very large number of times, so the distinct
    counts are done in two steps: ``(content, doc_id)`` and ``(content,
    keyword)`` pairs are de-duplicated first (shuffles keyed by the pair,
    which spread a hot article over many tasks), then counted per content
    with map-side combine.
    """
    p = parse_documents(docs.select("doc_id", "keyword", "doc")).where(F.col("valid"))
    body = F.map_filter(
        F.try_variant_get(F.col("_v"), "$", "map<string,variant>"), lambda k, _: k != "_id"
    )
    keyed = p.select("doc_id", "keyword", F.sha2(F.to_json(body), 256).alias("_content"))
    ids = keyed.select("_content", "doc_id").distinct().groupBy("_content").agg(
        F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("copies")
    )
    kws = keyed.where(F.col("keyword").isNotNull()).select("_content", "keyword").distinct().groupBy("_content").agg(
        F.count(F.lit(1)).alias("keywords")
    )
    return ids.join(kws, "_content", "left").select(
        "first_doc_id", "copies", F.coalesce(F.col("keywords"), F.lit(0)).alias("keywords")
    )
