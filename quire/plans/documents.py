"""Jobs and queries over the article document store (``article_docs``).

Each query function takes ``(spark, root)``, where ``root`` is a folder
holding the tables as ``<name>.parquet``, and returns a DataFrame.  The job
functions take explicit input and output locations and write their tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quire.functions import documents as D
from quire.operators import extract as X
from quire.operators import records as R
from quire.session import work_dir, write_parts
from quire.sources.store import copy_documents
from quire.sources.tables import read_table

DOCS = "article_docs"


def store_rows(spark: SparkSession, root: str) -> DataFrame:
    """The document store rows a job reads: id, keyword and document text."""
    return read_table(spark, root, DOCS).select("doc_id", "keyword", "doc")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return R.records(store_rows(spark, root))


def record_fields(spark: SparkSession, root: str) -> DataFrame:
    """Journal, publisher, year and category of every stored article."""
    return _records(spark, root).select("doc_id", *R.ARTICLE_FIELDS)


def normalize_authors(spark: SparkSession, root: str) -> DataFrame:
    """The polymorphic author value of every stored article as an ordered array."""
    return _records(spark, root).select("doc_id", "authors")


def eligible_records(spark: SparkSession, root: str) -> DataFrame:
    """Articles with a non-NULL category and an author group."""
    return R.eligible(_records(spark, root)).select("doc_id", "article_categories", "authors")


def author_name(spark: SparkSession, root: str) -> DataFrame:
    """The person's name split off every raw author string."""
    raw = X.raw_authors(_records(spark, root))
    return X.split_author(raw).select("doc_id", "author_pos", "raw", "author")


def author_affiliation(spark: SparkSession, root: str) -> DataFrame:
    """The bracketed affiliation of every raw author string."""
    raw = X.raw_authors(_records(spark, root))
    return X.split_author(raw).select("doc_id", "author_pos", "raw", "affiliation")


def author_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per author of each eligible article, article fields repeated."""
    return X.author_rows(_records(spark, root))


def original_title(spark: SparkSession, root: str) -> DataFrame:
    """The original-language title of every stored article (NULL if none)."""
    return _records(spark, root).select("doc_id", "article_title")


def original_abstract(spark: SparkSession, root: str) -> DataFrame:
    """The original-language abstract of every stored article (NULL if none)."""
    return _records(spark, root).select("doc_id", "abstract")


def first_title(spark: SparkSession, root: str) -> DataFrame:
    """The first title of every stored article in any language, ``''`` by default."""
    return _records(spark, root).select("doc_id", "first_title")


def paper_rows(spark: SparkSession, root: str) -> DataFrame:
    """Eligible articles with an original title and abstract, authors unsplit."""
    return X.paper_rows(_records(spark, root))


def paper_author_rows(spark: SparkSession, root: str) -> DataFrame:
    """Paper rows exploded by author with name and affiliation split."""
    return X.paper_author_rows(X.paper_rows(_records(spark, root)))


def complete_records(spark: SparkSession, root: str) -> DataFrame:
    """Author rows of articles whose every author row is fully filled."""
    return X.complete_records(X.author_rows(_records(spark, root)))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row with its parse validity, store id and top-level keys."""
    return R.scan_flags(store_rows(spark, root))


def document_count(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows, distinct documents and distinct readable documents."""
    return R.document_count(store_rows(spark, root))


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """Articles stored more than once under different ids, with copy and keyword counts."""
    return R.content_copies(store_rows(spark, root))


# --------------------------------------------------------------------------
# Jobs that write tables


@dataclass
class ScanReport:
    """What a document-store job scanned."""

    rows: int
    unreadable: int
    output: str


def _observed(docs: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach scan counters computed while the job's own write runs."""
    obs = Observation(name)
    parsed = R.parse_documents(docs)
    counted = parsed.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).alias("unreadable"),
    )
    return counted, obs


def write_author_table(docs: DataFrame, out: str, mode: str = "errorifexists") -> ScanReport:
    """Author-extraction job: documents -> author rows without NULLs -> Parquet.

    Counts the stored rows scanned and those that are not JSON objects during
    the write itself.  A NULL article field never aborts the job: such rows
    are dropped with the other NULLs.  By default the write fails if ``out``
    exists; ``mode="overwrite"`` replaces a previous run there.
    """
    parsed, obs = _observed(docs, "author_table_scan")
    recs = R.one_per_doc(R.document_fields(parsed))
    table = X.drop_null_rows(X.author_rows(recs))
    table.write.mode(mode).parquet(out)
    m = obs.get
    return ScanReport(int(m["rows"]), int(m["unreadable"] or 0), out)


def write_paper_table(docs: DataFrame, out: str, author_out: str | None = None, mode: str = "errorifexists") -> ScanReport:
    """Paper-extraction job: documents -> paper rows -> Parquet.

    With ``author_out``, the paper rows exploded by author are written beside
    it, read back from the written paper table.  ``mode`` as for
    :func:`write_author_table`.
    """
    parsed, obs = _observed(docs, "paper_table_scan")
    papers = X.paper_rows(R.one_per_doc(R.document_fields(parsed)))
    papers.write.mode(mode).parquet(out)
    m = obs.get
    if author_out:
        spark = docs.sparkSession
        X.paper_author_rows(spark.read.parquet(out)).write.mode(mode).parquet(author_out)
    return ScanReport(int(m["rows"]), int(m["unreadable"] or 0), out)


def write_records_table(docs: DataFrame, out: str, mode: str = "errorifexists") -> ScanReport:
    """Normalise every document into a typed record row; quarantine the rest.

    One scan and one parse feed both tables: readable documents become
    record rows, the others quarantine rows with their reason and raw text,
    and the combined rows are written once, partitioned by ``status``, to
    ``<out>/status=record`` and ``<out>/status=quarantine``.  ``mode`` as
    for :func:`write_author_table`.
    """
    parsed, obs = _observed(docs, "records_table_scan")
    fields = R.document_fields(parsed, only_valid=False)
    ok = F.col("valid")
    record_cols = [*R.ARTICLE_FIELDS, "titles", "abstracts", "authors"]
    both = R.one_per_doc(fields.select(
        "doc_id",
        *[F.when(ok, F.col(c)).alias(c) for c in record_cols],
        F.when(~ok, R.quarantine_reason(parsed_ok=F.col("_parsed"))).alias("reason"),
        F.when(~ok, F.col("doc")).alias("raw"),
        F.when(ok, F.lit("record")).otherwise(F.lit("quarantine")).alias("status"),
    ))
    write_parts(both, out, "status", ("record", "quarantine"), mode)
    m = obs.get
    return ScanReport(int(m["rows"]), int(m["unreadable"] or 0), out)


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """The record rows written by :func:`write_records_table`."""
    return spark.read.parquet(f"{out}/status=record").select(
        "doc_id", *R.ARTICLE_FIELDS, "titles", "abstracts", "authors"
    )


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined documents written by :func:`write_records_table`."""
    return spark.read.parquet(f"{out}/status=quarantine").select("doc_id", "reason", "raw")


def author_table(spark: SparkSession, root: str) -> DataFrame:
    """Whole author-extraction job; returns the written author table."""
    out = work_dir(spark, "author_table")
    write_author_table(store_rows(spark, root), out)
    return spark.read.parquet(out)


def paper_table(spark: SparkSession, root: str) -> DataFrame:
    """Whole paper-extraction job; returns the written paper table."""
    base = work_dir(spark, "paper_table")
    write_paper_table(store_rows(spark, root), f"{base}/papers", f"{base}/paper_authors")
    return spark.read.parquet(f"{base}/papers")


def records_table(spark: SparkSession, root: str) -> DataFrame:
    """Every readable document as one typed record row; returns the written table."""
    out = work_dir(spark, "records_table")
    write_records_table(store_rows(spark, root), out)
    return read_records(spark, out)


def distinct_articles(spark: SparkSession, root: str) -> DataFrame:
    """Record rows of the store with each article once; returns the written table.

    Of documents with the same article id, the one with the smallest ``doc_id``
    counts; a document without such an id is an article of its own.
    """
    base = work_dir(spark, "articles")
    parsed = R.parse_documents(store_rows(spark, root)).withColumn("article_id", D.article_id(F.col("_v")))
    R.one_per_doc(R.document_fields(parsed)).drop("keyword", "doc").write.parquet(base)
    found = spark.read.parquet(base)
    named = found.where("article_id IS NOT NULL").select("doc_id", "article_id")
    first = named.groupBy("article_id").agg(F.min("doc_id").alias("first"))
    later = named.join(first, "article_id").where("doc_id > first").select("doc_id")
    return found.join(later, "doc_id", "left_anti")


def quarantine_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents that are not JSON objects, with the reason; written to its own table."""
    out = work_dir(spark, "records_table")
    write_records_table(store_rows(spark, root), out)
    return read_quarantine(spark, out)


def copied_documents(spark: SparkSession, root: str, fmt: str = "orc") -> DataFrame:
    """The document table copied into a store of another format and read back."""
    return copy_documents(read_table(spark, root, DOCS), work_dir(spark, "copied_documents"), fmt)
