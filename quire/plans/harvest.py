"""Harvest jobs and queries over the recorded page log (``api_pages``).

The harvest job replays a crawl's log: it keeps the pages fetched before
each keyword's first failure, parses every usable body once against the
declared record schema, appends the records to the document store and
writes a per-page status table.  The request URL and its API key are never
stored: the log keeps keyword and page, which identify a request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import pages as P
from quire.operators import extract as X
from quire.operators import harvest as H
from quire.operators import records as R
from quire.operators import upsert as U
from quire.operators.changes import crawl_changes as compare_crawls
from quire.session import small_batches, work_dir, write_parts
from quire.sources.store import append_documents, scan_documents
from quire.sources.tables import read_table

PAGES = "api_pages"
TERMS = "search_terms"

#: Placeholder endpoint and key for the request-URL queries; real callers
#: pass their own.
DEFAULT_BASE = "https://api.example.org/search"
DEFAULT_KEY = "KEY"

REPLAY_COLUMNS = [
    "record_id", "crawl_id", "keyword", "page", "position",
    "journal_name", "publisher_name", "pub_year", "article_categories", "authors",
]


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAGES)


@dataclass
class HarvestOutput:
    """Where a harvest run put its tables."""

    page_status: str
    records: str
    store: str


PAGE_STATUS_COLUMNS = [
    "fetch_id", "crawl_id", "keyword", "page", "status", "fetched_at", "error",
    "counted", "accepted", "parsed", "total", "record_count", "corrupt_record",
]
RECORD_COLUMNS = [
    "record_id", "crawl_id", "keyword", "page", "position", "fetch_id", "fetched_at",
    "journal_name", "publisher_name", "pub_year", "article_categories", "titles", "abstracts", "authors", "doc",
]


def write_harvest(pages: DataFrame, out: str, store: str, store_format: str = "parquet", mode: str = "errorifexists") -> HarvestOutput:
    """Replay the page log into the document store, in one pass over the bodies.

    Acceptance is decided on page metadata.  Every status-200 body is parsed
    once, where it is read, and joined to the decisions by ``fetch_id``; each
    fetch becomes one page-status row (status, error, counted and accepted
    flags, parse result, the raw body when it is unusable) plus, when its
    page is accepted, one row per record with the typed fields and the
    record as a store document.  Both kinds are written by one job to
    ``<out>/kind=page`` and ``<out>/kind=record``; the records are then
    appended to the store.  ``mode`` applies to ``out``: by default the run
    fails rather than touch existing output; ``"overwrite"`` replaces a
    previous run.  The store is only ever appended to.
    """
    spark = pages.sparkSession
    counted_ids = H.counted_fetches(pages).select("fetch_id", F.lit(True).alias("_counted"))
    accepted_ids = H.accepted_pages(pages).select("fetch_id", F.lit(True).alias("_accepted"))
    flags = counted_ids.join(accepted_ids, "fetch_id", "left")
    ok = F.col("status") == 200
    facts = ["fetch_id", "crawl_id", "keyword", "page", "status", "fetched_at", "error"]
    parsed = pages.select(*facts, "body", P.parse_page(F.when(ok, F.col("body"))).alias("_p"))
    usable = F.col("_p.usable")
    compact = parsed.select(
        *facts, F.when(ok, usable).alias("parsed"), F.when(usable, P.integer_text(F.col("_p.total"))).alias("total"),
        F.when(usable, F.col("_p.records.doc")).alias("_docs"), F.when(ok & ~usable, F.col("body")).alias("corrupt_record"),
    )
    none = F.array().cast("array<string>")
    staged = compact.join(flags, "fetch_id", "left").select(
        *compact.drop("_docs").columns,
        F.coalesce("_counted", F.lit(False)).alias("counted"), F.coalesce("_accepted", F.lit(False)).alias("accepted"),
        F.size("_docs").alias("record_count"),
        # position 0 stands for the page itself, 1.. for its records
        F.posexplode(F.concat(
            F.array(F.lit(None).cast("string")), F.when(F.col("_accepted"), F.coalesce("_docs", none)).otherwise(none),
        )).alias("_pos", "doc"),
    )
    is_page = F.col("_pos") == 0
    position = (F.col("_pos") - 1).cast("int")
    rows = R.record_columns(staged).select(
        F.when(is_page, F.lit("page")).otherwise(F.lit("record")).alias("kind"),
        *[F.when(is_page, F.col(c)).alias(c) for c in ("status", "error", "counted", "accepted", "parsed", "total", "record_count", "corrupt_record")],
        "fetch_id", "crawl_id", "keyword", "page", "fetched_at",
        F.when(~is_page, H.record_id(F.col("crawl_id"), F.col("keyword"), F.col("page"), position)).alias("record_id"),
        F.when(~is_page, position).alias("position"),
        *[F.when(~is_page, F.col(c)).alias(c) for c in (*R.ARTICLE_FIELDS, "titles", "abstracts", "authors")], "doc",
    )
    with small_batches(spark):
        write_parts(rows, out, "kind", ("page", "record"), mode)
    status_path, records_path = f"{out}/kind=page", f"{out}/kind=record"
    stored = spark.read.parquet(records_path).select(
        F.col("record_id").alias("id"), "keyword", "page", "position", "fetched_at",
        F.current_timestamp().alias("stored_at"), "doc",
    )
    append_documents(stored, store, store_format)
    return HarvestOutput(status_path, records_path, store)


def read_page_status(spark: SparkSession, out: HarvestOutput) -> DataFrame:
    return spark.read.parquet(out.page_status).select(*PAGE_STATUS_COLUMNS)


def read_records(spark: SparkSession, out: HarvestOutput) -> DataFrame:
    return spark.read.parquet(out.records).select(*RECORD_COLUMNS)


def harvest_replay(spark: SparkSession, root: str) -> DataFrame:
    """Whole harvest over the page log; returns the records stored by the run."""
    base = work_dir(spark, "harvest")
    out = write_harvest(_pages(spark, root), f"{base}/run", f"{base}/store")
    return read_records(spark, out).select(*REPLAY_COLUMNS)


def harvested(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of accepted pages, computed without writing anything."""
    return H.harvested_records(_pages(spark, root))


def xml_records_table(spark: SparkSession, root: str) -> DataFrame:
    """Records of accepted pages as typed record rows; written as Parquet."""
    cols = ["record_id", "journal_name", "publisher_name", "pub_year", "article_categories", "titles", "abstracts", "authors"]
    out = work_dir(spark, "xml_records")
    with small_batches(spark):
        harvested(spark, root).select(*cols).write.parquet(out)
    return spark.read.parquet(out)


def page_author_rows(spark: SparkSession, root: str) -> DataFrame:
    """Response pages straight to author rows without NULLs, keyed by record_id."""
    recs = harvested(spark, root)
    rows = X.author_rows(recs, key="record_id")
    return X.drop_null_rows(rows)


def accepted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages fetched before the first failure of their crawl and keyword."""
    return H.accepted_pages(_pages(spark, root))


def page_plan(spark: SparkSession, root: str) -> DataFrame:
    """Further pages to request per crawl and keyword, from the page-1 totals."""
    return H.page_plan(_pages(spark, root))


def parse_responses(spark: SparkSession, root: str) -> DataFrame:
    """Parse result of every successful response: flag, total, record count, corrupt body."""
    return H.parse_responses(_pages(spark, root))


def explode_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record element of every usable successful response."""
    return H.explode_records(_pages(spark, root))


def harvest_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Reported totals against pages and records actually harvested."""
    return H.coverage(_pages(spark, root))


def corrupt_pages(spark: SparkSession, root: str) -> DataFrame:
    """Successful responses with unusable bodies; written with their raw body."""
    out = work_dir(spark, "corrupt_pages")
    H.corrupt_pages(_pages(spark, root)).write.parquet(out)
    return spark.read.parquet(out).select("fetch_id", "crawl_id", "keyword", "page", "reason")


def harvest_resume(spark: SparkSession, root: str) -> DataFrame:
    """Pages each crawl still has to fetch, skipping pages already logged."""
    return H.resume_plan(_pages(spark, root), read_table(spark, root, TERMS))


def element_count(doc: F.Column, path: str) -> F.Column:
    """How many elements a stored document holds at ``path``: a list's length, one for a single value (null included), zero when absent."""
    v = F.try_variant_get(F.try_parse_json(doc), path, "variant")
    items = F.try_variant_get(v, "$", "array<variant>")
    return F.when(v.isNull(), F.lit(0)).when(items.isNotNull(), F.size(items)).otherwise(F.lit(1)).cast("int")


def append_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Harvested records appended to an empty store, read back with author counts."""
    base = work_dir(spark, "append_documents")
    recs = H.harvested_records(_pages(spark, root)).select(
        F.col("record_id").alias("id"), "doc"
    )
    with small_batches(spark):
        append_documents(recs, f"{base}/store", "parquet")
    back = scan_documents(spark, f"{base}/store", "parquet")
    return back.select(
        F.col("id").alias("record_id"),
        element_count(F.col("doc"), '$.articleInfo["author-group"].author').alias("n_authors"),
    )


def whole_records(spark: SparkSession, root: str) -> DataFrame:
    """Harvested records stored whole and read back: a row for each of their elements and attributes, at any depth."""
    base = work_dir(spark, "whole_records")
    with small_batches(spark):
        append_documents(H.accepted_records(_pages(spark, root)).select("record_id", "rec.doc"), f"{base}/store", id_col="record_id")
    return P.record_elements(scan_documents(spark, f"{base}/store")).withColumnRenamed("id", "record_id")


def crawl_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which articles are new, gone or changed in each crawl of a keyword, against the crawl before."""
    return compare_crawls(_pages(spark, root), work_dir(spark, "crawl_changes"))


def keyword_requests(spark: SparkSession, root: str, base: str = DEFAULT_BASE, key: str = DEFAULT_KEY) -> DataFrame:
    """One page-1 search URL per search term, blank and repeated terms included."""
    terms = read_table(spark, root, TERMS)
    return terms.select(
        "term_id", "keyword", F.lit(1).alias("page"),
        H.search_url(base, key, F.col("keyword"), F.lit(1)).alias("url"),
    )


def page_requests(spark: SparkSession, root: str, base: str = DEFAULT_BASE, key: str = DEFAULT_KEY) -> DataFrame:
    """Second fetch round: one search URL per planned further page."""
    plan = H.page_plan(_pages(spark, root))
    return plan.select(*H.PAGE, H.search_url(base, key, F.col("keyword"), F.col("page")).alias("url"))


def store_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The search-term list stored as documents ``{"item": keyword}``, read back."""
    base = work_dir(spark, "store_keywords")
    terms = read_table(spark, root, TERMS)
    docs = terms.select(F.col("term_id").alias("id"), F.to_json(F.struct(F.col("keyword").alias("item"))).alias("doc"))
    append_documents(docs, f"{base}/store", "parquet")
    back = scan_documents(spark, f"{base}/store", "parquet")
    return back.select(
        F.col("id").cast("bigint").alias("term_id"),
        F.try_variant_get(F.try_parse_json("doc"), "$.item", "string").alias("item"),
    )


def upsert_candidates(pages: DataFrame) -> DataFrame:
    """Harvested records with the counted fetch of their page, for a keyed merge."""
    recs = H.accepted_records(pages, whole=False)
    return recs.select(*U.KEY, "record_id", "crawl_id", "fetch_id", F.col("page_fetched_at").alias("fetched_at"))


def harvest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every harvested record into an empty current table keyed by keyword, page and position."""
    base = work_dir(spark, "harvest_upsert")
    U.merge(upsert_candidates(_pages(spark, root)), f"{base}/current")
    return U.read_current(spark, f"{base}/current")


def page_status(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch of the page log with its status, error, counted and accepted flags and parse result.

    The audit table of a harvest run: why a keyword stopped, which bodies
    were unusable, and which fetch each page was counted from.
    """
    pages = _pages(spark, root)
    parsed = H.parsed_bodies(pages).select(
        "fetch_id", "parsed", "total", F.when(F.col("parsed"), F.size("records")).alias("record_count")
    )
    counted = H.counted_fetches(pages).select("fetch_id", F.lit(True).alias("_counted"))
    accepted = H.accepted_pages(pages).select("fetch_id", F.lit(True).alias("_accepted"))
    log = H.page_log(pages).join(pages.select("fetch_id", "error"), "fetch_id")
    return (
        log.join(counted, "fetch_id", "left").join(accepted, "fetch_id", "left").join(parsed, "fetch_id", "left")
        .select(
            "fetch_id", "crawl_id", "keyword", "page", "status", "fetched_at", "error",
            F.coalesce("_counted", F.lit(False)).alias("counted"),
            F.coalesce("_accepted", F.lit(False)).alias("accepted"),
            "parsed", "total", "record_count",
        )
    )


def keyword_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per keyword over all crawls: fetches, failed share, records harvested and distinct articles.

    Shows which search terms return little or fail often and need another
    crawl.  Articles are told apart by their ``article-id`` attribute.
    """
    pages = _pages(spark, root)
    log = H.page_log(pages)
    fetches = log.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.avg(F.when(F.coalesce(F.col("status"), F.lit(0)) == 200, 0.0).otherwise(1.0)).alias("failed_share"),
    )
    recs = H.accepted_records(pages, whole=False).select(
        "keyword", F.col("rec.article_id").alias("article_id")
    )
    found = recs.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("article_id").alias("articles"),
    )
    return fetches.join(found, "keyword", "left").select(
        "keyword", "fetches", "failed_share",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("articles", F.lit(0)).alias("articles"),
    )


def resume_crawl(
    spark: SparkSession,
    log_path: str,
    keywords: DataFrame,
    transport_factory,
    base: str,
    key: str,
    partitions: int = 8,
) -> DataFrame:
    """Fetch the pages a stopped crawl still needs and append them to its log.

    The plan comes from the log itself (:func:`quire.operators.harvest.resume_plan`),
    so pages already logged are never fetched again.  New rows get fetch ids
    above the log's largest and the current time; the fetched rows are
    appended to ``log_path`` and returned.  The request URL (with its key)
    is not stored.
    """
    from quire.sources.fetch import fetch_pages

    log = spark.read.parquet(log_path)
    plan = H.resume_plan(log, keywords).persist()
    try:
        start = log.agg(F.max("fetch_id")).first()[0] or 0
        requests = plan.select(*H.PAGE, H.search_url(base, key, F.col("keyword"), F.col("page")).alias("url"))
        fetched = fetch_pages(requests, transport_factory, partitions)
        rows = fetched.select(
            (F.lit(start + 1) + F.monotonically_increasing_id()).alias("fetch_id"),
            "crawl_id", "keyword", F.col("page").cast("int").alias("page"), "status",
            F.current_timestamp().alias("fetched_at"), "body", "error",
        )
        rows.write.mode("append").parquet(log_path)
    finally:
        plan.unpersist()
    return spark.read.parquet(log_path).where(F.col("fetch_id") > start)
