"""Crawls: search every keyword, fetch the pages their totals announce, keep the log and the records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import harvest as H
from quire.plans.harvest import PAGES, TERMS, read_page_status, write_harvest
from quire.session import path_exists, work_dir
from quire.sources.fetch import Transport, fetch_pages
from quire.sources.tables import read_table

#: Answers requests (crawl_id, keyword, page) with the same rows plus ``status, body, error``.
Service = Callable[[DataFrame], DataFrame]


def live_service(transport: Callable[[], Transport], base: str, key: str, partitions: int = 8, size: int = H.PAGE_SIZE) -> Service:
    """A search service behind URLs; at most ``partitions`` requests run at once, and neither URL nor key is kept."""

    def fetch(requests: DataFrame) -> DataFrame:
        url = H.search_url(base, key, F.col("keyword"), F.col("page"), size)
        return fetch_pages(requests.withColumn("url", url), transport, partitions)

    return fetch


def recorded_service(pages: DataFrame) -> Service:
    """Answers from a page log instead of the network.

    A page's first successful fetch of any crawl answers, without one its first
    fetch; a page that was never fetched has no status.
    """
    first = F.min(F.struct((~F.col("status").eqNullSafe(200)).alias("failed"), "fetch_id")).alias("first")
    replies = H.page_log(pages).groupBy("keyword", "page").agg(first).select("keyword", "page", "first.fetch_id")
    return lambda requests: requests.join(replies, ["keyword", "page"], "left").join(
        pages.select("fetch_id", "status", "body", "error"), "fetch_id", "left"
    ).drop("fetch_id")


def start_crawl(keywords: DataFrame, service: Service, log: str, out: str, store: str, store_format: str = "parquet") -> DataFrame:
    """Search every distinct ``keyword`` in a new crawl and store what is found.

    Page 1 of all keywords comes first; its totals say which pages follow, and
    these are fetched together.  Every reply is appended to the page log at
    ``log``, which need not exist yet, under a crawl id that it does not hold.  The
    records up to each keyword's first failed page go to the document store at
    ``store``, and the run's page-status and record tables to ``out``.  A crawl that
    stops half-way can go on with :func:`quire.plans.harvest.resume_crawl`.

    Returns a row for each page up to the last one planned, or the first that
    failed: ``keyword, page, status, records`` (how many were stored from it).
    """
    spark = keywords.sparkSession
    crawl, last = 1, 0
    if path_exists(spark, log):
        known = spark.read.parquet(log).agg(F.max("crawl_id"), F.max("fetch_id")).first()
        crawl, last = (known[0] or 0) + 1, known[1] or 0

    def fetch(requests: DataFrame, last: int) -> DataFrame:
        service(requests).select(
            (F.lit(last + 1) + F.monotonically_increasing_id()).alias("fetch_id"), "crawl_id", "keyword",
            F.col("page").cast("int").alias("page"), F.col("status").cast("int").alias("status"),
            F.current_timestamp().alias("fetched_at"), "body", "error",
        ).write.mode("append").parquet(log)
        return spark.read.parquet(log).where(F.col("crawl_id") == crawl)

    first = keywords.select(F.lit(crawl).cast("long").alias("crawl_id"), "keyword", F.lit(1).alias("page")).distinct()
    pages = fetch(first, last)
    pages = fetch(H.page_plan(pages).select(*H.PAGE), pages.agg(F.max("fetch_id")).first()[0] or last)
    status = read_page_status(spark, write_harvest(pages, out, store, store_format))
    kept = status.where("accepted").select("keyword", "page", "status", F.coalesce("record_count", F.lit(0)).alias("records"))
    failed = status.where("NOT counted").groupBy("keyword").agg(F.min(F.struct("page", "status")).alias("end"))
    return kept.unionByName(failed.select("keyword", "end.*", F.lit(0).alias("records")))


def recorded_crawl(spark: SparkSession, root: str) -> DataFrame:
    """A first crawl of the search terms, answered from the recorded page log."""
    base = work_dir(spark, "crawl")
    service = recorded_service(read_table(spark, root, PAGES))
    return start_crawl(read_table(spark, root, TERMS), service, f"{base}/log", f"{base}/run", f"{base}/store")
