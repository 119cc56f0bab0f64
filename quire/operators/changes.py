"""What changed from one crawl of a keyword to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators import harvest as H
from quire.session import small_batches

GROUP = H.GROUP


def crawl_steps(coverage: DataFrame, accepted: DataFrame, unusable: DataFrame) -> DataFrame:
    """Each keyword's whole crawls in order: ``crawl_id, keyword, previous_crawl_id``.

    A crawl is whole when its coverage is complete and none of its accepted pages
    is ``unusable`` (by ``fetch_id``).  They are ordered by the time of page 1.
    """
    broken = accepted.join(unusable, "fetch_id", "left_semi").select(*GROUP).distinct()
    whole = coverage.where("complete").select(*GROUP).join(broken, GROUP, "left_anti")
    started = accepted.where("page = 1").select(*GROUP, "fetched_at")
    order = Window.partitionBy("keyword").orderBy("fetched_at", "crawl_id")  # a row for each crawl
    return whole.join(started, GROUP).select(*GROUP, F.lag("crawl_id").over(order).alias("previous_crawl_id"))


def article_changes(articles: DataFrame, steps: DataFrame) -> DataFrame:
    """Compare the ``articles`` (crawl_id, keyword, article_id, content) of each crawl with those of the one before.

    ``change`` is ``new``, ``gone`` or ``changed``; articles with the same content
    give no row.
    """
    key = [*GROUP, "article_id"]
    now = articles.join(steps, GROUP).select(*key, F.col("content").alias("now"))
    earlier = steps.where("previous_crawl_id IS NOT NULL").select("keyword", F.col("previous_crawl_id").alias("crawl_id"), F.col("crawl_id").alias("later"))
    before = articles.join(earlier, GROUP).select(F.col("later").alias("crawl_id"), "keyword", "article_id", F.col("content").alias("before"))
    change = F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "gone").when(F.col("now") != F.col("before"), "changed")
    found = now.join(before, key, "full").select(*key, change.alias("change")).where("change IS NOT NULL")
    return found.join(steps, GROUP).select(*GROUP, "article_id", "previous_crawl_id", "change")


def crawl_changes(pages: DataFrame, work: str) -> DataFrame:
    """New, gone and changed articles of every whole crawl in a page log.

    Articles are told apart by their id; of several records with one id, the first
    in page order stands for it.  ``work`` is an unused folder for a digest of each
    record, so that bodies are read once.
    """
    accepted = H.accepted_pages(pages)
    digests = F.transform("records", lambda r: F.struct(r["article_id"].alias("article_id"), F.sha2(r["doc"], 256).alias("content")))
    with small_batches(pages.sparkSession):
        H.parsed_bodies(pages, whole=True).select("fetch_id", *H.PAGE, "parsed", "total", digests.alias("records")).write.parquet(work)
    parsed = pages.sparkSession.read.parquet(work)
    steps = crawl_steps(H.coverage(pages, parsed=parsed), accepted, parsed.where("NOT parsed").select("fetch_id"))
    records = parsed.join(accepted.select("fetch_id"), "fetch_id", "left_semi").select(*H.PAGE, F.posexplode("records").alias("position", "record"))
    articles = records.where("record.article_id IS NOT NULL").groupBy(*GROUP, F.col("record.article_id").alias("article_id")).agg(
        F.min_by("record.content", F.struct("page", "position")).alias("content")
    )
    return article_changes(articles, steps)
