"""The page log of a crawl -> accepted pages, page plans and records.

A crawl walks its keywords in order and fetches result pages from 1.  A
page is ``(crawl_id, keyword, page)``; its *counted fetch* is its status-200
row with the smallest ``fetch_id`` (a page without one failed, a NULL status
fails).  A page is *accepted* when it and every lower page of its crawl and
keyword have counted fetches, so the first failed or missing page ends the
keyword.

Scale notes.  Response bodies are by far the largest column, so every
decision about pages is made on the narrow metadata (ids, keyword, page,
status) and bodies are never shuffled: they are parsed where they are read,
and only the compact parsed records move.  Acceptance is computed with
joins and map-side-combined aggregates keyed by page, instead of a window
over ``(crawl_id, keyword)``, because one keyword may hold a large share of
all pages and a window would sort that whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import pages as P
from quire.functions.text import percent_encode
from quire.operators import records as R

GROUP = ["crawl_id", "keyword"]
PAGE = ["crawl_id", "keyword", "page"]

#: Records per result page requested from the service.
PAGE_SIZE = 100

#: Pages of a keyword that are joined or planned together.
PAGE_BLOCK = 1000

#: The page column's largest value; a hit total beyond it cannot be planned.
MAX_PAGE = 2**31 - 1


def page_log(pages: DataFrame) -> DataFrame:
    """The page log without bodies: what acceptance and planning need."""
    return pages.select("fetch_id", "crawl_id", "keyword", "page", "status", "fetched_at")


def counted_fetches(pages: DataFrame) -> DataFrame:
    """Per page, its counted fetch: the status-200 row with the smallest ``fetch_id``.

    Output ``crawl_id, keyword, page, fetch_id, fetched_at``; pages without
    one are absent.  The aggregate combines map-side, so repeated fetches
    are reduced before the shuffle.
    """
    ok = page_log(pages).where(F.col("status") == 200)
    return ok.groupBy(*PAGE).agg(
        F.min("fetch_id").alias("fetch_id"),
        F.min_by("fetched_at", "fetch_id").alias("fetched_at"),
    )


def acceptance_limits(pages: DataFrame) -> DataFrame:
    """Per crawl and keyword whose page 1 is counted: ``_last_ok``, its last accepted page.

    ``S`` is the set of pages with a counted fetch.  A page ``p`` of ``S``
    ends a run when ``p + 1`` is not in ``S`` (an anti-join keyed by page).
    The first run of a keyword ends at its smallest run end; the run counts
    only when it starts at page 1.  One row per crawl and keyword.
    """
    counted = counted_fetches(pages).where(F.col("page") >= 1).select(*PAGE)
    successors = counted.select(*GROUP, (F.col("page") - 1).alias("page"))
    run_ends = counted.join(successors, PAGE, "left_anti")
    first_run = run_ends.groupBy(*GROUP).agg(F.min("page").alias("_last_ok"))
    starts_at_one = counted.where(F.col("page") == 1).select(*GROUP)
    return first_run.join(starts_at_one, GROUP, "left_semi")


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched before the first failure of their crawl and keyword.

    Output as :func:`counted_fetches`, one row per accepted page.  Each
    keyword's limit is written out for every block of pages up to it and the
    join is by block, so a keyword holding most pages is spread over many tasks.
    """
    block = lambda page: F.floor(page / F.lit(PAGE_BLOCK))
    limits = acceptance_limits(pages).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), block(F.col("_last_ok")))).alias("_block")
    )
    counted = counted_fetches(pages).where(F.col("page") >= 1).withColumn("_block", block(F.col("page")))
    return counted.join(limits, [*GROUP, "_block"]).where(F.col("page") <= F.col("_last_ok")).drop("_last_ok", "_block")


def parsed_bodies(pages: DataFrame, whole: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Status-200 rows with their body parsed once.

    Output ``fetch_id, crawl_id, keyword, page, body, parsed, total, records``
    plus the ``carry`` columns: ``parsed`` tells whether the body is usable
    XML, ``total`` the hit total (NULL unless an integer) and ``records``
    the article id and, if ``whole``, the document of each record (NULL unless
    parsed).
    """
    keep = ["fetch_id", "crawl_id", "keyword", "page", *carry, "body"]
    parsed = pages.where(F.col("status") == 200).select(*keep, P.parse_page(F.col("body"), whole).alias("_p"))
    usable = F.col("_p.usable")
    return parsed.select(
        *keep, usable.alias("parsed"),
        F.when(usable, P.integer_text(F.col("_p.total"))).alias("total"),
        F.when(usable, F.col("_p.records")).alias("records"),
    )


def page_records(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per record element of each usable body, ``position`` from 0."""
    return parsed.where(F.col("parsed")).select(
        "fetch_id", "crawl_id", "keyword", "page", *carry, F.posexplode("records").alias("position", "rec")
    )


def record_id(crawl: Column, keyword: Column, page: Column, position: Column) -> Column:
    """``crawl_id/keyword/page/position``: where a harvested record was found."""
    return F.concat_ws("/", crawl.cast("string"), keyword, page.cast("string"), position.cast("string"))


def accepted_records(pages: DataFrame, whole: bool = True) -> DataFrame:
    """Records found on accepted pages, with their ``record_id``.

    Each body is parsed where it is read and goes no further; its records are
    joined to the accepted pages by ``fetch_id``, a unique key.
    """
    parsed = parsed_bodies(pages, whole, carry=("fetched_at",)).where("parsed").select(
        "fetch_id", "crawl_id", "keyword", "page", "fetched_at", "parsed", "records"
    )
    kept = parsed.join(accepted_pages(pages).select("fetch_id"), "fetch_id", "left_semi")
    recs = page_records(kept, carry=("fetched_at",))
    return recs.select(
        record_id(F.col("crawl_id"), F.col("keyword"), F.col("page"), F.col("position")).alias("record_id"),
        "crawl_id", "keyword", "page", "position", "fetch_id", F.col("fetched_at").alias("page_fetched_at"), "rec",
    )


def harvested_records(pages: DataFrame) -> DataFrame:
    """The typed records of accepted pages (the harvest's output), each with its document."""
    recs = accepted_records(pages).select(
        "record_id", "crawl_id", "keyword", "page", "position", "fetch_id", "page_fetched_at", F.col("rec.doc").alias("doc")
    )
    return R.record_columns(recs)


def page_one_totals(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """The hit total of each crawl and keyword, from its counted page-1 body.

    ``parsed`` may pass the output of :func:`parsed_bodies` already planned
    for other uses, so a job parses each body once.
    """
    counted_one = counted_fetches(pages.where(F.col("page") == 1)).select("fetch_id")
    if parsed is None:
        bodies = pages.where((F.col("page") == 1) & (F.col("status") == 200))
        parsed = parsed_bodies(bodies)
    totals = parsed.where(F.col("page") == 1).select("fetch_id", "crawl_id", "keyword", "total")
    return totals.join(counted_one, "fetch_id").where(F.col("total").isNotNull()).select(*GROUP, "total")


def last_page(total: Column, size: int = PAGE_SIZE) -> Column:
    """``ceil(total / size)`` in integer arithmetic."""
    rest = F.when(total % size > 0, 1).otherwise(0)
    return (F.call_function("floor", (total - total % size) / F.lit(size).cast("decimal(20,0)")).cast("bigint") + rest)


def page_plan(pages: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Further pages to request: 2 .. ceil(total / size) per crawl and keyword.

    A keyword whose total needs more pages than ``MAX_PAGE`` gets no plan.
    """
    n = F.col("_pages")
    totals = page_one_totals(pages).withColumn("_pages", last_page(F.col("total"), size)).where((n >= 2) & (n <= MAX_PAGE))
    blocks = totals.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(n / PAGE_BLOCK))).alias("_block"))
    first = F.greatest(F.col("_block") * PAGE_BLOCK, F.lit(2).cast("bigint"))
    last = F.least((F.col("_block") + 1) * PAGE_BLOCK - 1, n)
    planned = blocks.select(*GROUP, "total", F.explode(F.sequence(first, last)).alias("page"))
    return planned.select(*GROUP, F.col("page").cast("int").alias("page"), "total")


def parse_responses(pages: DataFrame) -> DataFrame:
    """Per status-200 row: parse flag, total, record count and the corrupt body."""
    parsed = parsed_bodies(pages)
    return parsed.select(
        "fetch_id", "parsed", "total",
        F.when(F.col("parsed"), F.size("records")).alias("record_count"),
        F.when(~F.col("parsed") & F.col("body").isNotNull(), F.col("body")).alias("corrupt"),
    )


def explode_records(pages: DataFrame) -> DataFrame:
    """One row per record element of every usable status-200 body, repeats included."""
    recs = page_records(parsed_bodies(pages))
    return recs.select("fetch_id", "position", F.col("rec.article_id").alias("article_id"))


def corrupt_pages(pages: DataFrame) -> DataFrame:
    """Status-200 rows whose body cannot be used, with the reason and the raw body."""
    parsed = parsed_bodies(pages)
    reason = (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(~F.col("parsed"), F.lit("malformed"))
        .when(F.col("total").isNull(), F.lit("no_total"))
    )
    return parsed.select("fetch_id", "crawl_id", "keyword", "page", reason.alias("reason"), "body").where(
        F.col("reason").isNotNull()
    )


def coverage(pages: DataFrame, size: int = PAGE_SIZE, parsed: DataFrame | None = None) -> DataFrame:
    """Per crawl and keyword: reported total against pages and records harvested.

    ``parsed`` may pass an output of :func:`parsed_bodies` that is stored already.
    """
    log = page_log(pages)
    counted = counted_fetches(pages).select(*PAGE, F.lit(True).alias("_counted"))
    per_page = log.select(*PAGE).distinct().join(counted, PAGE, "left")
    fetched = per_page.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("int").alias("fetched_pages"),
        F.count(F.when(F.col("_counted").isNull(), 1)).cast("int").alias("failed_pages"),
    )
    parsed = parsed_bodies(pages) if parsed is None else parsed
    counts = parsed.select("fetch_id", F.when(F.col("parsed"), F.size("records")).otherwise(0).alias("_n"))
    acc = accepted_pages(pages).join(counts, "fetch_id", "left").groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("int").alias("accepted_pages"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"),
    )
    totals = page_one_totals(pages, parsed)
    needed = F.greatest(F.lit(1).cast("bigint"), last_page(F.col("total"), size))
    planned = F.when(needed <= MAX_PAGE, needed).cast("int")
    out = fetched.join(totals, GROUP, "left").join(acc, GROUP, "left").select(
        *GROUP, "total",
        F.when(F.col("total").isNotNull(), planned).alias("planned_pages"),
        "fetched_pages", "failed_pages",
        F.coalesce(F.col("accepted_pages"), F.lit(0)).alias("accepted_pages"),
        F.coalesce(F.col("records"), F.lit(0).cast("bigint")).alias("records"),
    )
    return out.withColumn(
        "complete",
        F.coalesce(F.col("planned_pages") == F.col("accepted_pages"), F.lit(False)),
    )


def search_url(base: str, key: str, keyword: Column, page: Column, size: int = PAGE_SIZE) -> Column:
    """The search request URL for one keyword and page."""
    return F.concat(
        F.lit(f"{base}?apiCode=articleSearch&key={key}&title="),
        percent_encode(keyword),
        F.lit(f"&displayCount={size}&page="),
        page.cast("string"),
    )


def resume_plan(pages: DataFrame, keywords: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Pages each crawl still has to fetch, without refetching logged pages.

    Page 1 for every crawl and listed keyword the crawl has not touched, and
    every planned further page not yet logged, provided no logged lower page
    failed.  Every crawl owes every keyword, so the result itself has a row
    for each pair that is missing.
    """
    log = page_log(pages)
    logged_groups = log.select(*GROUP).distinct()
    crawls = log.select("crawl_id").distinct()
    kw = keywords.select("keyword").distinct()
    first = (
        crawls.crossJoin(kw)
        .join(logged_groups, GROUP, "left_anti")
        .select(*GROUP, F.lit(1).alias("page"))
    )
    counted = counted_fetches(pages).select(*PAGE, F.lit(True).alias("_ok"))
    logged = log.select(*PAGE).distinct()
    failures = logged.join(counted, PAGE, "left_anti").groupBy(*GROUP).agg(F.min("page").alias("_fail"))
    later = (
        page_plan(pages, size).select(*PAGE)
        .join(logged, PAGE, "left_anti")
        .join(failures, GROUP, "left")
        .where(F.col("_fail").isNull() | (F.col("page") < F.col("_fail")))
        .select(*PAGE)
    )
    return first.unionByName(later)
