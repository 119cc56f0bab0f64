"""Continuous harvest over a growing page log.

Pages may arrive in any order.  A page's records may only appear once every lower
page of its crawl and keyword is known to have succeeded, and a page's first
successful fetch decides which records it has, also if it arrives after another.

Bodies are parsed as they arrive.  For each crawl and keyword, keyed state holds
the last page that has appeared, the fetch that each page was taken from and the
records of pages that still wait; so a micro-batch costs what it brings and
releases, however long the stream has run.  No row is ever dropped as late.

Released pages are appended to the sink, a document store with one folder for
each micro-batch; a repeated micro-batch finds its folder complete and leaves it.
When a page's fetch changes, its new records are appended too, and readers take
those of the smallest fetch id.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from quire.functions import pages as P
from quire.operators import harvest as H
from quire.operators import records as R
from quire.session import ROCKSDB, move, path_exists, settings, small_batches


# executors get the processor with the query, so the package need not be installed there
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Released pages that leave the processor together.
PAGES_AT_ONCE = 8


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<n>`` unless already there.

    Each attempt writes to a hidden folder of its own, which gets its final name
    once it is complete, so readers never see part of a batch.
    """
    target = f"{path}/batch_id={batch_id}"
    if path_exists(df.sparkSession, target):
        return
    attempt = f"{path}/_attempts/{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    move(df.sparkSession, attempt, target)


class PageRelease(StatefulProcessor):
    """Releases the pages of one crawl and keyword in order, each with its records."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "page int")
        self.pages = handle.getMapState("pages", "page int", "fetch_id long, docs array<string>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        for some in batched(self._released(rows), PAGES_AT_ONCE):
            found = pd.DataFrame(some, columns=["page", "fetch_id", "docs"])
            found.insert(0, "crawl_id", key[0])
            found.insert(1, "keyword", key[1])
            yield found

    def _released(self, rows: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, list[str]]]:
        last = self.last.get()[0] if self.last.exists() else 0
        for batch in rows:
            for page, fetch, docs in zip(batch["page"], batch["fetch_id"], batch["docs"]):
                page, fetch, docs = int(page), int(fetch), list(docs)
                if self.pages.containsKey((page,)) and self.pages.getValue((page,))[0] <= fetch:
                    continue
                self.pages.updateValue((page,), (fetch, None if page <= last else docs))
                if page <= last:
                    yield page, fetch, docs
        while self.pages.containsKey((last + 1,)):
            last += 1
            fetch, docs = self.pages.getValue((last,))
            self.pages.updateValue((last,), (fetch, None))
            yield last, fetch, list(docs)
        self.last.update((last,))

    def close(self) -> None:
        pass


def write_released(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Append the records of released pages; a page without records leaves one row without a position."""
    records = batch.select(*H.PAGE, "fetch_id", F.posexplode_outer("docs").alias("position", "doc"))
    write_batch(R.record_columns(records), sink, batch_id)


def start_harvest(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run the harvest continuously over a streaming page log, into the document store at ``sink``."""
    page = P.parse_page(F.col("body"))
    parsed = stream.where("status = 200 AND page >= 1").select(*H.PAGE, "fetch_id", page.alias("parsed"))
    docs = F.coalesce(F.col("parsed.records.doc"), F.array().cast("array<string>"))
    released = parsed.select(*H.PAGE, "fetch_id", docs.alias("docs")).groupBy(*H.GROUP).transformWithStateInPandas(
        PageRelease(), "crawl_id long, keyword string, page int, fetch_id long, docs array<string>", "Append", "None"
    )
    writer = released.writeStream.foreachBatch(lambda df, i: write_released(df, i, sink)).option("checkpointLocation", checkpoint)
    with settings(stream.sparkSession, ROCKSDB), small_batches(stream.sparkSession):  # keyed state of this kind needs RocksDB
        return (writer.trigger(**trigger) if trigger else writer).start()


def read_harvest(spark: SparkSession, sink: str) -> DataFrame:
    """The records that have appeared so far, each page's from its first successful fetch, with their documents."""
    rows = spark.read.parquet(sink)
    fetches = rows.groupBy(*H.PAGE).agg(F.min("fetch_id").alias("fetch_id"))
    return rows.where("position IS NOT NULL").join(fetches, [*H.PAGE, "fetch_id"], "left_semi").select(
        H.record_id(*map(F.col, H.PAGE), F.col("position")).alias("record_id"), *H.PAGE, "position", *R.ARTICLE_FIELDS, "authors", "doc"
    )
