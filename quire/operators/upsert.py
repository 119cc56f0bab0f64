"""Keyed merge of harvested records into a current table.

The current table has one row per ``(keyword, page, position)``: the record
last seen there.  The newest candidate wins: the latest ``fetched_at``, then
the larger ``crawl_id``, then the larger ``fetch_id``.

The table is append-only.  A merge appends only the candidates that beat
the row currently holding their key (or whose key is new); reading resolves
each key to its newest row.  So re-applying the same input appends nothing,
merging crawls one at a time in any order gives the same table (the winner
is a maximum), keys absent from the input keep their rows, and no existing
file is ever rewritten or removed.  Rows are partitioned by a hash bucket of
the key, so a reader resolving keys shuffles by bucket-local keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import path_exists

KEY = ["keyword", "page", "position"]
COLUMNS = [*KEY, "record_id", "crawl_id", "fetch_id", "fetched_at"]
_ORDER = ["fetched_at", "crawl_id", "fetch_id"]


def bucket(n: int) -> F.Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(n)).cast("int")


def newest_per_key(rows: DataFrame) -> DataFrame:
    """Per key, the row with the latest fetched_at, then larger crawl_id, then larger fetch_id.

    An aggregate with map-side combine: each partition sends one candidate
    per key to the shuffle.
    """
    order = F.struct(*_ORDER, "record_id")
    best = rows.groupBy(*KEY).agg(F.max(order).alias("_w"))
    return best.select(*KEY, "_w.record_id", "_w.crawl_id", "_w.fetch_id", "_w.fetched_at")


def merge(candidates: DataFrame, table: str, buckets: int = 64) -> None:
    """Merge ``candidates`` (``COLUMNS``) into the append-only table at ``table``."""
    spark = candidates.sparkSession
    new = newest_per_key(candidates.select(*COLUMNS))
    if path_exists(spark, table):
        cur = read_current(spark, table).select(*KEY, F.struct(*_ORDER).alias("_cur"))
        new = new.join(cur, KEY, "left").where(
            F.col("_cur").isNull() | (F.struct(*_ORDER) > F.col("_cur"))
        ).drop("_cur")
    new.withColumn("bucket", bucket(buckets)).write.mode("append").partitionBy("bucket").parquet(table)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current table: each key resolved to its newest row."""
    return newest_per_key(spark.read.parquet(table).select(*COLUMNS))
