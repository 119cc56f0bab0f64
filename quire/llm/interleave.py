"""Shards that all have the corpus's mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked; all rows are
then sorted by rank over source size and cut into equal runs, so that each
shard takes the same share of every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import documents, positions


def interleave(docs: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, gapless from 0).

    Shard sizes differ by one row at most, and each holds every source in
    proportion, to within two rows.  Rows without a source are a source of their own.
    Null and repeated keys are placed like all others; ``key`` only seeds the shuffle.
    """
    mixed = docs.withColumn("_source", F.coalesce(F.concat(F.lit("s"), F.col(source).cast("string")), F.lit("")))
    mixed = mixed.withColumn("_draw", F.xxhash64(F.lit(seed), key)).withColumn("_tie", F.monotonically_increasing_id())
    ranked = positions(mixed, ["_source", "_draw", "_tie"], "_place", "sources")
    sources = ranked.groupBy("_source").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    share = (F.col("_place") - F.col("_first") + 0.5) / F.col("_rows")
    ranked = ranked.join(sources, "_source").withColumn("_share", share).drop("_first", "_rows")
    placed = positions(ranked, ["_share", "_draw", "_tie"], "_at", "shares")
    total = placed.agg(F.count("*").alias("_total"))
    start = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (
        placed.join(F.broadcast(total))
        .withColumn("shard", F.expr(f"cast((_at * {shards}) div _total as int)"))
        .withColumn("slot", F.col("_at") - start)
        .drop("_source", "_draw", "_tie", "_place", "_share", "_at", "_total")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Put the documents under ``root`` into 16 shards of equal row count and mixture."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, root).select(
        "doc_id", "source", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
