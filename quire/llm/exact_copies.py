"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Each step only looks at rows that the step before could not tell apart.  Texts
are hashed where they are read; only lengths and hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import documents, marked, stored


def exact_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", prefix: int = 256, hash_all: bool = False
) -> DataFrame:
    """Find rows with identical texts; of equal texts the row with the largest key stays.

    Returns one row per input row: ``key``, ``keep_id`` (key of the row that
    stays), ``group_size``, ``kept`` and ``sha256`` of the text, which is null
    where length or prefix already told the text apart, unless ``hash_all`` asks
    for it; groups are found in the same steps either way.
    A null text counts as empty.  A null key ranks below all others; of rows
    equal in key and text, one stays.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), body.alias("body")).select(
        "id", "body", F.octet_length("body").alias("size")
    )
    start = F.xxhash64("size", F.substring("body", 1, prefix))
    sketch = stored(rows.select("size", start.alias("start")), "lengths")
    sizes = sketch.groupBy("size").count().where("count > 1").select("size")
    starts = sketch.join(sizes, "size", "left_semi").groupBy("start").count().where("count > 1").select("start")

    full, alike = F.sha2("body", 256), F.col("alike")
    found = stored(
        marked(rows, start, starts, "alike").select(
            "id", start.alias("start"), "alike", (full if hash_all else F.when(alike, full)).alias("sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "hashes",
    ).withColumn("content", F.when(alike, F.col("sha256")).otherwise(F.col("start").cast("string")))
    groups = found.groupBy("content").agg(
        F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("keep")
    )
    return found.join(groups, "content").select(
        F.col("id").alias(key), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "sha256",
    )


def text_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among the documents under ``root``, with the hash of every text."""
    return exact_copies(documents(spark, root), hash_all=True).withColumnRenamed("sha256", "text_sha256")
