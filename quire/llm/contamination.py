"""Benchmark passages in training texts, found through a positional inverted index.

Every benchmark item is cut into windows of consecutive words.  The index holds
the places of the words that are rarest in each window; lists shifted by a
word's place in its window meet where the window may start.  Such places are
confirmed on the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tables import ascii_lower, documents, marked, stored


def words(text: Column) -> Column:
    """Runs of digits, a-z (A-Z in lower case) and characters beyond ASCII; a null text has none."""
    lower = ascii_lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """Windows of ``width`` words of every item (item, window, n, words); a shorter item is one window."""
    split = items.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - width, F.lit(0)))
    return split.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i + 1, width))).alias("words")).select(
        "item", F.xxhash64("words").alias("window"), F.size("words").alias("n"), "words"
    ).distinct()


def rarest_terms(docs: DataFrame, text: str, windows: DataFrame, terms: int) -> DataFrame:
    """The ``terms`` rarest words of each window with their places (window, rank, term, place).

    Windows with a word that no document has are left out: they cannot occur.
    """
    placed = windows.select("window", "n", F.posexplode("words").alias("place", "term")).distinct()
    counts = (
        docs.select(F.explode(words(F.col(text))).alias("term")).groupBy("term").count()
        .join(placed.select("term").distinct(), "term", "left_semi")
    )
    whole = Window.partitionBy("window")
    return (
        placed.join(counts, "term")
        .withColumn("known", F.count("*").over(whole)).where("known = n")
        .withColumn("rank", F.row_number().over(whole.orderBy("count", "place"))).where(F.col("rank") <= terms)
        .select("window", "rank", "term", "place", F.least("n", F.lit(terms)).alias("terms"))
    )


def proximity_matches(
    docs: DataFrame, rarest: DataFrame, key: str = "doc_id", text: str = "text", slop: int = 0
) -> DataFrame:
    """Where the rarest words of a window stand together in a text (key, window, start).

    Each word may be up to ``slop`` words away from its place relative to the
    window's rarest word; with 0 the words stand exactly as in the window.
    """
    postings = stored(
        docs.select(F.col(key).alias("id"), F.posexplode(words(F.col(text))).alias("at", "term"))
        .join(rarest.select("term").distinct(), "term", "left_semi"),
        "postings",
    )
    shifted = postings.join(rarest, "term").select("id", "window", "rank", "terms", (F.col("at") - F.col("place")).alias("start"))
    block = F.floor(F.col("start") / (slop + 1))
    blocks = F.sequence(block - 1, block + 1) if slop else F.array(block)
    first = shifted.where("rank = 1").select("id", "window", "terms", "start", F.explode(blocks).alias("block"))
    other = shifted.where("rank > 1").select(
        F.col("id").alias("other_id"), "window", "rank", F.col("start").alias("other"), block.alias("block")
    )
    near = first.join(other, [
        first["window"] == other["window"], first["block"] == other["block"], first["id"].eqNullSafe(other["other_id"]),
        F.abs(first["start"] - F.col("other")) <= slop,
    ]).groupBy(first["id"], first["window"], "terms", "start").agg(F.count_distinct("rank").alias("met"))
    alone = first.where("terms = 1").select("id", "window", "start")
    return near.where("met = terms - 1").select("id", "window", "start").union(alone.distinct())


def contamination(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", width: int = 13, terms: int = 3,
) -> DataFrame:
    """Find windows of ``width`` consecutive item words in every text.

    Returns one row per input row: ``key``, ``n_words``, ``n_hit`` (words inside
    a window's occurrence) and ``items`` (sorted ids, as strings, of the items
    that occur).  A null text has no words.  Items without words or without an
    id name nothing; rows with a null or repeated key are judged on their own text.
    """
    windows = stored(item_windows(items, item, item_text, width), "windows")
    rarest = stored(rarest_terms(docs, text, windows, terms), "terms")
    places = stored(proximity_matches(docs, rarest, key, text), "places")
    found = (
        places.join(windows.groupBy("window", "n").agg(F.collect_set("item").alias("names")), "window")
        .groupBy("id").agg(F.collect_set(F.struct("start", "n", "window", "names")).alias("places"))
    )
    rows = docs.select(F.col(key).alias("row_id"), words(F.col(text)).alias("words"))
    rows = marked(rows, F.xxhash64("row_id"), found.select(F.xxhash64("id").alias("id")), "candidate")
    rows = rows.select("row_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("candidate"), F.col("words")).alias("words"))
    same = lambda p: (p["start"] >= 0) & (F.xxhash64(F.slice("words", F.greatest(p["start"], F.lit(0)) + 1, p["n"])) == p["window"])
    hits = F.array_sort(F.filter("places", same))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("until"))

    def cover(done: Column, p: Column) -> Column:
        end = p["start"] + p["n"]
        new = F.greatest(end - F.greatest(p["start"], done["until"]), F.lit(0))
        return F.struct((done["hit"] + new).alias("hit"), F.greatest(end, done["until"]).alias("until"))

    judged = rows.join(found, rows["row_id"].eqNullSafe(found["id"]), "left").select("row_id", "n_words", hits.alias("hits"))
    return judged.select(
        F.col("row_id").alias(key), "n_words",
        F.coalesce(F.aggregate("hits", start, cover, lambda done: done["hit"]), F.lit(0)).alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda p: p["names"])))), F.array().cast("array<string>")).alias("items"),
    )


#: A text is contaminated if at least one word in so many lies in a benchmark passage.
CONTAMINATED_SHARE = 20


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Judge ``docs`` against ``benchmark``: contaminated from one hit word in twenty."""
    return contamination(docs, benchmark, key).select(
        key, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the documents under ``root``."""
    return contaminated_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
