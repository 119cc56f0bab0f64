"""A search index over papers, ranked by how telling the matching words are (BM25)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import features as FT

#: How fast further occurrences of a term stop to count, and how much a paper's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def terms(df: DataFrame, texts: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``terms``, the non-empty tokens of ``texts`` with repeats; NULL holds none."""
    tokens = FT.tokenize(df.select(*keep, *[F.coalesce(c, F.lit("")).alias(c) for c in texts]), texts)
    return tokens.select(*keep, F.array_remove(F.concat(*[FT.tokens_col(c) for c in texts]), "").alias("terms"))


def write_index(papers: DataFrame, texts: list[str], out: str, key: str = "doc_id") -> None:
    """Index ``texts`` of ``papers`` under the unused path ``out``.

    ``postings`` has a row for each term of a paper, in ranges of terms and papers, so
    that a very common term is spread over many files; ``terms`` counts the papers
    of each term, ``totals`` the papers and their terms.
    """
    spark = papers.sparkSession
    held = terms(papers, texts, [key]).withColumn("length", F.size("terms"))
    held.write.parquet(f"{out}/papers")
    held = spark.read.parquet(f"{out}/papers")
    postings = held.select(key, "length", F.explode("terms").alias("term")).groupBy("term", key, "length").agg(F.count("*").alias("n"))
    postings.repartitionByRange("term", key).sortWithinPartitions("term", key).write.parquet(f"{out}/postings")
    spark.read.parquet(f"{out}/postings").groupBy("term").agg(F.count("*").alias("papers")).write.parquet(f"{out}/terms")
    held.agg(F.count("*").alias("total"), F.avg("length").alias("mean_length")).write.parquet(f"{out}/totals")


def relevance(n: Column, length: Column, papers: Column, total: Column, mean_length: Column) -> Column:
    """What a term that a paper holds ``n`` times adds to its score; ``papers`` of ``total`` hold the term."""
    rarity = F.log(1 + (total - papers + 0.5) / (papers + 0.5))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / mean_length)
    return rarity * (SATURATION + 1) * n / (n + norm)


def search(keywords: DataFrame, index: str, key: str = "term_id", text: str = "keyword", paper: str = "doc_id", best: int = 10) -> DataFrame:
    """The ``best`` papers of each row of ``keywords`` (key, rank, paper, score), from the index alone.

    Keywords with the same set of terms are searched once.  At equal scores the
    paper with the smaller id comes first.
    """
    spark = keywords.sparkSession
    asked = terms(keywords, [text], [key]).select(key, F.array_sort(F.array_distinct("terms")).alias("query"))
    wanted = asked.select("query").distinct().select("query", F.explode("query").alias("term"))
    weighed = wanted.join(spark.read.parquet(f"{index}/terms"), "term")
    totals = F.broadcast(spark.read.parquet(f"{index}/totals"))  # one row
    gain = relevance(*map(F.col, ("n", "length", "papers", "total", "mean_length")))
    scores = (
        spark.read.parquet(f"{index}/postings").join(weighed, "term").join(totals)
        .groupBy("query", paper).agg(F.round(F.sum(gain), 6).alias("score"))
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), paper)
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return asked.join(ranked, "query").select(key, "rank", paper, "score")
