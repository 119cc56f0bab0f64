"""Allow and block rules for URLs, looked up by hashed host and path expressions.

Each URL is expanded into the host suffixes and path prefixes that a rule could
have, joined to the rules on four bytes of the expression's digest, and
confirmed on the full digest; of the rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import ascii_lower

#: (verdict, host, path): a host stands for its subdomains too, a path for all that start with it.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(F.octet_length(host).cast("string"), F.lit(":"), host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the rule that decides) and ``verdict``.

    ``rules`` has the columns verdict, host and path.  The longest rule wins,
    then the one with the longer host, then block over allow.  The host is what
    stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in
    lower case; the path follows it up to ``?`` or ``#``.  A null URL, or one
    without ``://``, has an empty host and path.  Where no rule fits, ``rule``
    is null and the verdict is ``default``.  Rules with a null are ignored.
    """
    part = lambda group: F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    judged = pages.withColumns({"host": ascii_lower(part(1)), "path": part(2)})

    rules = rules.dropna(subset=["verdict", "host", "path"]).select(
        F.col("verdict").alias("rule_verdict"), F.col("host").alias("rule_host"), F.col("path").alias("rule_path")
    )
    rules = rules.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
    # only expressions of a shape that some rule has can match: so many labels, so many characters of path
    shapes = rules.agg(F.collect_set(F.struct(
        F.size(F.split("rule_host", r"\.")).alias("labels"), F.char_length("rule_path").alias("length")
    )).alias("shapes"))
    host = F.expr("substring_index(host, '.', -shape.labels)")
    expressions = (
        judged.select("host", "path").distinct()
        .join(F.broadcast(shapes))
        .select("host", "path", F.explode("shapes").alias("shape"))
        .where((F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.char_length("path") >= F.col("shape.length")))
        .withColumn("digest", _digest(host, F.substring("path", F.lit(1), F.col("shape.length"))))
    )
    best = F.max(F.struct(
        (F.char_length("rule_host") + F.char_length("rule_path")).alias("length"), F.char_length("rule_host"),
        "rule_verdict", F.concat("rule_host", "rule_path").alias("rule"),
    ))
    short = lambda table: table.withColumn("short", F.substring("digest", 1, 8))
    decided = (
        short(expressions).join(short(rules).withColumnRenamed("digest", "rule_digest"), "short")
        .where("digest = rule_digest")
        .groupBy("host", "path").agg(best.alias("best"))
    )
    return judged.join(decided, ["host", "path"], "left").select(
        *(judged[c] for c in judged.columns), F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page under ``root`` by ``RULES``."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"), rules).drop("url")
