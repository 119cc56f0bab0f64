"""Secrets in texts, found through a trigram index.

Every rule is a regular expression.  The trigrams that a match must contain
are derived from it; their postings are intersected to find candidate texts,
and only those are searched with the expression.  A rule that forces no trigram
is searched in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import documents, marked, stored


@dataclass(frozen=True)
class Rule:
    """A secret's ``pattern``, and the least length of the ``group`` that holds its value."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a match of ``pattern`` must contain, in lower case.

    A list of conditions that all hold; each is a list of alternatives, and an
    alternative holds if all of its trigrams occur.
    """
    conditions: list[list[frozenset[str]]] = []

    def trigrams(run: str) -> frozenset[str]:
        return frozenset(run[i : i + 3] for i in range(len(run) - 2))

    def walk(items) -> None:
        run = ""
        for kind, value in [*items, (None, None)]:
            if str(kind) == "LITERAL":
                run += chr(value).lower()
                continue
            if trigrams(run):
                conditions.append([trigrams(run)])
            run = ""
            if str(kind) == "SUBPATTERN":
                walk(value[3])
            elif str(kind) == "MAX_REPEAT" and value[0] > 0:
                walk(value[2])
            elif str(kind) == "BRANCH":
                before, options = len(conditions), []
                for option in value[1]:
                    walk(option)
                    options.append(frozenset().union(*(a[0] for a in conditions[before:] if len(a) == 1)))
                    del conditions[before:]
                if all(options):
                    conditions.append(options)

    walk(re._parser.parse(pattern))
    return conditions


_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The places of the rule's matches, in code points."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole))
    sizes = lambda array: F.transform(array, lambda x: F.char_length(x))
    steps = F.arrays_zip(sizes(between).alias("gap"), sizes(whole).alias("size"), sizes(value).alias("value"))
    none = F.array().cast(_SPANS)

    def step(done: Column, at: Column) -> Column:
        start = done["place"] + at["gap"]
        end = start + at["size"]
        span = F.array(F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.name).alias("kind")
        ))
        found = F.when(at["value"] >= rule.least, F.concat(done["found"], span)).otherwise(done["found"])
        return F.struct(end.alias("place"), found.alias("found"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("place"), none.alias("found")), step, lambda done: done["found"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the secrets in every text.

    Returns one row per input row: ``key`` and ``secrets``, an array of
    (start, rank, end, kind) sorted by start and then by the order of the rules;
    positions count code points and the end is exclusive.  A null text is
    empty; rows with equal or null keys are searched like all others.
    """
    queries = [(rule, trigram_query(rule.pattern)) for rule in rules]
    indexed = [(rule, query) for rule, query in queries if query]
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    if indexed:
        needs = [
            (rule.name, c, o, trigram, len(option), len(query))
            for rule, query in indexed for c, options in enumerate(query)
            for o, option in enumerate(options) for trigram in option
        ]
        lower = rows.select("id", F.lower("body").alias("body"))
        terms = sorted({n[3] for n in needs})
        postings = stored(
            lower.select(F.xxhash64("id").alias("doc"), F.explode(F.array_compact(F.array(
                *(F.when(F.contains("body", F.lit(t)), F.lit(t)) for t in terms)
            ))).alias("trigram")).distinct(),
            "postings",
        )
        needs = docs.sparkSession.createDataFrame(needs, "rule string, part int, option int, trigram string, terms int, parts int")
        candidates = (
            postings.join(F.broadcast(needs), "trigram")
            .groupBy("doc", "rule", "part", "parts", "option", "terms").count().where("count = terms")
            .groupBy("doc", "rule", "parts").agg(F.count_distinct("part").alias("met")).where("met = parts")
            .select("doc").distinct()
        )
        rows = marked(rows, F.xxhash64("id"), candidates, "candidate")
    found = []
    for rank, (rule, query) in enumerate(queries):
        spans = _spans(F.col("body"), rule, rank)
        found.append(F.when(F.col("candidate"), spans).otherwise(F.array().cast(_SPANS)) if query else spans)
    return rows.select(F.col("id").alias(key), F.array_sort(F.concat(*found)).alias("secrets"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the documents under ``root``: counts by kind, and all places as ``kind:start:end``."""
    found = stored(find_secrets(documents(spark, root)), "secrets")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    basic = F.filter("secrets", lambda s: s["rank"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(basic), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"),
    )
