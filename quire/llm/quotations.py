"""Conversations rebuilt from messages that quote each other.

Quoted passages are taken out of each message with their nesting level,
normalised and hashed, and joined to a message that wrote them.  Where several
did, the deeper quotes tell which one is meant: they repeat what that message
quoted itself.  A message answers the one that it quotes most at the outermost
level; following those answers gives conversations in reply order, without the
quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import positions, stored


def _hash(passage: Column) -> Column:
    """A hash that ignores case, white space and line breaks."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(passage), r"\s+", " ")))


def _cut(text: Column) -> Column:
    """The passages of a text in order, each as (level, passage, hash, size)."""
    marks = r"^((?:\s?>)*+)\s?(.*)$"
    parsed = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.char_length(F.regexp_replace(F.regexp_extract(line, marks, 1), r"\s", "")).alias("level"),
        F.regexp_extract(line, marks, 2).alias("line"),
    ))
    # a blank line, or a new level, starts the next passage: write that as a break, then split
    tagged = F.transform(parsed, lambda p: F.when(F.trim(p["line"]) == "", F.lit("")).otherwise(
        F.concat(p["level"].cast("string"), F.lit("\u0001"), p["line"])
    ))
    runs = F.regexp_extract_all(
        F.array_join(tagged, "\n"), F.lit("(?:^|\n)((\\d+)\u0001[^\n]*(?:\n\\2\u0001[^\n]*)*+)"), F.lit(1)
    )
    split = F.transform(runs, lambda run: F.struct(
        F.substring_index(run, "\u0001", 1).cast("int").alias("level"),
        F.regexp_replace(run, "(^|\n)\\d+\u0001", "$1").alias("passage"),
    ))
    return F.transform(split, lambda p: F.struct(
        p["level"].alias("level"), p["passage"].alias("passage"), _hash(p["passage"]).alias("hash"),
        F.octet_length(p["passage"]).alias("size"),
    ))


def _units(level: int) -> Column:
    """What ``parts`` hold at a level: each passage, and all of them as one."""
    own = F.filter("parts", lambda p: p["level"] == level)
    whole = F.struct(
        F.xxhash64(F.transform(own, lambda p: p["hash"])).alias("unit"),
        F.aggregate(own, F.lit(0), lambda n, p: n + p["size"]).alias("size"), F.lit(True).alias("whole"),
    )
    each = F.transform(own, lambda p: F.struct(p["hash"].alias("unit"), p["size"].alias("size"), F.lit(False).alias("whole")))
    return F.filter(F.concat(each, F.array(whole)), lambda u: u["size"] > 0)


def _contexts(level: int) -> Column:
    """Hashes of what ``parts`` quote deeper than a level: of nothing, of one level more each, and of all with its end."""
    deeper = F.filter(F.transform("parts", lambda p: p["level"]), lambda n: n > level)
    return F.aggregate(
        F.array_sort(F.array_distinct(deeper)), F.array(F.lit(0).cast("long")),
        lambda seen, n: F.concat(seen, F.array(F.xxhash64(
            F.element_at(seen, -1), F.transform(F.filter("parts", lambda p: p["level"] == n), lambda p: p["hash"])
        ))),
        lambda seen: F.concat(seen, F.array(F.xxhash64(F.element_at(seen, -1), F.lit("end")))),
    )


def passages(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Cut messages into passages (key, place, level, passage, hash, size).

    A passage is a run of lines with the same number of ``>`` marks; blank lines
    end it.  Level 0 is the message's own text.  Null and blank texts have none.
    """
    return messages.select(key, F.posexplode(_cut(F.col(text))).alias("place", "part")).select(key, "place", "part.*")


def link_replies(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Build conversations from what messages quote; later messages have larger keys.

    Returns one row per message: ``key``, ``answers`` (key of the message it
    quotes, else null), ``conversation`` (key of its first message), ``depth``,
    ``turn`` (place in the conversation: shallow replies first, then by key) and
    ``own_text`` without quotes.  A passage that many messages wrote belongs to
    the one whose own quotes agree deepest with the quotes below the passage, and
    to the first of those that agree alike.  Rows without a key are left out; of
    rows with the same key, the one whose own text sorts first stays.
    """
    # messages are cut where they are read: of what others wrote, only hashes and sizes move on
    parts = messages.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), _cut(F.col(text)).alias("parts"))
    own = F.filter("parts", lambda p: p["level"] == 0)
    cut = stored(
        parts.select("id", F.struct(
            F.array_join(F.transform(own, lambda p: p["passage"]), "\n\n").alias("own_text"),
            F.transform(_units(0), lambda u: u["unit"]).alias("said"), _contexts(0).alias("said_to"),
            _units(1).alias("quoted"), _contexts(1).alias("quoted_to"),
        ).alias("message")).groupBy("id").agg(F.min("message").alias("message")).select("id", "message.*"),
        "messages",
    )
    # one author for each passage and context, so that a common passage does not pair all who wrote and quoted it
    written = (
        cut.select("id", "said_to", F.explode("said").alias("unit"))
        .select("id", F.explode("said_to").alias("context"), "unit")
        .groupBy("unit", "context").agg(F.min("id").alias("author"))
    )
    answers = (
        cut.select("id", "quoted_to", F.posexplode("quoted").alias("place", "quote"))
        .select("id", "place", "quote.*", F.posexplode("quoted_to").alias("depth", "context"))
        .join(written, ["unit", "context"]).where("author < id")
        .groupBy("id", "place").agg(F.max(F.struct("depth", "whole", "author", "size")).alias("best")).select("id", "best.*")
        .groupBy("id", "author").agg(F.sum("size").alias("size"), F.max(F.struct("depth", "whole")).alias("match"))
        .groupBy("id").agg(F.max_by("author", F.struct("size", "match", "author")).alias("answers"))
    )
    linked = stored(cut.select("id").join(answers, "id", "left"), "answers")
    # each round doubles how far every message sees towards the first one
    up = linked.select("id", F.coalesce("answers", "id").alias("top"), F.col("answers").isNotNull().cast("int").alias("depth"))
    while True:
        above = up.where("depth > 0").select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        up = stored(up.join(above, "top", "left").select(
            "id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"),
        ), "threads")
        if up.where("moved").isEmpty():
            break
        up = up.drop("moved")
    placed = positions(up.select("id", "top", "depth"), ["top", "depth", "id"], "at", "turns")
    starts = placed.groupBy("top").agg(F.min("at").alias("first"))
    return placed.join(starts, "top").join(linked, "id").join(cut.select("id", "own_text"), "id").select(
        F.col("id").alias(key), "answers", F.col("top").alias("conversation"), "depth",
        (F.col("at") - F.col("first")).alias("turn"), "own_text",
    )
