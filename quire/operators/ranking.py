"""Standing of members in the network of the groups they share, such as persons and their articles.

A member's score flows to the members it shares groups with, in proportion to the
number of shared groups.  The flow goes through the groups: each one adds up what
its members pass on and hands everyone the sum without their own part.  So the work
grows with the memberships, never with the pairs inside a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import work_dir


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_group_rank(members: DataFrame, member: str, group: str, follow: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Rank every ``member`` of ``members`` (member, group): the columns ``member`` and ``score``.

    Scores add up to 1.  Each is the chance to be at the member on a walk that goes on
    to a linked member with the chance ``follow`` and else, as from a member without
    links, to any.  Rounds go on until all scores together are within ``tolerance``.
    Links count in both directions, so the walk's eigenvalues are real and Chebyshev's
    method needs about a quarter of the rounds of plain repetition.
    """
    held = _written(members.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct(), "members")
    sizes = held.groupBy("g").agg((F.count("*") - 1).alias("others"))
    links = held.join(sizes, "g").groupBy("m").agg(F.sum("others").alias("links"))
    links = _written(links, "links")
    total, alone = links.agg(F.count("*"), F.count_if(F.col("links") == 0)).first()
    # what every member gets from jumps, those of members without links included
    base = (1 - follow) / (total - follow * alone) if total else 0.0
    shared = _written(held.join(sizes.where("others > 0"), "g").select("m", "g"), "shared")
    linked = links.where("links > 0")
    scores = _written(linked.select("m", "links", F.lit(base / (1 - follow)).alias("score"), F.lit(0.0).alias("before")), "scores")
    weight, off = 1.0, total > alone
    while off:
        # merged, because a broadcast in every round would pass all scores through the driver
        passed = shared.join(scores.select("m", (F.col("score") / F.col("links")).alias("part")).hint("merge"), "m")
        sums = passed.groupBy("g").agg(F.sum("part").alias("sum"))
        gained = passed.join(sums.hint("merge"), "g").groupBy("m").agg((F.lit(base) + follow * F.sum(F.col("sum") - F.col("part"))).alias("next"))
        step = _written(scores.join(gained.hint("merge"), "m"), "scores")
        # a round shrinks any error at least by ``follow``, so its change bounds what is left
        off = step.agg(F.sum(F.abs(F.col("next") - F.col("score")))).first()[0] > tolerance * (1 - follow)
        mixed = F.col("next") if not off else weight * (F.col("next") - F.col("before")) + F.col("before")
        scores = step.select("m", "links", mixed.alias("score"), F.col("score").alias("before"))
        weight = 1 / (1 - follow**2 / 2) if weight == 1.0 else 1 / (1 - weight * follow**2 / 4)
    return links.select("m").join(scores.select("m", "score"), "m", "left").select(
        F.col("m").alias(member), F.coalesce("score", F.lit(base)).alias("score")
    )
