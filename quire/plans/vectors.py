"""Vectors as plain columns: what a plot or a report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import read_table


def vector_values(vec: str = "embedding") -> list:
    """``values`` (elements as double, NULLs kept) and ``first`` (element 0 or NULL)."""
    values = F.col(vec).cast("array<double>")
    return [values.alias("values"), F.get(values, 0).alias("first")]


def vector_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every stored embedding as an array of doubles, with its first component."""
    emb = read_table(spark, root, "embeddings")
    return emb.select("vec_id", *vector_values())
