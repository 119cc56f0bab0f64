"""A training corpus from raw documents: filtered, without copies, packed into sequences."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.contamination import contaminated_documents
from quire.llm.exact_copies import exact_copies
from quire.llm.ngram_join import similar_groups
from quire.llm.packing import Room, packed_texts
from quire.llm.tables import stored
from quire.llm.toxicity import scored_texts
from quire.session import small_batches, work_dir


def _rows(docs: DataFrame) -> DataFrame:
    """Every document as ``doc`` with its own ``row`` number.

    Ids may be null or repeated, so rows are told apart by their place in their
    file, which is the same at every reading.  Documents that do not come
    straight from files are written first.
    """
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row")
    try:
        return docs.select(F.struct("*").alias("doc"), row)
    except AnalysisException:
        return stored(docs, "documents").select(F.struct("*").alias("doc"), row)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents in ``rows`` whose number is not in ``dropped``."""
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model of the labels under ``sf_dir``."""
    rows, labels = _rows(docs), spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(rows, scored_texts(rows.select("row", "doc.doc_id", "doc.text"), labels, "row").where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    rows = _rows(docs)
    copies = exact_copies(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text"))
    return _without(rows, copies.where("NOT kept").select("doc_id.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    rows = _rows(docs)
    groups = similar_groups(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text"))
    return _without(rows, groups.where("doc_id.row <> component_id.row").select("doc_id.row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark under ``sf_dir``."""
    rows, benchmark = _rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(rows, contaminated_documents(rows.select("row", "doc.text"), benchmark, "row").where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens and their place in training sequences.

    Texts are cut into pieces of 2048 tokens.  A sequence of 4096 holds at most 64
    of them, and no more attention cost than one and a half of the longest.
    """
    return packed_texts(docs, length=2048, room=Room(documents=64, attention=6 << 20))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        with small_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
