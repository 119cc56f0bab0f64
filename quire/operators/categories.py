"""Suggested categories for records that lack one, learned from those that have one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import UNICODE_SPACE

CATEGORY = "article_categories"


@dataclass(frozen=True)
class Trial:
    """Share of right suggestions on records kept out of a trial fit, beside always suggesting the commonest category."""

    records: int
    accuracy: float
    commonest: float


def labelled() -> Column:
    """Whether a record's category holds more than white space."""
    return F.coalesce(F.regexp_replace(CATEGORY, UNICODE_SPACE, "") != "", F.lit(False))


def _words(records: DataFrame) -> DataFrame:
    """Add ``words``: those of all titles and abstracts, and of the journal's name marked as such."""
    split = lambda text: F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    texts = F.transform(
        F.concat(*[F.coalesce(c, F.array().cast("array<struct<lang:string,text:string>>")) for c in ("titles", "abstracts")]),
        lambda item: F.coalesce(item["text"], F.lit("")),
    )
    journal = F.transform(split(F.coalesce("journal_name", F.lit(""))), lambda w: F.when(w != "", F.concat(F.lit("journal:"), w)).otherwise(w))
    whole = F.concat(F.lit("journal="), F.coalesce("journal_name", F.lit("")))
    return records.withColumn("words", F.array_append(F.array_remove(F.concat(split(F.array_join(texts, " ")), journal), ""), whole))


def fit(records: DataFrame, features: int = 1 << 16, smoothing: float = 1.0) -> PipelineModel:
    """Learn categories from the labelled ``records`` (article_categories, titles, abstracts, journal_name).

    The model counts words by category, so the order of the records does not matter.
    It holds ``features`` numbers for each category; the more ``smoothing``, the less rare words tell.
    """
    known = _words(records.where(labelled())).select(CATEGORY, "words")
    if known.isEmpty():
        raise ValueError("no record has a category to learn from")
    return Pipeline(stages=[
        StringIndexer(inputCol=CATEGORY, outputCol="label", handleInvalid="keep", stringOrderType="frequencyDesc"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features),
        NaiveBayes(smoothing=smoothing),
    ]).fit(known)


def suggest(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``suggested_category``, the likeliest one, and ``confidence``, its probability."""
    index, *rest = model.stages
    found = PipelineModel(rest).transform(_words(records))
    names = F.array(*map(F.lit, index.labels))
    # the model has no records of the extra class for unknown categories
    chances = F.slice(vector_to_array("probability"), 1, len(index.labels))
    best = F.array_position(chances, F.array_max(chances)).cast("int")
    return found.select(*records.columns, F.element_at(names, best).alias("suggested_category"), F.array_max(chances).alias("confidence"))


def trial(records: DataFrame, article: str, parts: int = 5) -> Trial:
    """Fit without one in ``parts`` articles and suggest their categories.

    ``article`` names the column that copies of one article share, so that no copy of a
    record kept out is learned from.
    """
    known = records.where(labelled())
    kept_out = F.pmod(F.xxhash64(article), F.lit(parts)) == 0
    learned = known.where(~kept_out)
    model = fit(learned)
    commonest = model.stages[0].labels[0]
    right = lambda guess: F.avg((F.col(CATEGORY) == guess).cast("double"))
    n, accuracy, plain = suggest(known.where(kept_out), model).agg(
        F.count("*"), right(F.col("suggested_category")), right(F.lit(commonest))
    ).first()
    return Trial(n, accuracy or 0.0, plain or 0.0)


def suggestions(records: DataFrame, key: str = "doc_id") -> DataFrame:
    """A suggested category for every one of ``records`` that lacks one: key, suggested_category, confidence."""
    return suggest(records.where(~labelled()), fit(records)).select(key, "suggested_category", "confidence")
