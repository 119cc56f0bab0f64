"""Toxicity of texts whose insults may be disguised.

Disguises such as ``1d10t``, ``i d i o t`` or ``idiooot`` are read as a noisy
channel: each character stands for a few letters, for none or for a gap.  The
likeliest reading under a character model of the corpus is found with the
Viterbi algorithm, and the restored words are scored by a logistic model of the
labelled texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import counters
from quire.llm.tables import documents, stored

#: Letters that a character may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "*": "aeiou",
}
_MARKS = ".,;:!?\"'`()[]{}<>|*#%&$@+-_=/~^"
_SPACED = re.compile(r"(?<![^\s.,!?])(?:[^\W_]|[@$!|+(*])(?:[ .\-_*](?:[^\W_]|[@$!|+(*])){3,}(?![^\s.,!?])")
#: Marks around a word; up to two of those that stand for letters may belong to it.
_EDGES = re.compile(r"^[^\w$@|(+<]+|(?:([^\w])\1\1+|[^\w$@|+])+$")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
#: Readings that a task remembers before it starts anew, and the longest word among them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 200_000, 64
#: Lengths of the word beginnings that count beside whole words, so that inflected forms are told as one.
STEMS = (3, 4, 5, 6, 7)
#: Labelled texts that the classifier is fitted on at most.
SAMPLE = 20_000
#: Standard errors by which a term's share of toxic texts must differ from that of all texts for it to be weighed.
TELLING = 2.0


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Costs (-log probability) of a letter after two others, from all texts.

    Class 0 is anything but a-z, such as a gap; 1 to 26 are the letters.
    """
    classes = np.zeros(256, np.int64)
    classes[65:91] = classes[97:123] = np.arange(1, 27)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(27**3, np.int64)
        for batch in batches:
            data = np.frombuffer(batch.column(0).cast(pa.large_string()).buffers()[2] or b"", np.uint8)
            for at in range(0, len(data), 1 << 20):
                c = classes[data[at : at + (1 << 20) + 2]]
                counts += np.bincount(c[:-2] * 729 + c[1:-1] * 27 + c[2:], minlength=27**3)
        yield from counters.slices(counts)

    counts = counters.total(docs.select(text).mapInArrow(count, counters.SCHEMA), 27**3).reshape(27, 27, 27) + 0.5
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


class Decoder:
    """Restores disguised words; plain words pass as they are."""

    def __init__(self, costs: np.ndarray):
        self.costs, self.known = costs.tolist(), {}

    def read(self, written: str, spaced: bool = False) -> str:
        """The likeliest letters behind ``written``."""
        # each path ends in a link to the one before it, so that its length costs nothing
        paths: dict = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", written, re.S):
            char, n = run[1], len(run[0])
            if spaced and char in " .-_*":
                options = [("", 0.0), (" ", 3.0)]
            elif "a" <= char <= "z":
                options = [(char * n, 0.0)] if n < 3 else [(char, 0.0), (char * 2, 1.0)]
            elif char in DISGUISES:
                options = [(x * min(n, 2), 0.0) for x in DISGUISES[char]]
            elif char > "\x7f" and unicodedata.category(char)[0] in "LM":
                options = [(run[0], 0.0)]
            else:
                options = [(" ", 0.0)]
            after: dict = {}
            for (a, b), (cost, link) in paths.items():
                for letters, price in options:
                    x, y, price = a, b, price + cost
                    for letter in letters:
                        z = ord(letter) - 96 if "a" <= letter <= "z" else 0
                        price += self.costs[x][y][z]
                        x, y = y, z
                    if (x, y) not in after or price < after[x, y][0]:
                        after[x, y] = price, (link, letters)
            paths = after
        (_, link), found = min(((cost + self.costs[a][b][0], link) for (a, b), (cost, link) in paths.items()), key=lambda p: p[0]), []
        while link:
            link, letters = link
            found.append(letters)
        return "".join(reversed(found))

    def word(self, written: str) -> str:
        """A lower-case word as read, without the marks around it."""
        if (found := self.known.get(written)) is None:
            core = written.strip(_MARKS)
            plain = core.isalpha() or not any("a" <= c <= "z" for c in core)
            if plain and not _REPEATED.search(core):
                found = core
            else:
                found = self.read(_EDGES.sub("", written))
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            if len(written) <= REMEMBERED_LENGTH:
                self.known[written] = found
        return found

    def restore(self, text: str) -> str:
        """The whole text in lower case with its disguised words restored."""
        text = _SPACED.sub(lambda m: self.read(m[0], spaced=True), text.lower())
        return " ".join(map(self.word, text.split()))

    def words(self, text: str) -> set[str]:
        """The distinct restored words of a text."""
        text = text.lower()
        found = set(map(self.word, set(text.split())))
        for run in _SPACED.finditer(text):
            joined = self.read(re.sub(r"[ .\-_]", "", run[0]))
            found |= {joined, joined[1:], *self.read(run[0], spaced=True).split()}  # the first letter may be a word
        return found


def terms(word: str) -> set[str]:
    """A word and its beginnings, which end in a hyphen."""
    return {word, *(word[:n] + "-" for n in STEMS if len(word) > n)}


@dataclass(frozen=True)
class Model:
    """Letter costs, a weight for each telling term, and the intercept."""

    costs: np.ndarray
    weights: dict[str, float]
    intercept: float


def restored(docs: DataFrame, costs: np.ndarray, text: str = "text") -> DataFrame:
    """Add the column ``restored``: each text as the decoder reads it; null stays null."""

    def read(batches: Iterator) -> Iterator:
        decoder = Decoder(costs)
        for texts in batches:
            yield texts.map(decoder.restore, na_action="ignore")

    import pandas as pd

    read.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("restored", F.pandas_udf(read, "string")(text))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn the letters of all ``docs``, and toxic words from at most ``SAMPLE`` of ``labels``.

    Rows with a null label are left out.  Without any labelled text every score is 0.
    """
    costs = letter_model(docs, text)
    sample = (
        labels.where(F.col(label).isNotNull()).select(F.col(key).alias("id"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(costs)
        for batch in batches:
            words = [list(set().union(*map(terms, decoder.words(x or "")))) for x in batch.column(1).to_pylist()]
            yield pa.record_batch({"label": batch.column(0), "words": pa.array(words, pa.list_(pa.string()))})

    chosen = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    rows = stored(chosen.select("label", "text").mapInArrow(read, "label double, words array<string>"), "labelled")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < toxic < n:
        return Model(costs, {}, math.inf if toxic else -math.inf)
    # terms whose share of toxic texts is no chance; others would only fill the driver's memory
    rate = toxic / n
    found = (
        rows.select("label", F.explode("words").alias("word")).where("word <> ''").groupBy("word")
        .agg(F.count("*").alias("n"), F.avg("label").alias("share")).where("n > 2")
        .where(F.abs(F.col("share") - rate) * F.sqrt("n") >= TELLING * math.sqrt(rate * (1 - rate)))
    )
    vocabulary = [r["word"] for r in found.select("word").orderBy("word").collect()]
    if not vocabulary:
        return Model(costs, {}, math.log(toxic / (n - toxic)))
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features").setBinary(True)
    fitted = LogisticRegression(
        maxIter=60, regParam=0.0001, elasticNetParam=1.0, standardization=False
    ).fit(vectors.transform(rows))
    weights = {w: float(x) for w, x in zip(vocabulary, fitted.coefficients.toArray()) if x}
    return Model(costs, weights, float(fitted.intercept))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: ``key`` and ``score``, the chance that it is toxic.

    One row per input row; a null text counts as empty and has a score too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, weight, telling = Decoder(model.costs), model.weights, {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                found = set()
                for word in decoder.words(text.as_py() or ""):
                    if (own := telling.get(word)) is None:
                        # most words have none, and an empty tuple takes no memory of its own
                        own = telling[word] = tuple(terms(word) & weight.keys())
                    if own:
                        found.update(own)
                if len(telling) > REMEMBERED_WORDS:
                    telling.clear()
                total = min(max(model.intercept + sum(weight[w] for w in sorted(found)), -500.0), 500.0)
                scores.append(1 / (1 + math.exp(-total)))
            yield pa.record_batch({key: batch.column(0), "score": pa.array(scores, pa.float64())})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(read, f"`{key}` {kind}, score double")


def held_out(key: str = "doc_id") -> Column:
    """One document in five, whose label is never learned."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def scored_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Score ``docs`` by the labels that are not held out; ``key`` names the rows of the result."""
    return score(docs, train(docs, labels.where(~held_out())), key)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the documents under ``root``."""
    found = scored_texts(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
