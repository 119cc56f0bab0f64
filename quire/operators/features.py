"""Author rows -> tokens -> per-field word vectors -> one feature vector -> PCA.

Every field gets its own skip-gram Word2Vec model; a row's field embedding
is the mean of its token vectors.  The six embeddings are concatenated in
field order and reduced to three principal components.  All fitting is
MLlib's: the tokenizer, Word2Vec, the assembler and PCA run in the JVM.

Scale notes.  A Word2Vec model keeps its whole vocabulary on the driver
and broadcasts it for ``transform``; with ``min_count=0`` that is every
distinct token times ``vector_size`` floats, so ``min_count`` and
``num_partitions`` are parameters.  PCA gathers only a
``d x d`` covariance (768 x 768 here) on the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, Tokenizer, VectorAssembler, Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.extract import AUTHOR_FIELDS


@dataclass(frozen=True)
class EmbeddingSettings:
    """Word2Vec settings, one model per field."""

    vector_size: int = 128
    min_count: int = 0
    window: int = 5
    max_iter: int = 1
    step_size: float = 0.025
    seed: int = 1
    #: Tasks that train each model; with more than one, repeated runs give different vectors.
    num_partitions: int = 1


def tokens_col(field: str) -> str:
    return f"{field}_tokens"


def emb_col(field: str) -> str:
    return f"{field}_emb"


def tokenize(df: DataFrame, fields: list[str] = AUTHOR_FIELDS) -> DataFrame:
    """Add ``<field>_tokens``: lower-cased and split at ASCII white space.

    Leading and inner empty tokens are kept, trailing ones dropped; ``''``
    gives ``['']`` and a blank value ``[]``.  Fields must not be NULL.
    """
    out = df
    for f in fields:
        out = Tokenizer(inputCol=f, outputCol=tokens_col(f)).transform(out)
    return out


def check_vocabulary(tokens: DataFrame, fields: list[str] = AUTHOR_FIELDS) -> None:
    """Fail clearly when a field has no token to learn from (one pass, one row back)."""
    sizes = tokens.agg(*[F.max(F.size(tokens_col(f))).alias(f) for f in fields]).first()
    empty = [f for f in fields if sizes is None or not sizes[f] or sizes[f] <= 0]
    if empty:
        raise ValueError(f"empty vocabulary: no tokens to train word vectors for {', '.join(empty)}")


def fit_word_vectors(tokens: DataFrame, fields: list[str] = AUTHOR_FIELDS, settings: EmbeddingSettings = EmbeddingSettings()) -> dict[str, Word2VecModel]:
    """One skip-gram model per field, each trained on that field's token arrays.

    The models are independent, so their fits are submitted together from
    driver threads and run as concurrent Spark jobs; each fit trains on
    ``num_partitions`` partitions, so running them one by one would leave
    most of the cluster idle.  Callers should persist ``tokens`` first.
    """
    check_vocabulary(tokens, fields)

    def fit(f: str) -> Word2VecModel:
        w2v = Word2Vec(
            vectorSize=settings.vector_size, minCount=settings.min_count, windowSize=settings.window,
            maxIter=settings.max_iter, stepSize=settings.step_size, seed=settings.seed,
            numPartitions=settings.num_partitions, inputCol=tokens_col(f), outputCol=emb_col(f),
        )
        return w2v.fit(tokens.select(tokens_col(f)))

    with ThreadPoolExecutor(max_workers=len(fields)) as pool:
        fitted = list(pool.map(fit, fields))
    return dict(zip(fields, fitted))


def vocabulary(models: dict[str, Word2VecModel]) -> DataFrame:
    """``field, token, vector array<double>`` for every model."""
    parts = [
        m.getVectors().select(F.lit(f).alias("field"), F.col("word").alias("token"), vector_to_array("vector").alias("vector"))
        for f, m in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def embed(tokens: DataFrame, models: dict[str, Word2VecModel]) -> DataFrame:
    """Add ``<field>_emb`` (vectors): the mean of the field's token vectors.

    A token missing from the vocabulary adds zero but counts in the divisor;
    no tokens give a zero vector.
    """
    out = tokens
    for m in models.values():
        out = m.transform(out)
    return out


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Concatenate vector or numeric columns, in order, into one vector; no scaling."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error").transform(df)


@dataclass
class Components:
    """Fitted principal directions, each signed so its largest-magnitude loading is positive."""

    loadings: np.ndarray  # d x k
    explained: np.ndarray  # k
    signs: list[float]


def fit_pca(df: DataFrame, k: int = 3, features: str = "features") -> tuple[Components, object]:
    """Fit ``k`` principal components (sample covariance, mean-centred)."""
    model = PCA(k=k, inputCol=features, outputCol="_pca").fit(df.select(features))
    return signed_components(model), model


def signed_components(model) -> Components:
    """The directions of a fitted or loaded PCA model; it gives the same signs whenever it is asked."""
    pc = model.pc.toArray()
    signs = []
    for j in range(pc.shape[1]):
        idx = int(np.argmax(np.abs(pc[:, j])))
        signs.append(1.0 if pc[idx, j] >= 0 else -1.0)
    loadings = pc * np.array(signs)[None, :]
    return Components(loadings, model.explainedVariance.toArray(), signs)


def project(df: DataFrame, comps: Components, model, out: str = "pca_features") -> DataFrame:
    """Dot product of each (uncentred) feature vector with each component, as ``array<double>``."""
    signs = F.array(*[F.lit(s) for s in comps.signs])
    raw = vector_to_array(F.col("_pca"))
    return model.transform(df).withColumn(out, F.zip_with(raw, signs, lambda x, s: x * s)).drop("_pca")


def components_frame(spark, comps: Components) -> DataFrame:
    """One row per component: ``component, loadings array<double>, explained``."""
    rows = [
        (j, [float(x) for x in comps.loadings[:, j]], float(comps.explained[j]))
        for j in range(comps.loadings.shape[1])
    ]
    return spark.createDataFrame(rows, "component int, loadings array<double>, explained double")


def concat_arrays(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Assemble ``array<double>`` columns, in order, into one ``array<double>``.

    The assembly is MLlib's ``VectorAssembler`` (values unchanged, no
    scaling); arrays go in as dense vectors and come back as arrays.
    """
    tmp = [f"_in{i}" for i in range(len(cols))]
    staged = df.select("*", *[array_to_vector(c).alias(t) for c, t in zip(cols, tmp)])
    assembled = assemble(staged, tmp, "_assembled")
    return assembled.withColumn(out, vector_to_array("_assembled")).drop("_assembled", *tmp)


def field_vectors(df: DataFrame, cols: list[str], suffix: str = "_vec") -> DataFrame:
    """Carry each field's values as its own feature vector column, unchanged."""
    out = df
    for c in cols:
        out = concat_arrays(out, [c], f"{c}{suffix}")
    return out


def fit_pca_arrays(df: DataFrame, coords: str, k: int = 3) -> tuple[Components, object]:
    """:func:`fit_pca` on an ``array<double>`` column."""
    return fit_pca(df.select(array_to_vector(coords).alias("features")), k)


def project_arrays(df: DataFrame, coords: str, comps: Components, model, out: str = "pca_features") -> DataFrame:
    """:func:`project` for an ``array<double>`` column."""
    return project(df.withColumn("features", array_to_vector(coords)), comps, model, out).drop("features")
