"""Laws of the learned outputs: tokens, word vectors, PCA, k-means, silhouette."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quire.operators import features as FT
from quire.plans import authors as A

FIELDS = A.FIELDS


@pytest.fixture(scope="module")
def run(spark, sf001):
    return A._run(spark, sf001, with_silhouette=True)


def test_tokenizer_rules(spark):
    df = spark.createDataFrame([("A  B ",), (" A",), ("",), ("  ",), ("x　Y",)], "f string")
    got = [r.f_tokens for r in FT.tokenize(df, ["f"]).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x　y"]]


def test_embedding_is_mean_of_vocabulary(spark):
    # Made-up rows: two fields with repeated and unseen tokens.
    rows = spark.createDataFrame(
        [(1, "a b", "x"), (2, "b c", "x y"), (3, "a a", "y"), (3, "a a", "y")], "row_id long, f string, g string"
    )
    tokens = FT.tokenize(rows, ["f", "g"])
    models = FT.fit_word_vectors(tokens, ["f", "g"], FT.EmbeddingSettings(vector_size=8))
    vocab = {(r.field, r.token): np.array(r.vector) for r in FT.vocabulary(models).collect()}
    assert {t for (f, t) in vocab if f == "f"} == {"a", "b", "c"}
    emb = FT.embed(tokens, models).select("row_id", "f_tokens", F.col("f_emb")).collect()
    for r in emb:
        want = np.mean([vocab[("f", t)] for t in r.f_tokens], axis=0)
        assert np.allclose(r.f_emb.toArray(), want, atol=1e-6)


def test_empty_vocabulary_fails_clearly(spark):
    rows = spark.createDataFrame([(1, "  ")], "row_id long, f string")
    with pytest.raises(ValueError, match="empty vocabulary"):
        FT.fit_word_vectors(FT.tokenize(rows, ["f"]), ["f"])


def test_pca_components_are_signed_orthonormal(run):
    comps = run.components.orderBy("component").collect()
    L = np.array([c.loadings for c in comps])
    assert L.shape == (3, 768)
    assert np.allclose(L @ L.T, np.eye(3), atol=1e-8)
    for row in L:
        assert row[np.argmax(np.abs(row))] > 0
    ex = [c.explained for c in comps]
    assert ex[0] >= ex[1] >= ex[2] and sum(ex) <= 1 + 1e-9


def test_assignments_keys_and_nearest_centre(spark, sf001, run):
    rows = A.extracted_rows(spark, sf001)
    labelled = spark.read.parquet(run.assignments)
    assert labelled.count() == rows.select("row_id").distinct().count()
    assert labelled.select("row_id").distinct().count() == labelled.count()
    all_rows = spark.read.parquet(run.labelled).collect()
    pts = np.array([r.pca_features for r in all_rows])
    lab = np.array([r.prediction for r in all_rows])
    assert np.isfinite(pts).all() and set(lab) <= {0, 1, 2, 3}
    means = {c: pts[lab == c].mean(axis=0) for c in set(lab)}
    for p, c in zip(pts, lab):
        own = np.linalg.norm(p - means[c])
        assert all(own <= np.linalg.norm(p - m) + 1e-9 for m in means.values())
    firsts = sorted((min(r.row_id for r in all_rows if r.prediction == c), c) for c in set(lab))
    assert [c for _, c in firsts] == sorted(set(lab))


def test_centers_agree_with_assignments(spark, run):
    labelled = spark.read.parquet(run.labelled).collect()
    centers = {r.cluster: r for r in spark.read.parquet(run.centers).collect()}
    for c, r in centers.items():
        members = np.array([x.pca_features for x in labelled if x.prediction == c])
        assert r.size == len(members)
        assert np.allclose(r.center, members.mean(axis=0), atol=1e-9)


def test_silhouette_matches_definition(spark, run):
    rows = spark.read.parquet(run.assignments).collect()
    pts = np.array([r.pca_features for r in rows])
    lab = np.array([r.prediction for r in rows])
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert abs(float(np.mean(s)) - run.silhouette) < 1e-6


def test_reruns_agree(spark, sf001, run):
    again = A._run(spark, sf001)
    a = {r.row_id: (r.prediction, tuple(round(x, 9) for x in r.pca_features)) for r in spark.read.parquet(run.assignments).collect()}
    b = {r.row_id: (r.prediction, tuple(round(x, 9) for x in r.pca_features)) for r in spark.read.parquet(again.assignments).collect()}
    assert a == b


def test_pca_components_query(spark, sf001):
    comps = A.pca_components(spark, sf001).orderBy("component").collect()
    L = np.array([c.loadings for c in comps])
    assert [c.component for c in comps] == [0, 1, 2]
    assert np.allclose(L @ L.T, np.eye(3), atol=1e-8)
    assert all(row[np.argmax(np.abs(row))] > 0 for row in L)


def _tokens(value: str) -> list[str]:
    """The tokenizer rule: lower-case, split at ASCII white space, drop trailing empties."""
    import re

    parts = re.split(r"[ \t\n\x0b\x0c\r]", value.lower())
    if value == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _input_rows(sf001):
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{sf001}/author_records.parquet").to_pylist()
    return [r for r in rows if all(r[f] is not None for f in FIELDS)]


def test_tokenize_fields_real_rows(spark, sf001):
    want = {r["row_id"]: tuple(tuple(_tokens(r[f])) for f in FIELDS) for r in _input_rows(sf001)}
    got = {r.row_id: tuple(tuple(r[f"{f}_tokens"]) for f in FIELDS) for r in A.tokenize_fields(spark, sf001).collect()}
    assert got == want


def test_vocabulary_and_embeddings_real_rows(spark, sf001):
    rows = _input_rows(sf001)
    vocab = A.token_vocabulary(spark, sf001).collect()
    for f in FIELDS:
        assert {v.token for v in vocab if v.field == f} == {t for r in rows for t in _tokens(r[f])}
    assert all(len(v.vector) == 128 and np.isfinite(v.vector).all() for v in vocab)
    table = {(v.field, v.token): np.array(v.vector) for v in vocab}
    emb = {r.row_id: r for r in A.field_embeddings(spark, sf001).collect()}
    for r in rows[:300]:
        e = emb[r["row_id"]]
        for f in FIELDS:
            toks = _tokens(r[f])
            want = np.mean([table[(f, t)] for t in toks], axis=0) if toks else np.zeros(128)
            assert np.allclose(e[f"{f}_emb"], want, atol=1e-6)
