"""A saved author clustering and the labels it gives to later documents."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from quire.operators.features import EmbeddingSettings
from quire.plans import authors, documents

KEY = ["doc_id", "author_pos"]


def test_new_authors_get_labels_of_the_saved_model(spark, sf001):
    found = {(r.doc_id, r.author_pos): r for r in authors.label_new_authors(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/article_docs.parquet").select("doc_id", "stored_at").distinct().collect()
    stored = {r.doc_id: r.stored_at for r in docs}
    rows = documents.author_table(spark, sf001).collect()
    cut = spark.sql("SELECT timestamp'2026-01-01T00:00:00Z'").first()[0]
    assert set(found) == {(r.doc_id, r.author_pos) for r in rows if stored[r.doc_id] >= cut} and found
    values = {}
    for r in rows:
        if (r.doc_id, r.author_pos) in found:
            own = found[(r.doc_id, r.author_pos)]
            assert len(own.pca_features) == 3 and all(map(math.isfinite, own.pca_features)) and 1 <= len(own.distances) <= 4
            assert own.prediction == own.distances.index(min(own.distances))
            same = tuple(r[f].lower() for f in authors.FIELDS)
            assert values.setdefault(same, own.pca_features) == own.pca_features


def test_training_rows_keep_their_labels_and_rows_do_not_touch_each_other(spark, sf001, tmp_path):
    rows = authors.extracted_rows(spark, sf001).dropDuplicates(["row_id"]).limit(400).persist()
    small = EmbeddingSettings(vector_size=8)
    run = authors.cluster_rows(rows, ["row_id"], str(tmp_path / "run"), small, model=str(tmp_path / "model"))
    trained = {r.row_id: r for r in spark.read.parquet(run.assignments).collect()}
    label = lambda df: {r.row_id: (r.pca_features, r.prediction) for r in authors.label_rows(df, ["row_id"], str(tmp_path / "model")).collect()}
    again = label(rows)
    assert all(math.dist(again[k][0], r.pca_features) < 1e-9 for k, r in trained.items())
    assert sum(again[k][1] == r.prediction for k, r in trained.items()) >= 0.97 * len(trained)
    # made-up names that the model has never seen, beside half of the known rows
    half = rows.where("row_id % 2 = 0")
    unseen = half.limit(3).withColumn("author", F.lit("Never Seen")).withColumn("row_id", F.col("row_id") + 1)
    assert {k: v for k, v in label(half.unionByName(unseen)).items() if k % 2 == 0} == {k: v for k, v in again.items() if k % 2 == 0}


def test_no_training_rows_fail_clearly(spark, tmp_path):
    doc = '{"journalInfo": {"journal-name": "J"}, "articleInfo": {"author-group": {"author": "Kim(Seoul)"}}}'
    late = datetime.datetime(2026, 5, 1)
    docs = spark.createDataFrame([(1, "k", 1, 0, late, late, doc)], "doc_id long, keyword string, page int, position int, fetched_at timestamp, stored_at timestamp, doc string")
    docs.write.parquet(str(tmp_path / "article_docs.parquet"))
    with pytest.raises(ValueError, match="empty vocabulary"):
        authors.label_new_authors(spark, str(tmp_path))
