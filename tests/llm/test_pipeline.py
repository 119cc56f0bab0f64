"""The corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_one_row_of_each_text(spark, tmp_path):
    # invented texts
    long = " ".join(f"word{i}" for i in range(60))
    item = " ".join(f"item{i}" for i in range(20))
    rows = [
        (1, "same"), (5, "same"), (5, "same"), (5, "another text of five"), (None, "no id"), (None, "no id"), (None, None), (7, ""),
        (8, long), (8, f"{long} end"), (9, f"{long} stop"), (10, item), (None, item), (10, "a clean text with the id of another"),
    ]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, row string, doc string").repartition(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (5, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "row", "doc"]
        if name == "exact dedup":
            assert sorted(r.text or "" for r in docs.collect()) == sorted({t or "" for _, t in rows})
    kept = {(r.doc_id, r.text or "") for r in docs.collect()}
    assert kept - {(8, long), (8, f"{long} end")} == {
        (5, "same"), (5, "another text of five"), (None, "no id"), (7, ""), (10, "a clean text with the id of another"),
    } and len(kept) == docs.count() == 6


def test_run_packs_every_text_that_is_left(spark, tmp_path):
    # invented texts: a copy, a near copy and a benchmark passage go
    words = [" ".join(f"word{i}{k}" for i in range(50)) for k in "abcd"]
    rows = [(1, words[0]), (2, words[0]), (3, words[1]), (4, words[1] + " end"), (5, words[2]), (6, words[3] * 100)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, words[2])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (5, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(pieces["doc_id"]) == {2, 3, 6} and all(len(x) == 4 * n for x, n in zip(pieces["ids"], pieces["length"]))
    assert pieces["length"].max() == 2048 and all(pieces.groupby("sequence_id")["length"].sum() <= 4096)


def test_stages_get_texts_in_small_batches(spark, tmp_path, monkeypatch):
    seen = []

    def look(spark, docs, root):
        seen.append(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch"))
        return docs

    spark.createDataFrame([(1, "text")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("look", look)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1 and seen == ["4m"]
