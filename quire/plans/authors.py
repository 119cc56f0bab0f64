"""Clustering jobs over author rows.

The chain: six author-row fields -> tokens -> one Word2Vec model per field
-> mean token vectors -> 768-value feature vector -> three principal
components -> four k-means clusters.  It runs on an extracted author table
(``author_records``) or straight from the document store.

Fits use every input row, repeated rows as often as they appear; keyed
outputs give one row per key.  The tokens feed six fits and are persisted
for them; the labelled rows are written to the run's folder before the
keyed outputs and centres are derived, which cuts the lineage and keeps the
fits from being re-run by each consumer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import PCAModel, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import clustering as C
from quire.operators import extract as X
from quire.operators import features as FT
from quire.operators import similarity as S
from quire.plans import documents
from quire.session import spread, work_dir
from quire.sources.tables import read_table

FIELDS = X.AUTHOR_FIELDS
RECORDS = "author_records"


def extracted_rows(spark: SparkSession, root: str) -> DataFrame:
    """``author_records`` without NULLs in the six fields: the chain's input."""
    rows = read_table(spark, root, RECORDS).select("row_id", *FIELDS)
    return X.drop_null_rows(rows)


@dataclass
class ClusterRun:
    """Outputs of one clustering run."""

    labelled: str
    assignments: str
    centers: str
    components: DataFrame
    silhouette: float | None


def cluster_rows(
    rows: DataFrame,
    key: list[str],
    out: str,
    settings: FT.EmbeddingSettings = FT.EmbeddingSettings(),
    components: int = 3,
    k: int = 4,
    seed: int = 1,
    with_silhouette: bool = False,
    model: str | None = None,
) -> ClusterRun:
    """Embed, reduce and cluster ``rows``; write labelled rows, assignments and centres.

    ``<out>/labelled`` holds every input row (repeats included) with its
    ``pca_features`` and ``prediction``; ``<out>/assignments`` one row per
    key; ``<out>/centers`` the mean and size of each cluster over all rows.
    ``out`` must not hold a previous run: nothing existing is replaced.  With
    ``model``, the fitted chain is saved there for :func:`label_rows`.
    """
    spark = rows.sparkSession
    tokens = FT.tokenize(spread(rows.select(*key, *FIELDS))).persist()
    try:
        models = FT.fit_word_vectors(tokens, FIELDS, settings)
        embedded = FT.assemble(FT.embed(tokens, models), [FT.emb_col(f) for f in FIELDS])
        comps, pca_model = FT.fit_pca(embedded, components)
        projected = FT.project(embedded.select(*key, "features"), comps, pca_model).select(*key, "pca_features")
        projected.write.parquet(f"{out}/projected")
    finally:
        tokens.unpersist()
    projected = spark.read.parquet(f"{out}/projected")
    km = C.kmeans_fit(projected, "pca_features", k=k, seed=seed)
    labelled = C.renumber(C.kmeans_label(projected, km, "pca_features"), key)
    labelled.write.parquet(f"{out}/labelled")
    labelled = spark.read.parquet(f"{out}/labelled")
    assignments = labelled.dropDuplicates(key)
    assignments.write.parquet(f"{out}/assignments")
    C.cluster_means(labelled, "pca_features", dims=components).write.parquet(f"{out}/centers")
    if model:
        for field, words in models.items():
            words.save(f"{model}/words/{field}")
        pca_model.save(f"{model}/pca")
        spark.read.parquet(f"{out}/centers").write.parquet(f"{model}/centers")
    sil = None
    if with_silhouette:
        sil = C.silhouette(spark.read.parquet(f"{out}/assignments"), "pca_features", "prediction")
    return ClusterRun(f"{out}/labelled", f"{out}/assignments", f"{out}/centers", FT.components_frame(spark, comps), sil)


def label_rows(rows: DataFrame, key: list[str], model: str) -> DataFrame:
    """Label author rows with a chain that :func:`cluster_rows` saved, without training again.

    Returns ``key``, ``pca_features``, ``distances`` (to the saved centres, in the
    order of their clusters) and ``prediction``, the place of the smallest distance
    and the first of equal ones.  Every row is labelled on its own.  A token that
    the model does not know adds nothing to its field's mean but counts in it.
    """
    spark = rows.sparkSession
    words = {field: Word2VecModel.load(f"{model}/words/{field}") for field in FIELDS}
    pca_model = PCAModel.load(f"{model}/pca")
    centers = [row["center"] for row in spark.read.parquet(f"{model}/centers").orderBy("cluster").collect()]  # a row a cluster
    embedded = FT.assemble(FT.embed(FT.tokenize(rows.select(*key, *FIELDS)), words), [FT.emb_col(f) for f in FIELDS])
    projected = FT.project(embedded.select(*key, "features"), FT.signed_components(pca_model), pca_model)
    distance = lambda center: F.sqrt(F.aggregate(
        F.zip_with("pca_features", F.array(*map(F.lit, center)), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b
    ))
    found = projected.select(*key, "pca_features", F.array(*map(distance, centers)).alias("distances"))
    return found.withColumn("prediction", (F.array_position("distances", F.array_min("distances")) - 1).cast("int"))


def _run(spark: SparkSession, root: str, **kw) -> ClusterRun:
    return cluster_rows(extracted_rows(spark, root), ["row_id"], work_dir(spark, "author_clusters"), **kw)


def tokenize_fields(spark: SparkSession, root: str) -> DataFrame:
    """The six fields of each extracted author row as token arrays."""
    rows = extracted_rows(spark, root).dropDuplicates(["row_id"])
    return FT.tokenize(rows).select("row_id", *[FT.tokens_col(f) for f in FIELDS])


def token_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every field's Word2Vec vocabulary with its 128-value vectors."""
    tokens = FT.tokenize(spread(extracted_rows(spark, root))).persist()
    try:
        vocab = FT.vocabulary(FT.fit_word_vectors(tokens, FIELDS))
        out = work_dir(spark, "token_vocabulary")
        vocab.write.parquet(out)
    finally:
        tokens.unpersist()
    return spark.read.parquet(out)


def field_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each field of each extracted author row as the mean of its token vectors."""
    tokens = FT.tokenize(spread(extracted_rows(spark, root))).persist()
    try:
        models = FT.fit_word_vectors(tokens, FIELDS)
        emb = FT.embed(tokens.dropDuplicates(["row_id"]), models).select(
            "row_id", *[vector_to_array(FT.emb_col(f)).alias(FT.emb_col(f)) for f in FIELDS]
        )
        out = work_dir(spark, "field_embeddings")
        emb.write.parquet(out)
    finally:
        tokens.unpersist()
    return spark.read.parquet(out)


def extracted_author_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The clustering chain on the extracted author table: one labelled row per row_id."""
    run = _run(spark, root)
    return spark.read.parquet(run.assignments).select("row_id", "pca_features", "prediction")


def author_cluster_centers(spark: SparkSession, root: str) -> DataFrame:
    """Centres and sizes of the extracted-author clusters."""
    run = _run(spark, root)
    return spark.read.parquet(run.centers)


def fit_components(rows: DataFrame, key: list[str], components: int = 3, settings: FT.EmbeddingSettings = FT.EmbeddingSettings()) -> DataFrame:
    """Embed ``rows`` and fit the principal directions only (no projection, no clustering)."""
    spark = rows.sparkSession
    tokens = FT.tokenize(spread(rows.select(*key, *FIELDS))).persist()
    try:
        models = FT.fit_word_vectors(tokens, FIELDS, settings)
        embedded = FT.assemble(FT.embed(tokens, models), [FT.emb_col(f) for f in FIELDS])
        comps, _ = FT.fit_pca(embedded, components)
    finally:
        tokens.unpersist()
    return FT.components_frame(spark, comps)


def pca_components(spark: SparkSession, root: str) -> DataFrame:
    """The three principal directions of the author feature vectors, with variance shares."""
    return fit_components(extracted_rows(spark, root), ["row_id"])


def author_cluster_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette of the extracted-author clustering (squared Euclidean)."""
    run = _run(spark, root, with_silhouette=True)
    return C.silhouette_frame(spark, run.silhouette)


def _clustered_authors(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The author table of the stored documents, and the cluster of each of its rows."""
    base = work_dir(spark, "author_clusters_docs")
    documents.write_author_table(documents.store_rows(spark, root), f"{base}/authors")
    rows = spark.read.parquet(f"{base}/authors")
    run = cluster_rows(rows, ["doc_id", "author_pos"], f"{base}/run")
    return rows, spark.read.parquet(run.assignments)


def author_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: documents -> author table -> embeddings -> PCA -> k-means labels."""
    return _clustered_authors(spark, root)[1].select("doc_id", "author_pos", "pca_features", "prediction")


def label_new_authors(spark: SparkSession, root: str, since: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Train the author clustering on documents stored before ``since``, save it, and label the authors of later ones."""
    base, key = work_dir(spark, "author_model"), ["doc_id", "author_pos"]
    docs, start = read_table(spark, root, documents.DOCS), F.lit(since).cast("timestamp")
    documents.write_author_table(docs.where(F.col("stored_at") < start), f"{base}/known")
    documents.write_author_table(docs.where(F.col("stored_at") >= start), f"{base}/new")
    cluster_rows(spark.read.parquet(f"{base}/known"), key, f"{base}/run", model=f"{base}/model")
    return label_rows(spark.read.parquet(f"{base}/new"), key, f"{base}/model")


def author_cluster_scatter(spark: SparkSession, root: str) -> DataFrame:
    """The table behind a plot of the author clusters: every row's first two components, and the centres."""
    cluster = F.col("prediction").cast("int").alias("cluster")
    points = _clustered_authors(spark, root)[1].select(
        F.lit("point").alias("kind"), "doc_id", "author_pos", cluster,
        F.col("pca_features")[0].alias("x"), F.col("pca_features")[1].alias("y"),
    )
    centers = points.groupBy("cluster").agg(F.avg("x").alias("x"), F.avg("y").alias("y")).select(
        F.lit("center").alias("kind"), F.col("cluster").cast("long").alias("doc_id"), F.lit(-1).alias("author_pos"),
        "cluster", "x", "y",
    )
    return points.unionByName(centers)


def author_cluster_profile(spark: SparkSession, root: str, values: int = 10) -> DataFrame:
    """The most frequent values of every field in each author cluster, to tell what a cluster stands for."""
    rows, assigned = _clustered_authors(spark, root)
    labelled = rows.join(assigned.select("doc_id", "author_pos", F.col("prediction").cast("int").alias("cluster")), ["doc_id", "author_pos"])
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS]))
    counts = labelled.select("cluster", pairs.alias("pair")).groupBy("cluster", "pair.field", "pair.value").agg(
        F.count("*").alias("author_rows")
    )
    sizes = assigned.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(F.count("*").alias("cluster_rows"))
    best = Window.partitionBy("cluster", "field").orderBy(F.desc("author_rows"), "value")
    top = counts.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= values).drop("_rank")
    return top.join(F.broadcast(sizes), "cluster").select("cluster", "field", "value", "author_rows", "cluster_rows")


def _similarity(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "author_similarity")
    extracted_rows(spark, root).dropDuplicates(["row_id"]).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    tokens = FT.tokenize(spread(rows)).persist()
    try:
        models = FT.fit_word_vectors(tokens, FIELDS)
    finally:
        tokens.unpersist()
    features = lambda df: FT.assemble(FT.embed(FT.tokenize(df), models), [FT.emb_col(f) for f in FIELDS])
    dims = len(FIELDS) * FT.EmbeddingSettings().vector_size
    edges = S.similarity_edges(rows, "row_id", "features", dims, vectors=features)
    edges.write.parquet(f"{base}/edges")
    return spark.read.parquet(f"{base}/edges")


def author_similarity_edges(spark: SparkSession, root: str) -> DataFrame:
    """Approximate nearest-neighbour similarity edges between author feature vectors."""
    return _similarity(spark, root)


def pic_author_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Power iteration clustering of author rows into three clusters over their similarity edges."""
    edges = _similarity(spark, root)
    assigned = C.pic_assign(edges, k=3, max_iter=20, init="degree")
    labelled = assigned.select(F.col("id").alias("row_id"), F.col("cluster").alias("_raw"))
    return C.renumber(labelled, ["row_id"], out="cluster").select("row_id", "cluster")


def drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the extracted author table with no NULL in the six fields, repeats kept."""
    rows = read_table(spark, root, RECORDS).drop("extracted_at")
    return X.drop_null_rows(rows)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 rows of the extracted author table in row_id order."""
    return X.preview_rows(drop_null_rows(spark, root), ["row_id"], 20)
