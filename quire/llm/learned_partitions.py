"""Nearest neighbours by cosine, found in learned partitions.

The nearest-neighbour graph of a sample is cut into parts of equal size with few
edges between them.  A small network learns to tell from a vector alone in which
parts its neighbours lie.  It puts every row into its most probable part, and
sends each query to its most probable parts, as many as held-out rows of the
sample needed.  There the query is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored


@dataclass(frozen=True)
class Fit:
    """How the partitions are learned; only the graph and the network come from a sample, all rows are indexed."""

    sample: int = 8192
    neighbours: int = 10
    part_rows: int = 1500
    hidden: int = 128
    steps: int = 400
    #: Share of the held-out neighbours that the routes must reach.
    reach: float = 0.96
    #: Rows and queries that are compared in one task.
    block_rows: int = 20_000
    block_queries: int = 4_000


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest others of each unit vector, in blocks of rows."""
    found = np.empty((len(vectors), count), np.int64)
    for low in range(0, len(vectors), 1024):
        near = vectors[low : low + 1024] @ vectors.T
        near[np.arange(len(near)), low + np.arange(len(near))] = -np.inf
        found[low : low + 1024] = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return found


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) parts of equal size with few edges between them.

    Nodes are halved again and again: in the order of a slow eigenvector of the
    walk on the graph, then by exchanging equally many nodes that have more
    neighbours on the other side.
    """
    n = len(graph)
    label, rng = np.zeros(n, np.int64), np.random.default_rng(0)
    a, b = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    a, b = np.append(a, b), np.append(b, a)

    def halves(size: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Whether a node belongs to the upper half of its part by ``value``."""
        order = np.lexsort((value, label))
        place = np.empty(n, np.int64)
        place[order] = np.arange(n) - np.repeat(np.cumsum(size) - size, size)
        return place >= (size // 2)[label]

    while label.max() + 1 < parts:
        size = np.bincount(label)
        inside = label[a] == label[b]
        x, y = a[inside], b[inside]
        degree = np.maximum(np.bincount(x, minlength=n), 1)
        value = rng.standard_normal(n)
        for _ in range(60):
            value = value + np.bincount(x, value[y], n) / degree
            value -= (np.bincount(label, value) / size)[label]
            value /= np.sqrt(np.bincount(label, value**2) / size)[label] + 1e-300
        upper = halves(size, value)
        for _ in range(20):
            gain = np.bincount(x, np.where(upper[x] != upper[y], 1.0, -1.0), n) + rng.random(n) / 2
            gain[rng.random(n) < 0.5] = -np.inf  # neighbours should not change sides together
            willing = gain > 0
            side = 2 * label + upper
            moves = np.bincount(side, willing, 2 * len(size)).reshape(-1, 2).min(axis=1).astype(np.int64)
            order = np.lexsort((-gain, side))
            count = np.bincount(side, minlength=2 * len(size))
            place = np.empty(n, np.int64)
            place[order] = np.arange(n) - np.repeat(np.cumsum(count) - count, count)
            upper = upper ^ (place < moves[label])
        label = 2 * label + upper
    return label


class Router:
    """A network with one hidden layer that gives the probability of each part for a unit vector."""

    def __init__(self, vectors: np.ndarray, targets: np.ndarray, how: Fit):
        rng, parts = np.random.default_rng(0), targets.shape[1]
        sizes = (vectors.shape[1], how.hidden, parts)
        self.weights = [rng.standard_normal(s).astype(np.float32) * np.sqrt(2 / s[0]) for s in zip(sizes, sizes[1:])]
        self.weights += [np.zeros(s, np.float32) for s in sizes[1:]]
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, how.steps + 1):
            pick = rng.integers(0, len(vectors), 1024)
            x, rate = vectors[pick], 0.01 * (1 - step / (how.steps + 1))
            inner = np.maximum(x @ self.weights[0] + self.weights[2], 0)
            error = (self._probable(inner) - targets[pick]) / len(x)
            back = (error @ self.weights[1].T) * (inner > 0)
            for k, slope in enumerate((x.T @ back, inner.T @ error, back.sum(0), error.sum(0))):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)

    def _probable(self, inner: np.ndarray) -> np.ndarray:
        raw = inner @ self.weights[1] + self.weights[3]
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return self._probable(np.maximum(vectors @ self.weights[0] + self.weights[2], 0))


def _before(probable: np.ndarray) -> np.ndarray:
    """For each part, the probability of all parts that are tried before it."""
    order = np.argsort(-probable, axis=1, kind="stable")
    ranked = np.take_along_axis(probable, order, 1)
    before = np.empty_like(probable)
    np.put_along_axis(before, order, np.cumsum(ranked, axis=1) - ranked, 1)
    return before


def learned(vectors: np.ndarray, parts: int, how: Fit) -> tuple[Router, float]:
    """Learn ``parts`` partitions from unit vectors; returns the router and how much probability a route has to cover."""
    count = min(how.neighbours, len(vectors) - 1)
    graph = neighbour_graph(vectors, count)
    label = balanced_parts(graph, parts)
    targets = np.zeros((len(vectors), parts), np.float32)
    np.add.at(targets, (np.repeat(np.arange(len(vectors)), count), label[graph].ravel()), 1 / count)
    held = np.arange(len(vectors)) % 8 == 0
    router = Router(vectors[~held], targets[~held], how)
    probable = router.probabilities(vectors)
    place = probable.argmax(axis=1)
    return router, float(np.quantile(np.take_along_axis(_before(probable[held]), place[graph[held]], 1), how.reach))


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), kind).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; they are scaled by their largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _nearest_in_block(count: int):
    """Compare the queries of a block with its rows, and keep the ``count`` best ids of each query."""

    def match(table: pa.Table) -> pa.Table:
        asked = np.asarray(table["asked"])
        rows, queries = table.filter(pa.array(~asked)), table.filter(pa.array(asked))
        found: dict[str, list] = {"query_node": [], "id": [], "score": []}
        if len(rows) and len(queries):
            stored_rows, ids = _unit(_matrix(rows["vector"], float)), rows["ids"].to_pylist()
            names, wanted = queries["node"].to_pylist(), _unit(_matrix(queries["vector"], float))
            for low in range(0, len(names), 256):
                near = wanted[low : low + 256] @ stored_rows.T
                limit = np.partition(near, max(len(ids) - count, 0), axis=1)[:, max(len(ids) - count, 0)]
                for name, query, scores, least in zip(names[low : low + 256], wanted[low : low + 256], near, limit):
                    close = np.flatnonzero(scores >= least - 1e-9)  # the product of matrices may round equal pairs apart
                    exact = (stored_rows[close] * query).sum(axis=1)
                    best = sorted((-score, own) for score, at in zip(exact.tolist(), close) for own in ids[at])[:count]
                    found["query_node"] += [name] * len(best)
                    found["id"] += [own for _, own in best]
                    found["score"] += [-score for score, _ in best]
        kinds = (rows.schema.field("node").type, rows.schema.field("node").type, pa.float64())
        return pa.table([pa.array(column, kind) for column, kind in zip(found.values(), kinds)], list(found))

    return match


def nearest(
    vectors: DataFrame, queries: Column, count: int = 5, key: str = "vec_id", vector: str = "embedding", how: Fit = Fit()
) -> DataFrame:
    """The ``count`` nearest other rows of each row that ``queries`` is true for: query_id, rank, id, score.

    ``score`` is the cosine in double precision; of equal ones the smaller key comes
    first.  Rows without a key, and vectors that are null, zero, of another length
    than most, or hold null or non-finite components, take no part.  Rows that repeat
    key and vector count once.  Equal vectors are indexed once, with as many of their
    keys as an answer can hold, so large groups of copies cost no more than others.
    """
    spark, column = vectors.sparkSession, F.col(vector)
    rows = vectors.where(
        F.col(key).isNotNull() & column.isNotNull() & F.exists(column, lambda x: x != 0)
        & F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    ).select(
        F.col(key).alias("id"), column.alias("vector"), queries.alias("asked"),
        F.xxhash64(column).alias("a"), F.xxhash64(F.lit(1), column).alias("b"),
    )
    first = F.dense_rank().over(Window.partitionBy("a", "b").orderBy("id")) <= count + 1
    nodes = stored(
        rows.select("id", "vector", "a", "b", first.alias("first")).where("first").groupBy("a", "b").agg(
            F.min("id").alias("node"), F.sort_array(F.collect_set("id")).alias("ids"), F.first("vector").alias("vector")
        ),
        "vectors",
    )
    links = stored(rows.where("asked").select(F.col("id").alias("query"), "a", "b").distinct().join(nodes, ["a", "b"]).select("query", "node"), "queries")

    sample = nodes.select("vector").orderBy(F.xxhash64("a", "b"), "node").limit(how.sample).toArrow()["vector"].to_pylist()
    lengths = [len(x) for x in sample]
    length = max(set(lengths), key=lambda n: (lengths.count(n), n), default=0)
    sample = np.array([x for x in sample if len(x) == length], float)
    nodes = nodes.where(F.size("vector") == length)
    parts = 1 << max(0, int(np.ceil(np.log2(max(nodes.count(), 1) / how.part_rows))))
    while parts > max(1, len(sample) // 32):
        parts //= 2
    router, mass = learned(_unit(sample).astype(np.float32), parts, how) if parts > 1 else (None, 0.0)
    probable = lambda batch: (
        router.probabilities(_unit(_matrix(batch["vector"], float)).astype(np.float32)) if router else np.ones((len(batch), 1), np.float32)
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.select("node", "ids", "vector").schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                part = pa.array(probable(batch).argmax(axis=1).astype(np.int32))
                yield pa.record_batch([*batch.columns, part], [*batch.schema.names, "part"])

    index = stored(nodes.select("node", "ids", "vector").mapInArrow(place, f"{schema}, part int"), "index")
    sizes = np.zeros(parts, np.int64)
    for row in index.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                chance = probable(batch)
                order = np.argsort(-chance, axis=1, kind="stable")
                held = np.empty_like(order)
                np.put_along_axis(held, order, np.cumsum(sizes[order], axis=1) - sizes[order], 1)
                # a route goes on until it has met enough rows for a full answer
                query, part = np.nonzero((_before(chance) <= mass) | (held <= count))
                yield pa.record_batch(
                    [*batch.take(pa.array(query)).columns, pa.array(part.astype(np.int32))], [*batch.schema.names, "part"]
                )

    asked = nodes.join(links.select("node").distinct(), "node", "left_semi").select("node", "ids", "vector")
    routes = stored(asked.mapInArrow(route, f"{schema}, part int"), "routes")
    lots = lambda df, name, size: df.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    cuts = F.broadcast(lots(index, "row_lots", how.block_rows).join(lots(routes, "query_lots", how.block_queries), "part"))  # a row a part
    lot = lambda name: F.pmod(F.xxhash64("node"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    blocks = index.join(cuts, "part").select(
        "part", lot("row_lots").alias("rows"), every("query_lots").alias("queries"), "node", "ids", "vector", F.lit(False).alias("asked")
    ).union(routes.join(cuts, "part").select(
        "part", every("row_lots").alias("rows"), lot("query_lots").alias("queries"), "node", "ids", "vector", F.lit(True).alias("asked")
    ))
    kind = nodes.schema["node"].dataType.simpleString()
    found = blocks.groupBy("part", "rows", "queries").applyInArrow(
        _nearest_in_block(count + 1), f"query_node {kind}, id {kind}, score double"
    )
    best = lambda by: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "id"))
    found = found.withColumn("rank", best("query_node")).where(F.col("rank") <= count + 1).drop("rank")
    return (
        links.join(found, links["node"] == found["query_node"]).where("id <> query")
        .withColumn("rank", best("query")).where(F.col("rank") <= count)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings under ``root`` of every fiftieth."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
