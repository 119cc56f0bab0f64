"""Near duplicates by an exact Jaccard join on word shingles.

The join is a sparse matrix product of the document by shingle incidence with
itself, cut into blocks of columns.  Two sets of sizes n and m can only reach
the similarity if they overlap in a number of shingles that follows from n and
m, so of each set only the rarest columns are multiplied, and a pair whose
accumulated count is below its bound is discarded.  What is left is compared
on the full sets.  A sketch tells very common columns where a text is read; of
the columns that a set then posts, the sets that hold each one are counted, and
those with the most are left out.  So a passage that many texts quote makes no
pairs of them unless it is most of what they say.

Equal sets are one node of the graph, however many documents hold them.  Large
groups of near copies are joined through their most central member first;
afterwards only pairs from different components are multiplied, and only on
columns after which both sets have enough left to be similar.  So neither a
group nor the texts that just miss it make pairs of all their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm import counters
from quire.llm.tables import documents, stored
from quire.llm.wordhash import hashed_words, mix, shingles
from quire.operators.components import connected_components
from quire.session import small_batches

#: Counters of the frequency sketch (a power of two); its levels take one byte each.
SKETCH_SIZE = 1 << 22
#: A rare column of a set.  In its block, 32 bits tell a shingle from others but for a few chance pairs, which the
#: comparison of full sets removes.
_POSTING = np.dtype([("shingle", "<i8"), ("node", "<i8"), ("size", "<i4")])


def _sketch_slot(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - SKETCH_SIZE.bit_length() + 1)).astype(np.int64)


def shingle_levels(docs: DataFrame, text: str, width: int) -> tuple[np.ndarray, int]:
    """How common shingles are, as a level for each slot of a fixed-size sketch, and the count of all.

    Level 0 holds the slots that are no fuller than chance makes them; each
    level above stands for twice as many documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_SIZE, np.int32)
        for batch in batches:
            for _, words, size in hashed_words(batch.column(0)):
                if len(words):
                    np.add.at(counts, _sketch_slot(shingles(words, size, width)[0]), 1)
        yield from counters.slices(counts)

    counts = counters.total(docs.select(text).mapInArrow(count, counters.SCHEMA), SKETCH_SIZE)
    mean = counts.mean()
    chance = mean + 8 * np.sqrt(mean) + 8
    levels = np.ceil(np.log2(np.maximum(counts / chance, 1))).astype(np.uint8)
    return levels, int(counts.sum())


def _needed(size, percent: int):
    """Smallest overlap that a set of ``size`` has with any set similar to it."""
    return -(-size * percent // 100)


def _spare(needed):
    """How many columns a set posts beyond those that a similar set must meet; as many, the most frequent, are left out again.

    Neither this number nor what is never posted shrinks as sets grow, so a similar
    pair still meets on a column: together they are less than the larger set needs.
    """
    return needed // 2


def _left_out(percent: int) -> Column:
    """The spare columns of a set, from its size."""
    return F.floor(F.ceil(F.col("size") * percent / 100) / 2)


def _node(found: np.ndarray) -> np.int64:
    """One hash for a whole set, equal for equal sets."""
    place = np.arange(1, len(found) + 1, dtype=np.uint64)
    return mix(np.array([mix(found ^ mix(place)).sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0]


def _packed(rows: np.ndarray, bits: int) -> bytes:
    """Postings of one block, node by node; ``bits`` of each shingle are the block's own."""
    first = np.flatnonzero(np.append(True, rows["node"][1:] != rows["node"][:-1]))
    shingle = (np.ascontiguousarray(rows["shingle"]).view(np.uint64) << np.uint64(bits)) >> np.uint64(32)
    parts = rows["node"][first], rows["size"][first], np.diff(np.append(first, len(rows))).astype(np.int32), shingle.astype(np.uint32)
    return b"".join([np.int64(len(first)).tobytes(), *(x.tobytes() for x in parts)])


def _unpacked(block: int, data: pa.Buffer) -> np.ndarray:
    n = int(np.frombuffer(data, np.int64, 1)[0])
    times = np.frombuffer(data, np.int32, n, 8 + 12 * n)
    rows = np.empty(times.sum(), _POSTING)
    rows["node"] = np.repeat(np.frombuffer(data, np.int64, n, 8), times)
    rows["size"] = np.repeat(np.frombuffer(data, np.int32, n, 8 + 8 * n), times)
    rows["shingle"] = np.frombuffer(data, np.uint32, len(rows), 8 + 16 * n) | np.int64(block << 32)
    return rows


def _profiles(docs: DataFrame, key: str, text: str, width: int, percent: int, levels, blocks: int) -> DataFrame:
    """A row for each document (id, size, node) and rows with its rarest columns by block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, bits, seen = levels.value, blocks.bit_length() - 1, set()
        for batch in batches:
            sizes, nodes, rare = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), []
            for row, words, size in hashed_words(batch.column(1)):
                if not len(words):
                    continue
                found, length = shingles(words, size, width)
                sizes[row], nodes[row] = len(found), (node := _node(found))
                if node in seen:
                    continue
                seen.add(node)
                # any order that holds for all documents is right; rare columns first keeps blocks thin
                order = (level[_sketch_slot(found)].astype(np.uint64) << np.uint64(56)) | (
                    (np.uint64(255) - np.minimum(length, np.uint64(255))) << np.uint64(48)
                ) | (found >> np.uint64(16))
                needed = _needed(len(found), percent)
                own = np.empty(len(found) - needed + 1 + _spare(needed), _POSTING)
                own["shingle"] = found[np.argsort(order, kind="stable")[: len(own)]].view(np.int64)
                own["node"], own["size"] = node, len(found)
                rare.append(own)
            none = [None] * len(batch)
            yield pa.record_batch({
                "id": batch.column(0), "size": pa.array(sizes), "node": pa.array(nodes),
                "block": pa.array(none, pa.int64()), "postings": pa.array(none, pa.binary()),
            })
            if rare:
                rare = np.concatenate(rare)
                block = (np.ascontiguousarray(rare["shingle"]).view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
                at = np.argsort(block, kind="stable")
                rare, (names, first) = rare[at], np.unique(block[at], return_index=True)
                none = [None] * len(names)
                yield pa.record_batch({
                    "id": pa.array(none, batch.schema.field(0).type), "size": pa.array(none, pa.int64()),
                    "node": pa.array(none, pa.int64()), "block": pa.array(names),
                    "postings": pa.array([_packed(x, bits) for x in np.split(rare, first[1:])], pa.binary()),
                })

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scan, f"id {kind}, size long, node long, block long, postings binary")


def _shared_columns(key: tuple, table: pa.Table) -> pa.Table:
    """The columns of one block that at least two nodes have, and how many have each."""
    rows = np.concatenate([_unpacked(key[0].as_py(), x.as_buffer()) for x in table["postings"]])
    rows = rows[np.lexsort((rows["node"], rows["shingle"]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["shingle"][1:] != rows["shingle"][:-1]) | (rows["node"][1:] != rows["node"][:-1])
    rows = rows[new]
    first = np.flatnonzero(np.append(True, rows["shingle"][1:] != rows["shingle"][:-1]))
    times = np.diff(np.append(first, len(rows)))
    nodes = np.repeat(times, times)
    shared = {name: np.ascontiguousarray(rows[name][nodes > 1]) for name in _POSTING.names}
    return pa.table({**shared, "nodes": nodes[nodes > 1]})


def _rest(percent: int) -> Column:
    """The most that a pair can share besides the columns that both have kept.

    Of the set whose posted columns end first in the common order, the other has
    posted all that they share there; so only columns that the first never posted can
    be added, and likewise those that one of them left out as frequent.
    """
    return F.greatest(*(F.ceil(F.col(c) * percent / 100) - 1 for c in ("a_size", "b_size")))


def _bound(percent: int) -> Column:
    """Whether the counted overlap of a pair can still reach the similarity."""
    return (F.col("overlap") + _rest(percent)) * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent


def _possible(percent: int) -> Column:
    """Whether two sets could reach the similarity if they had all their counted columns in common."""
    most = F.least("a_size", "b_size", F.least("a_columns", "b_columns") + _rest(percent))
    return most * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent


def _full_sets(docs: DataFrame, text: str, width: int, nodes: DataFrame) -> DataFrame:
    """The full shingle sets of ``nodes``, from one more pass over the texts.

    A fixed-size bitmap of node hashes goes to every task, so that few other
    sets leave the scan.
    """
    bit = F.shiftrightunsigned("node", 64 - 27) + 1
    maps = nodes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    wanted = np.zeros((1 << 27) // 8, np.uint8)
    for row in maps.toLocalIterator():
        wanted[(row["part"] - 1) * 4096 : row["part"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = wanted.value, set()
        for batch in batches:
            nodes, sets = [], []
            for _, words, size in hashed_words(batch.column(0)):
                if len(words):
                    found = shingles(words, size, width)[0]
                    node = int(_node(found))
                    place = (node & (1 << 64) - 1) >> 37
                    if bits[place >> 3] >> (place & 7) & 1 and node not in seen:
                        seen.add(node)
                        nodes.append(node)
                        sets.append(found.tobytes())
            yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "shingles": pa.array(sets, pa.binary())})

    found = stored(docs.select(text).mapInArrow(scan, "node long, shingles binary"), "sets")
    # tasks may each have sent a copy of the same set
    return found.groupBy("node").agg(F.first("shingles").alias("shingles"))


def _confirmed(pairs: DataFrame, docs: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    pairs = stored(pairs.select("a", "b"), "pairs")
    sets = _full_sets(docs, text, width, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["a_set"], batch["b_set"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[at] == x).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    return stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long"), "links")


def _meetings(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes from different components that could be similar, from the first columns that they share.

    Columns are put in one order for all nodes, rarest first.  On the first column
    that a similar pair shares, both still have as many columns left as they must
    share.  So a text that is not quite similar to a large group meets the group's
    members on its few rarest columns only, not on all that they have in common.
    """
    mixed = (
        placed.groupBy("shingle", "component").agg(F.count("*").alias("n"))
        .groupBy("shingle").agg(
            F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("nodes")
        )
        .where("parts > 1").select("shingle", F.col("main.component").alias("main"), "nodes")
    )
    # how many columns a node has from this one on; those of a single component join nothing and do not count
    onwards = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("nodes"), F.desc("shingle")))
    mixed = stored(placed.join(mixed, "shingle").withColumn("columns", onwards).drop("share", "nodes"), "mixed")
    left = mixed.where("component <> main").select(
        "shingle", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("columns").alias("a_columns"),
        F.col("component").alias("a_component"),
    )
    right = mixed.select(
        "shingle", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("columns").alias("b_columns"),
        F.col("component").alias("b_component"),
        (F.col("component") == F.col("main")).alias("b_main"),
    )
    return (
        left.join(right, "shingle")
        .where((F.col("a_component") != F.col("b_component")) & (F.col("b_main") | (F.col("a") < F.col("b"))))
        .where(_possible(percent))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``key``, ``n_shingles`` (size of its set of
    distinct ``width``-word shingles) and ``component_id`` (the smallest key
    that links lead to, its own included).  A text with fewer words is one
    shingle; an empty or null text has none and is linked with nothing.  A null
    key stays in the result and never names a group that has another key.
    """
    spark = docs.sparkSession
    levels, total = shingle_levels(docs, text, width)
    blocks = 1 << max(4, (total // 4_000_000).bit_length())
    levels = spark.sparkContext.broadcast(levels)
    profiles = stored(_profiles(docs, key, text, width, percent, levels, blocks), "profiles")
    rows = profiles.where("block IS NULL").select("id", "size", "node")
    posted = profiles.where("block IS NOT NULL").select("block", "postings").groupBy("block").applyInArrow(
        _shared_columns, "shingle long, node long, size int, nodes long"
    )
    frequent = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("nodes"), "shingle"))
    kept = posted.withColumn("place", frequent).where(F.col("place") > _left_out(percent))
    columns = F.count("*").over(Window.partitionBy("node"))

    # large groups first: each column links its nodes to the one that shares most of its columns
    shared = stored(
        kept.select("shingle", "node", "size", columns.alias("columns"), (columns / F.col("size")).alias("share")), "columns"
    )
    hubs = shared.groupBy("shingle").agg(F.max(F.struct("share", "node", "size", "columns")).alias("hub"))
    spokes = (
        shared.join(hubs, "shingle").where("node <> hub.node")
        .select(
            F.col("hub.node").alias("a"), F.col("hub.size").alias("a_size"), F.col("hub.columns").alias("a_columns"),
            F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("columns").alias("b_columns"),
        )
        .where(_possible(percent))
        .groupBy("a", "b").agg(F.count("*").alias("overlap"), F.max("a_size").alias("a_size"), F.max("b_size").alias("b_size"))
        .where(_bound(percent))
    )
    links = _confirmed(spokes, docs, text, width, percent)
    joined = connected_components(links)

    # then every pair that is not joined yet
    placed = stored(
        shared.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed"
    )
    pairs = _meetings(placed, percent).distinct()
    groups = connected_components(links.union(_confirmed(pairs, docs, text, width, percent)))

    found = rows.join(groups, "node", "left").withColumn(
        "group", F.when(F.col("size") > 0, F.coalesce("component", "node"))
    )
    smallest = found.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("smallest"))
    return found.join(smallest, "group", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents under ``root`` that share 80 % of their five-word shingles."""
    with small_batches(spark):
        return similar_groups(documents(spark, root))
