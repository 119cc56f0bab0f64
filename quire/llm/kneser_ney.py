"""Interpolated modified Kneser-Ney bigram model of a corpus.

Spark tasks count hashed word pairs in NumPy blocks, one block for each range
of hashes, and merge the blocks of a range.  The model is a folder of sorted
arrays, which scoring tasks map into memory and search; nothing of it passes
through the driver but a few totals.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import documents, stored
from quire.llm.wordhash import hashed_words, mix
from quire.session import work_dir

#: Words that a task counts, and scores, at a time.
COUNTED_WORDS, SCORED_WORDS = 1_000_000, 400_000
_START, _END = np.uint64(0x51A7_0000_0000_0001), np.uint64(0xE4D0_0000_0000_0001)
_PAIR = np.dtype([("before", "<u8"), ("word", "<u8"), ("n", "<u4")])
#: Of a word: its count, the distinct words before it, and of the words after it those seen once, twice, and more often.
_FACTS = ("count", "before", "once", "twice", "often")
_WORD = np.dtype([("word", "<u8"), *((name, "<u4") for name in _FACTS)])


@dataclass(frozen=True)
class Model:
    """A trained model: its folder, the number of hash ranges, and the corpus totals that scores need."""

    folder: str
    shards: int
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_weight: float


def _ranges(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each of ``shards`` equal hash ranges starts in sorted ``hashes``."""
    return np.searchsorted(hashes, np.arange(shards, dtype=np.uint64) << np.uint64(65 - shards.bit_length()))


def _pair_hash(before: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
    """A hash of the pair that lies in the range of its first word."""
    bits = np.uint64(shards.bit_length() - 1)
    return (before >> (np.uint64(64) - bits) << (np.uint64(64) - bits)) | (mix(before + mix(word)) >> bits)


def _merged(rows: np.ndarray, keys: list[str]) -> np.ndarray:
    """Sort ``rows`` by ``keys`` and add up the other fields of equal keys."""
    if not len(rows):
        return rows
    rows = rows[np.lexsort([rows[k] for k in reversed(keys)])]
    new = np.zeros(len(rows), bool)
    new[0] = True
    for k in keys:
        new[1:] |= rows[k][1:] != rows[k][:-1]
    first = np.flatnonzero(new)
    out = rows[first]
    for name in rows.dtype.names:
        if name not in keys:
            out[name] = np.add.reduceat(rows[name], first)
    return out


def _blocks(rows: np.ndarray, column: str, shards: int) -> pa.RecordBatch:
    """One binary row for each hash range of ``rows``, which are sorted by ``column``; fields are stored one after another."""
    parts = np.split(rows, _ranges(rows[column], shards)[1:])
    used = [(k, x) for k, x in enumerate(parts) if len(x)]
    return pa.record_batch({
        "shard": pa.array([k for k, _ in used], pa.int32()),
        "rows": pa.array([b"".join(np.ascontiguousarray(x[f]).tobytes() for f in x.dtype.names) for _, x in used], pa.binary()),
    })


def _unpacked(table: pa.Table, kind: np.dtype) -> np.ndarray:
    out = []
    for value in table["rows"]:
        data, at = value.as_buffer(), 0
        rows = np.empty(len(data) // kind.itemsize, kind)
        for f in kind.names:
            rows[f] = np.frombuffer(data, kind[f], len(rows), at)
            at += len(rows) * kind[f].itemsize
        out.append(rows)
    return np.concatenate(out)


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array whole or not at all, so that a repeated task does no harm."""
    system, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    system.create_dir(path, recursive=True)
    part = f"{path}/_{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if len(values) else b"")
    system.move(part, f"{path}/{name}")


@functools.lru_cache(maxsize=4096)
def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A saved array, mapped into memory; from a remote store it is copied to a nameless local file first."""
    system, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    path = f"{path}/{name}"
    if not system.get_file_info(path).size:
        return np.empty(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with tempfile.TemporaryFile() as copy:
        with system.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                copy.write(block)
        copy.flush()
        return np.memmap(copy, kind, "r")


def _events(batches: Iterator[pa.RecordBatch], column: int, block: int) -> Iterator[tuple[pa.RecordBatch, list, np.ndarray, np.ndarray]]:
    """Blocks of texts as (rows, word before, word): each text ends in an end token."""
    for batch in batches:
        rows, before, word, n = [], [], [], 0
        for row, words, _ in hashed_words(batch.column(column)):
            rows.append((row, len(words) + 1))
            before.append(np.append(_START, words))
            word.append(np.append(words, _END))
            n += len(words) + 1
            if n >= block:
                yield batch, rows, np.concatenate(before), np.concatenate(word)
                rows, before, word, n = [], [], [], 0
        if rows:
            yield batch, rows, np.concatenate(before), np.concatenate(word)


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many items were seen once to four times."""
    y = n[0] / max(n[0] + 2 * n[1], 1)
    return tuple(min(max(k + 1 - (k + 2) * y * n[k + 1] / max(n[k], 1), 0.0), k + 1.0) for k in range(3))


def train(docs: DataFrame, text: str = "text", shards: int | None = None) -> Model:
    """Count ``docs`` and write their model; null texts count as empty, which is one end token."""
    spark = docs.sparkSession
    folder = work_dir(spark, "bigrams")
    if shards is None:  # ranges of a few million pairs, however large the corpus
        size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
        shards = 1 << max(4, (size // 20_000_000).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, before, word in _events(batches, 0, COUNTED_WORDS):
            rows = np.empty(len(word), _PAIR)
            rows["before"], rows["word"], rows["n"] = before, word, 1
            yield _blocks(_merged(rows, ["before", "word"]), "before", shards)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        rows, shard = _merged(_unpacked(table, _PAIR), ["before", "word"]), key[0].as_py()
        pairs = _pair_hash(rows["before"], rows["word"], shards)
        order = np.argsort(pairs)
        _save(folder, f"pairs-{shard}", pairs[order])
        _save(folder, f"counts-{shard}", rows["n"][order])
        after, seen = np.zeros(len(rows), _WORD), np.zeros(len(rows), _WORD)
        after["word"], seen["word"] = rows["before"], rows["word"]
        for k, name in enumerate(_FACTS[2:], 1):
            after[name] = rows["n"] == k if k < 3 else rows["n"] > 2
        seen["count"], seen["before"] = rows["n"], 1
        words = _merged(np.concatenate([_merged(after, ["word"]), _merged(seen, ["word"])]), ["word"])
        times = np.bincount(np.minimum(rows["n"], 5), minlength=6)[1:5]
        out = pa.Table.from_batches([_blocks(words, "word", shards)])
        return out.append_column("times", pa.array([times.tolist()] + [None] * (len(out) - 1), pa.list_(pa.int64())))

    def words(key: tuple, table: pa.Table) -> pa.Table:
        rows, shard = _merged(_unpacked(table, _WORD), ["word"]), key[0].as_py()
        for name in _WORD.names:
            _save(folder, f"{name}-{shard}", rows[name])
        real = rows[rows["count"] > 0]
        times = np.bincount(np.minimum(real["before"], 5), minlength=6)[1:5]
        totals = [int(real["count"].sum(dtype=np.int64)), len(real), int(real["before"].sum(dtype=np.int64))]
        return pa.table({"totals": pa.array([totals + times.tolist()], pa.list_(pa.int64()))})

    counted = docs.select(text).mapInArrow(count, "shard int, rows binary")
    merged = stored(counted.groupBy("shard").applyInArrow(merge, "shard int, rows binary, times array<long>"), "words")
    add = lambda column, n: [F.coalesce(F.sum(F.col(column)[k]), F.lit(0)) for k in range(n)]
    pair_times = list(merged.select(*add("times", 4)).first())
    totals = merged.select("shard", "rows").groupBy("shard").applyInArrow(words, "totals array<long>")
    tokens, vocabulary, pairs, *word_times = totals.select(*add("totals", 7)).first()
    word_discounts = _discounts(word_times)
    often = vocabulary - word_times[0] - word_times[1]
    weight = sum(d * n for d, n in zip(word_discounts, (*word_times[:2], often))) / max(pairs, 1)
    return Model(folder, shards, tokens, vocabulary, pairs, _discounts(pair_times), word_discounts, weight if pairs else 1.0)


def _found(model: Model, hashes: np.ndarray, key: str, kinds: dict[str, str]) -> dict[str, np.ndarray]:
    """Values of sorted ``hashes`` in the model's arrays; 0 where they are not known."""
    out = {name: np.zeros(len(hashes), np.float64) for name in kinds}
    cuts = np.append(_ranges(hashes, model.shards), len(hashes))
    for shard in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[shard], cuts[shard + 1])
        known = _mapped(model.folder, f"{key}-{shard}", "<u8") if model.tokens else ()
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
            hit = known[at] == hashes[own]
            for name in kinds:
                out[name][own] = np.where(hit, _mapped(model.folder, f"{name}-{shard}", kinds[name])[at], 0)
    return out


def _discounted(n: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(n - np.array([0.0, *discounts])[np.minimum(n, 3).astype(int)], 0)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text, its end included.

    Returns one row per input row: ``key``, ``n_tokens``, ``n_known`` (tokens
    that occur in the training texts), ``base_score`` (a unigram model with one
    added to each count) and ``score`` (the bigram model).  An empty or null
    text is one end token.  The perplexity is 10 ** (-score / n_tokens).
    """
    base = np.log10(max(model.tokens + model.vocabulary + 1, 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, before, word in _events(batches, 1, SCORED_WORDS):
            types, at = np.unique(np.append(before, word), return_inverse=True)
            facts = _found(model, types, "word", {name: "<u4" for name in _FACTS})
            alone = _discounted(facts["before"], model.word_discounts) / max(model.pairs, 1)
            alone += model.word_weight / (model.vocabulary + 1)
            first, last = at[: len(word)], at[len(word) :]
            follow = facts["once"] + facts["twice"] + facts["often"]
            kept = sum(d * facts[name] for d, name in zip(model.pair_discounts, _FACTS[2:]))
            pairs, place = np.unique(_pair_hash(before, word, model.shards), return_inverse=True)
            n = _found(model, pairs, "pairs", {"counts": "<u4"})["counts"][place]
            # a word is followed as often as it occurs; the start is followed once in each text
            total = np.where(types == _START, facts["count"][np.searchsorted(types, _END)], facts["count"])
            seen = (follow > 0)[first]
            total = np.maximum(total, 1)[first]
            chance = np.where(
                seen, _discounted(n, model.pair_discounts) / total + kept[first] / total * alone[last], alone[last]
            )
            count = facts["count"][last]
            starts = np.append(0, np.cumsum([size for _, size in rows])[:-1])
            chosen = batch.column(0).take(pa.array([row for row, _ in rows], pa.int64()))
            yield pa.record_batch({
                key: chosen, "n_tokens": pa.array([size for _, size in rows], pa.int64()),
                "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                "base_score": pa.array(np.add.reduceat(np.log10(count + 1) - base, starts)),
                "score": pa.array(np.add.reduceat(np.log10(chance), starts)),
            })

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        scan, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double"
    )


def held_out(key: str = "doc_id") -> Column:
    """One document in seven, which the model does not learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 7 == 2, F.lit(False))


def text_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document under ``root`` with a model of six sevenths of them."""
    docs = documents(spark, root)
    model = train(docs.where(~held_out()))
    return score(docs, model).withColumns({"held_out": held_out(), "train_tokens": F.lit(model.tokens).cast("long")}).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
