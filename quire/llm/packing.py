"""Training sequences packed from tokenized texts by vector best fit.

A sequence has room for so many tokens, so many documents and so much
attention cost (the sum of squared lengths).  Pieces are placed from the
longest to the shortest, each where it leaves the smallest weighted residual,
or where its needs best match what is left.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import documents, stored

#: Words whose ids a task remembers before it begins to forget those not used since; it holds twice as many at most.
REMEMBERED_WORDS = 200_000
#: Small letters of the Latin, Greek, Cyrillic and Armenian scripts; none of them combines with the one before.
LETTERS = "".join(c for c in map(chr, range(0x600)) if c.isalpha() and c.islower())
#: Marks that no token joins to letters before them, as it may an apostrophe.
MARKS = string.punctuation.replace("'", "")
_LETTERS_ONLY = re.compile(f"[{LETTERS}]+").fullmatch
#: Pieces that are packed together; each such lot leaves about one sequence part-filled.
LOT = 20_000


@dataclass(frozen=True)
class Room:
    """What a sequence can hold, and how much each kind of room weighs in the choice."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "residual"  # or "product"


class _Found(dict):
    """What ``find`` returns for each key; of many keys, those used lately are remembered."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find, self.before = find, {}

    def __missing__(self, key: str) -> bytes:
        if (value := self.before.get(key)) is None:
            value = self.find(key)
        if len(self) >= REMEMBERED_WORDS:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """Token ids of texts by a tokenizer that never joins words, remembering each word's ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.spelling = self.tokenizer.model, self._spelling()
        self.words, self.parts = _Found(self._word), _Found(self._part)

    def _spelling(self) -> dict[int, str]:
        """How the model sees each small letter, if the tokenizer's other steps do nothing but spell them; else nothing."""
        steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values() if token.content.isalpha())
        if added or None in steps or steps[0].normalize_str(LETTERS) != LETTERS:
            return {}
        spelled = {ord(c): "".join(piece for piece, _ in steps[1].pre_tokenize_str(c)) for c in LETTERS}
        whole = [piece for piece, _ in steps[1].pre_tokenize_str(LETTERS)]
        return spelled if whole == [LETTERS.translate(spelled)] else {}

    def _part(self, part: str) -> bytes:
        if self.spelling and _LETTERS_ONLY(part):
            ids = [token.id for token in self.model.tokenize(part.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _word(self, word: str) -> bytes:
        # letters and the marks after them are separate tokens; a final sigma depends on its neighbours
        lower = word if "Σ" in word else word.lower()
        core = lower.rstrip(MARKS)
        if len(core) < len(lower) and core.isalpha():
            return self.parts[core] + self.parts[lower[len(core):]]
        return self.parts[lower]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        for text in texts:
            yield b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, length: int, key: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Tokenize every text, add ``end_id`` and cut what is longer than ``length``.

    Returns a row per piece: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, ``ids`` (little-endian 32-bit integers).
    ``tokenizer`` is the path of a tokenizer definition that drops white space.
    A null text is empty, and so one piece of one id.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                rows, piece, size, crc, ids = [], [], [], [], []
                for row, found in enumerate(encoder.encode([x or "" for x in part.column(1).to_pylist()])):
                    found += end
                    for k, at in enumerate(range(0, len(found), 4 * length)):
                        own = found[at : at + 4 * length]
                        rows.append(row), piece.append(k), size.append(len(own) // 4), crc.append(crc32(own))
                        ids.append(own if keep_ids else None)
                yield pa.record_batch({
                    key: part.column(0).take(pa.array(rows, pa.int64())), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array([k * length for k in piece], pa.int64()), "length": pa.array(size, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()), "ids": pa.array(ids, pa.binary()),
                })

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = docs.select(key, text).mapInArrow(scan, schema)
    return pieces if keep_ids else pieces.drop("ids")


def best_fit(lengths: np.ndarray, room: Room) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces into sequences; returns each piece's sequence and its offset there."""
    size = np.array([room.tokens, room.documents, room.attention], float)
    weights = np.array(room.weights)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, names, n, made = np.empty((1024, 3)), np.empty(1024, np.int64), 0, 0
    shortest = lengths.min() if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2], float)
        if (need > size).any():
            raise ValueError(f"a piece of {lengths[i]} tokens does not fit into an empty sequence")
        open_ = left[:n]
        fits = np.flatnonzero((open_ >= need).all(axis=1))
        if len(fits):
            if room.rule == "product":
                at = fits[np.argmax((open_[fits] / size * (need / size)) @ weights)]
            else:
                at = fits[np.argmin((((open_[fits] - need) / size) ** 2) @ weights)]
        else:
            if n == len(left):
                left, names = np.concatenate([left, np.empty_like(left)]), np.concatenate([names, np.empty_like(names)])
            at, n, made = n, n + 1, made + 1
            left[at], names[at] = size, made - 1
        sequence[i], offset[i] = names[at], room.tokens - left[at, 0]
        left[at] -= need
        if left[at, 0] < shortest or left[at, 1] < 1 or left[at, 2] < shortest**2:
            n -= 1
            left[at], names[at] = left[n], names[n]
    return sequence, offset


def pack(pieces: DataFrame, room: Room = Room()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    Pieces are dealt at random into lots of about ``LOT``, which are packed side
    by side; only their lengths move for that.  Offsets in a sequence are gapless
    from 0.  Equal pieces are placed like any others.
    """
    pieces = stored(pieces.withColumn("_place", F.monotonically_increasing_id()), "pieces")
    lots = pieces.count() // LOT + 1

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(), room)
        return pd.DataFrame({"_place": rows["_place"], "sequence_id": sequence * lots + key[0], "offset": offset})

    dealt = pieces.select("_place", "length", F.floor(F.rand(0) * lots).alias("lot"))
    placed = dealt.groupBy("lot").applyInPandas(place, "_place long, sequence_id long, offset long")
    return pieces.join(placed, "_place").drop("_place")


def packed_texts(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, room: Room = Room()) -> DataFrame:
    """Pack ``docs`` into sequences, with id 1 after each text; texts are cut into pieces of ``length`` tokens.

    Every piece comes with its ``ids``, so a sequence is its pieces in the order of
    their offsets.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer, end_id=1, length=length, keep_ids=True), room)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents under ``root`` lie in packed sequences, without their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(documents(spark, root), tokenizer, end_id=1, length=4096))
