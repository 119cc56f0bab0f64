"""Fill-in-the-middle training texts, cut from texts stored as seekable frames.

A text is kept as independent zstandard frames, each with the number of units
and characters up to its end.  To cut a text after a given unit, only the frame
that holds the cut is decompressed; the parts of the output are then read frame
by frame.  A unit is a run of the letters A-Z and a-z, or one other character.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from quire.llm.tables import documents, stored

#: UTF-8 bytes of text in a frame.
FRAME_BYTES = 1 << 16
#: Rows and bytes of text that leave a task together.
ROWS, BYTES = 2048, 8 << 20
#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # first bytes of characters


@dataclass(frozen=True)
class Infilling:
    """How many of 100 texts are rearranged, and how many of 100 of those put the suffix first."""

    seed: int = 1
    rearranged: int = 90
    suffix_first: int = 20

    def draws(self, key: object) -> list[int]:
        """Four numbers of 32 bits that depend on the seed and the row's key only (a null key reads as empty)."""
        digest = sha256(f"{self.seed}:{'' if key is None else key}".encode()).digest()
        return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def _unit_starts(data: np.ndarray, after_letter: bool = False) -> np.ndarray:
    letter = _LETTER[data]
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] &= after_letter
    return _CHARACTER[data] & ~inside


class FramedText:
    """A text as compressed frames with the units and characters up to the end of each."""

    def __init__(self, frames: list[bytes], units: list[int], characters: list[int]):
        self.frames, self.units, self.characters = frames, units, characters
        self._open = (-1, b"")

    @classmethod
    def of(cls, text: bytes, compress, size: int = FRAME_BYTES) -> FramedText:
        """Cut ``text`` into frames of about ``size`` bytes, between characters; an empty text has none."""
        data = np.frombuffer(text, np.uint8)
        frames, units, characters, start = [], [0], [0], 0
        while start < len(data):
            end = min(start + size, len(data))
            while end < len(data) and not _CHARACTER[data[end]]:
                end += 1
            own = data[start:end]
            frames.append(compress(text[start:end]))
            units.append(units[-1] + int(np.count_nonzero(_unit_starts(own, start > 0 and bool(_LETTER[data[start - 1]])))))
            characters.append(characters[-1] + int(np.count_nonzero(_CHARACTER[own])))
            start = end
        return cls(frames, units[1:], characters[1:])

    def frame(self, k: int) -> bytes:
        if self._open[0] != k:
            self._open = (k, zstandard.decompress(self.frames[k]))
        return self._open[1]

    def place(self, unit: int) -> tuple[int, int, int]:
        """Where the text is cut after ``unit`` units: the frame, the byte in it and the characters before."""
        k = bisect_right(self.units, unit)
        if k == len(self.frames):
            return k, 0, self.characters[-1] if k else 0
        data = np.frombuffer(self.frame(k), np.uint8)
        before, characters = (self.units[k - 1], self.characters[k - 1]) if k else (0, 0)
        starts = np.flatnonzero(_unit_starts(data))
        # a frame that begins inside a word has one start more here than units of its own
        byte = int(starts[unit - before + len(starts) - (self.units[k] - before)])
        return k, byte, characters + int(np.count_nonzero(_CHARACTER[data[:byte]]))

    def read(self, start: tuple, end: tuple) -> Iterator[bytes]:
        """The text between two places, frame by frame."""
        for k in range(start[0], min(end[0] + 1, len(self.frames))):
            part = self.frame(k)[start[1] if k == start[0] else 0 : end[1] if k == end[0] else None]
            if part:
                yield part


def rebuilt(output: bytes, form: str) -> Iterator[bytes]:
    """The text that an output of the given form was made from, in parts."""
    if form == "plain":
        yield output
        return
    first, second = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    a, b = output.index(second, len(first)), output.index(MIDDLE)
    parts = output[len(first) : a], output[a + len(second) : b]
    yield from (parts[0], output[b + len(MIDDLE) :], parts[1]) if form == "psm" else (parts[1], output[b + len(MIDDLE) :], parts[0])


def framed_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = FRAME_BYTES) -> DataFrame:
    """Compress every text: ``key``, ``marked`` (whether it holds one of the marks), ``frames``, ``units``, ``characters``.

    ``units`` and ``characters`` count up to the end of each frame.  A null text
    is empty and has no frames.  Other columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts, low = batch.column(1), 0
            while low < len(batch):
                marked, frames, units, characters, used, high = [], [], [], [], 0, low
                while high < len(batch) and used < BYTES and high - low < ROWS:
                    raw = (texts[high].as_py() or "").encode()
                    framed = FramedText.of(raw, compress, size)
                    marked.append(any(mark in raw for mark in (PREFIX, SUFFIX, MIDDLE)))
                    frames.append(framed.frames), units.append(framed.units), characters.append(framed.characters)
                    used, high = used + len(raw), high + 1
                yield pa.record_batch({
                    key: batch.column(0).slice(low, high - low), "marked": pa.array(marked, pa.bool_()),
                    "frames": pa.array(frames, pa.list_(pa.binary())), "units": pa.array(units, pa.list_(pa.int64())),
                    "characters": pa.array(characters, pa.list_(pa.int64())),
                })
                low = high

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, marked boolean, frames array<binary>, units array<long>, characters array<long>"
    return docs.select(key, text).mapInArrow(scan, schema)


def infilled(framed: DataFrame, how: Infilling = Infilling(), keep_output: bool = True) -> DataFrame:
    """Rearrange framed texts into prefix, suffix and middle.

    Returns the key, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output`` (unless it is not wanted), ``output_sha256`` and
    ``restored_sha256``, the digest of the text as rebuilt from the output.
    ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle.  A text
    that is empty or holds a mark itself stays ``plain``, and so do the rest of
    100 texts beyond ``how.rearranged``.  Equal rows give equal results.
    """
    key = framed.columns[0]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, low = [batch.column(name) for name in ("marked", "frames", "units", "characters")], 0
            while low < len(batch):
                rows, size, high = [], 0, low
                while high < len(batch) and size < BYTES and high - low < ROWS:
                    marked, *parts = (column[high].as_py() for column in columns)
                    rows.append(_arranged(batch.column(0)[high].as_py(), marked, FramedText(*parts)))
                    size, high = size + len(rows[-1][4]), high + 1
                n, form, prefix, middle, output, digest, restored = zip(*rows)
                found = {
                    key: batch.column(0).slice(low, high - low), "n": pa.array(n, pa.int64()), "form": pa.array(form),
                    "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                    "output": pa.array([x.decode() for x in output], pa.string()) if keep_output else None,
                    "output_sha256": pa.array(digest), "restored_sha256": pa.array(restored),
                }
                yield pa.record_batch({name: column for name, column in found.items() if column is not None})
                low = high

    def _arranged(name: object, marked: bool, text: FramedText) -> tuple:
        n = text.units[-1] if text.units else 0
        first, second, rearranged, order = how.draws(name)
        start, end = (0, 0, 0), (len(text.frames), 0, 0)
        if not n or marked or rearranged % 100 >= how.rearranged:
            form, order, prefix, middle = "plain", [(b"", start, end)], None, None
        else:
            a, b = (text.place(k) for k in sorted((first % (n + 1), second % (n + 1))))
            prefix, middle = a[2], b[2] - a[2]
            form = "spm" if order % 100 < how.suffix_first else "psm"
            order = [(PREFIX, start, a), (SUFFIX, b, end)]
            order = [*(order if form == "psm" else order[::-1]), (MIDDLE, a, b)]
        digest, output = sha256(), []
        for mark, low, high in order:
            for part in (mark, *text.read(low, high)):
                digest.update(part)
                output.append(part)
        output, restored = b"".join(output), sha256()
        for part in rebuilt(output, form):
            restored.update(part)
        return n, form, prefix, middle, output, digest.hexdigest(), restored.hexdigest()

    output = "output string, " if keep_output else ""
    schema = (
        f"`{key}` {framed.schema[key].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, "
        f"{output}output_sha256 string, restored_sha256 string"
    )
    return framed.mapInArrow(scan, schema)


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle forms of the documents under ``root``, without the outputs themselves."""
    return infilled(stored(framed_texts(documents(spark, root)), "frames"), keep_output=False)
