"""64-bit hashes of words and word shingles for whole Arrow batches of texts.

Words are runs of characters other than ASCII white space; A-Z count as a-z.
A batch is hashed with a few NumPy passes over its UTF-8 bytes, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once, with some 50 bytes of memory for each; a longer single text is hashed on its own.
CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, 3 modulo 8
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(n, _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def _hash_bytes(data: np.ndarray, starts_of_texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte length of every word in ``data``, and each word's first byte."""
    solid = ~_SPACE[data]
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = solid[:-1]
    before[starts_of_texts] = False
    first = np.flatnonzero(solid & ~before)
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = solid[1:]
    ends = starts_of_texts[starts_of_texts > 0] - 1
    after[ends] = False
    last = np.flatnonzero(solid & ~after)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power("up", len(data)), out=total[1:])
    size = (last + 1 - first).astype(np.uint64)
    return mix((total[last + 1] - total[first]) * _power("down", len(data))[first] + size), size, first


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, word hashes and word byte lengths of each text; a null text has no words."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    null = np.asarray(texts.is_null()) if texts.null_count else np.zeros(len(texts), bool)
    none = np.empty(0, np.uint64)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        own = offsets[row : end + 1] - offsets[row]
        chunk = data[offsets[row] : offsets[end]]
        if len(chunk):
            words, size, first = _hash_bytes(chunk, np.unique(own[:-1][own[:-1] < len(chunk)]))
            cut = np.searchsorted(first, own)
        for i in range(end - row):
            if len(chunk) and not null[row + i]:
                yield row + i, words[cut[i] : cut[i + 1]], size[cut[i] : cut[i + 1]]
            else:
                yield row + i, none, none
        row = end


def shingles(words: np.ndarray, size: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of ``width`` consecutive words, with their byte lengths.

    A text of fewer words is one shingle; a text without words has none.
    """
    if not len(words):
        return words, size
    width = min(width, len(words))
    n = len(words) - width + 1
    total, length = np.full(n, width, np.uint64), np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : k + n]
        length = length + size[k : k + n]
    found, at = np.unique(mix(total), return_index=True)
    return found, length[at]
