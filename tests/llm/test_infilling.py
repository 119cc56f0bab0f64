"""Fill-in-the-middle forms against a plain statement of the rule, and the exact round trip."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
import zstandard

from quire.llm.infilling import FramedText, Infilling, framed_texts, infilled, infilled_documents

# Made-up texts: empty, letters only, marks in the text, characters of one to four bytes, many frames.
TEXTS = [
    None, "", "a", "é", "abc def", "one <P> two", "über 3 Äpfel 🍎🍏 und eine Birne.\n\n", "x" * 5000, " " * 999,
    "Wort für Wort, " * 700, "한국어 text と日本語 " * 400, "\x00\r\n\t" * 50,
]


def _expected(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha256(f"1:{key}".encode()).hexdigest()[k : k + 8], 16) for k in range(0, 32, 8)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("size", [7, 64, 1 << 16])
def test_forms_and_round_trip(spark, size):
    rows = [(i * 100 + k, text, "extra") for i, text in enumerate(TEXTS) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    found = infilled(framed_texts(docs, size=size)).collect()
    assert len(found) == len(rows)
    texts = {key: text for key, text, _ in rows}
    for row in found:
        text = texts[row.doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == _expected(row.doc_id, text)
        assert row.output_sha256 == sha256(row.output.encode()).hexdigest()
        assert row.restored_sha256 == sha256((text or "").encode()).hexdigest()
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_only_the_cut_frame_is_decompressed():
    text = FramedText.of(b"word and " * 2000, zstandard.compress, 1000)
    opened = []
    text.frame = lambda k, read=text.frame: opened.append(k) or read(k)
    assert text.place(3001) == (6, 754, 6754) and opened == [6]
    assert zstandard.decompress(text.frames[0]) == (b"word and " * 2000)[:1000]


def test_registered_query_and_empty_table(spark, odd):
    found = {r.doc_id: r for r in infilled_documents(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len({r.doc_id for r in rows})
    for key, text in rows:
        n, form, prefix, middle, output = _expected(key, text)
        row = found[key]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle)
        assert row.output_sha256 == sha256(output.encode()).hexdigest()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infilled(framed_texts(empty), Infilling(seed=2)).count() == 0
