"""Author name and affiliation rules against a plain-Python statement of them."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.functions.text import author_affiliation, author_name

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
ALPHABET = st.sampled_from(list("ab 김(주)（）\t") + ["　", " ", " ", "\x1c", "\x85"])


def name_rule(s: str) -> str:
    return s.split("(", 1)[0].strip(WS)


def affiliation_rule(s: str):
    o, c = s.find("("), s.find(")")
    if o < 0 or c < 0:
        return None
    return s[o + 1:c].strip(WS) if c > o else ""


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=200))
def test_rules_hold(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    got = df.select("i", author_name(F.col("raw")).alias("n"), author_affiliation(F.col("raw")).alias("a")).collect()
    for r in got:
        raw = values[r.i]
        assert r.n == name_rule(raw), raw
        assert r.a == affiliation_rule(raw), raw
