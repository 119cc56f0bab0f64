"""Similarity groups against all-pairs comparison of the texts' shingle sets."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa

from quire.llm import ngram_join
from quire.llm.ngram_join import near_duplicate_groups, similar_groups
from quire.llm.wordhash import hashed_words


def shingle_set(text: str | None) -> frozenset:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    width = min(5, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def brute_force(rows: list[tuple]) -> dict:
    sets = [shingle_set(text) for _, text in rows]
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders: dict = {}
    for i, x in enumerate(sets):
        for s in x:
            holders.setdefault(s, []).append(i)
    for i, x in enumerate(sets):
        for j in {j for s in x for j in holders[s] if j > i}:
            common = len(x & sets[j])
            if 100 * common >= 80 * (len(x) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)), key=lambda k: rows[k][0])
                parent[b] = a
    return {rows[i][0]: (len(sets[i]), rows[top(i)][0]) for i in range(len(rows))}


def result(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_documents_match_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert result(near_duplicate_groups(spark, sf001)) == brute_force([tuple(r) for r in docs])


def test_variants_of_one_text_and_a_shared_passage(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base, passage = [word() for _ in range(200)], " ".join(word() for _ in range(60))
    rows = []
    for i in range(150):  # variants that drift away from the base, so that groups are linked in chains
        changed = list(base)
        for _ in range(rng.randint(0, 12)):
            changed[rng.randrange(200)] = word()
        rows.append((1000 - i, " ".join(changed)))
    rows += [(2000 + i, passage + " " + " ".join(word() for _ in range(rng.randint(1, 80)))) for i in range(150)]
    got = result(similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)))
    assert got == brute_force(rows)


def test_texts_that_just_miss_a_large_group_do_not_meet_all_of_it(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base, rows, met = [word() for _ in range(150)], [], []
    for i in range(240):  # made-up near copies; every third one has too many changes to be similar to the others
        changed = list(base)
        for at in rng.sample(range(150), 1 if i % 3 else 4):
            changed[at] = word()
        rows.append((i, " ".join(changed)))
    found = ngram_join._meetings
    monkeypatch.setattr(ngram_join, "_meetings", lambda *args: met.append(found(*args)) or met[0])
    want = brute_force(rows)
    assert result(similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))) == want
    assert 40 < len({component for _, component in want.values()})
    assert met[0].count() < 10 * len(rows)


def test_added_text_that_ranks_before_the_old(spark):
    rng = random.Random(7)
    word = lambda size: "".join(rng.choices("abcdefghij", k=size))
    rows = []
    for copies in (1, 200):  # shingles of many copies count as common, and longer ones come first
        for added in (40, 60, 80, 96, 104):
            text = " ".join(word(6) for _ in range(400))
            rows += [(len(rows) + i, text) for i in range(copies)]
            rows.append((len(rows), text + " " + " ".join(word(14) for _ in range(added))))
    assert result(similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))) == brute_force(rows)


def test_odd_rows(spark):
    rows = [
        (9, None), (8, ""), (7, " \t\n"), (6, "one"), (5, "ONE "), (4, "one two"), (3, "é É"), (2, "É é"),
        (1, "a b c d e"), (0, "A  b\tc\nd e"), (11, "a b c d e a b c d e a b c d e"), (12, "x" * 300_000),
        (13, "w " * 50_000), (14, "w " * 60_000), (15, "a b c d e"),
    ]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, node string, size int")
    assert result(similar_groups(df)) == brute_force(rows)
    assert similar_groups(df.limit(0)).count() == 0


def test_a_large_batch_is_hashed_in_little_memory():
    texts = pa.array(["word " * 20_000] * 60)
    tracemalloc.start()
    try:
        assert sum(len(words) for _, words, _ in hashed_words(texts)) == 1_200_000
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
