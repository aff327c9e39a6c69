"""Near-duplicate groups against all pairs compared one by one."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from meshlens.llm import near_dedup
from meshlens.llm.common import documents

SPACE = {c: " " for c in map(ord, "\t\n\x0b\x0c\r")}
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, k=4):
    """doc_id: set size, component and kept, from every pair that shares a shingle."""
    sets, holders = {}, defaultdict(list)
    for i, text in rows:
        words = [w for w in (text or "").translate(SPACE).translate(LOWER).split(" ") if w]
        sets[i] = {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
        for s in sets[i]:
            holders[s].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        shared = defaultdict(int)
        for s in own:
            for j in holders[s]:
                shared[j] += j < i
        for j, n in shared.items():
            if n and 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def made_up_rows():
    """Invented texts: copies with a few changed words, copies of copies, short and odd ones."""
    rng = random.Random(4)
    rows = []
    for group in range(6):
        text = [f"w{rng.randrange(500)}" for _ in range(150)]
        for _ in range(25):
            own = list(text)
            for _ in range(rng.randrange(8)):
                own[rng.randrange(150)] = f"x{rng.randrange(9999)}"
            rows.append(" ".join(own))
            if rng.random() < 0.2:
                text = own
    rows += ["one two", "ONE\ttwo", "one  two\n", "two one", None, "", " \n", "one", "é É", "É É", "a b c d", "a b c d a b c d", "z " * 50_000]
    return list(enumerate(rows, start=3))


def test_made_up_texts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"doc": F.lit("x"), "n": F.lit(None)})
    assert result(near_dedup.near_duplicates(docs, words=4)) == plain(rows)


def test_split_groups_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 5)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    rows = made_up_rows()
    assert result(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4)) == plain(rows)


def test_whole_table(spark, small):
    rows = [(r.doc_id, r.text) for r in documents(spark, small).collect()]
    assert result(near_dedup.grouped_documents(spark, small)) == plain(rows)


def test_null_ids_repeats_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    got = sorted(map(tuple, near_dedup.near_duplicates(docs).select(F.coalesce("doc_id", F.lit(0)), "component_id", "kept").collect()))
    assert got == [(0, None, True), (2, 2, True), (2, 2, True), (3, 2, False)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
