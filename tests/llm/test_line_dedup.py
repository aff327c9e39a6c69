"""Line removal against a plain version, and an index that forgets documents."""

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from meshlens.llm import line_dedup

SPACE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, least=5):
    holders = defaultdict(list)
    key = lambda x: x.strip(SPACE).translate(LOWER)
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            if len(k) >= 40:
                holders[k].append(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(h := holders[key(x)]) >= least and i != max(h))]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def made_up_rows():
    """Invented documents: shared lines that differ in case and ends, short and empty ones."""
    common, rare, wide = "The quick brown fox jumps over the lazy dog", "A line that only four of the documents hold here", "é" * 40
    rows = [(i, f"own line {i}\n {common.upper() if i % 2 else common}\t\n{common}\nshort") for i in range(7)]
    rows += [(10 + i, f"{rare}\n{wide}") for i in range(4)] + [(20, wide + "\n"), (21, None), (22, ""), (23, "\n\n"), (24, "x" * 100_000)]
    return rows


def result(df):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in df.collect()}


def test_matches_plain_version(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_lines": F.lit("x"), "k1": F.lit(1), "shard": F.lit(None)})
    got = line_dedup.drop_common_lines(docs, line_dedup.build_index(docs))
    assert {"k1", "shard"} <= set(got.columns)
    assert result(got) == plain(rows)


def test_inserted_and_deleted_documents(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = line_dedup.insert_documents(line_dedup.build_index(docs.filter("doc_id % 2 = 0")), docs.filter("doc_id % 2 = 1"))
    assert result(line_dedup.drop_common_lines(docs, index)) == plain(rows)
    fewer = line_dedup.delete_documents(index, docs.filter("doc_id in (6, 5, 4, 20)"))
    left = [r for r in rows if r[0] not in (6, 5, 4, 20)]
    assert result(line_dedup.drop_common_lines(docs.filter("doc_id not in (6, 5, 4, 20)"), fewer)) == plain(left)
    again = line_dedup.insert_documents(fewer, docs.filter("doc_id in (6, 5, 4, 20)"))
    assert result(line_dedup.drop_common_lines(docs, again)) == plain(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_common_lines(docs, line_dedup.build_index(docs)).count() == 0


def test_whole_table(spark, small):
    rows = [(r.doc_id, r.text) for r in line_dedup.documents(spark, small).collect()]
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.deduplicated_lines(spark, small).collect()}
    assert got == {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in plain(rows).items()}


def test_filter_keeps_all_keys_when_overfull():
    rng = np.random.default_rng(1)
    k1, k2 = rng.integers(-2**63, 2**63 - 1, (2, 600))
    own = line_dedup.CuckooFilter(128)
    own.insert(k1, k2)
    assert own.contains(k1, k2).all()
    own.delete(k1[:500], k2[:500])
    assert own.contains(k1[500:], k2[500:]).all()
    assert own.contains(k1[:500], k2[:500]).mean() < 0.1
