"""Removed strings against a table of every 400-byte string."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from meshlens.llm import substring_dedup as s
from meshlens.llm.common import documents


def plain(rows, length=400):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(hashlib.blake2b(t[j:j + length], digest_size=12).digest() for _, t in texts for j in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t) + 1)
        for j in range(len(t) - length + 1):
            if seen[hashlib.blake2b(t[j:j + length], digest_size=12).digest()] > 1:
                gone[j:j + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), len(t) - len(kept), sum(a and not b for a, b in zip(gone, gone[1:])), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in df.collect()), key=str)


def made_up_rows():
    """Invented texts with shared passages around the least length, edits, overlaps, periods and copies."""
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passage = noise(900)
    rows = [noise(rng.randrange(300)) + passage[a:a + n] + noise(rng.randrange(300)) for a, n in
            [(0, 900), (0, 900), (100, 500), (300, 360), (350, 345), (200, 380), (0, 395), (500, 400), (130, 700), (130, 700)]]
    edited = list(passage)
    edited[450] = "X"
    rows += ["".join(edited), passage[:420] + passage[:420], "ab" * 700, "x" * 399, "x" * 400, "x" * 2000, None, "", "short", noise(3000)]
    return list(enumerate(rows)) + [(99, rows[-1]), (99, rows[-1]), (None, passage)]


def test_made_up_texts(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit("x"), "first": F.lit(None)})
    assert result(s.drop_repeated_strings(docs)) == plain(rows)
    monkeypatch.setattr(s, "BLOCK", 2)
    assert result(s.drop_repeated_strings(docs)) == plain(rows)
    assert s.drop_repeated_strings(docs.limit(0)).count() == 0


def test_different_texts_that_share_a_polynomial_hash(spark):
    """Two texts of 400 bytes, made up for the test: flipping their blocks of eight
    letters leaves the weighted sum of the letters modulo 2^64 as it was."""
    head = "".join(map(chr, random.Random(4).choices(b"abcdefgh ", k=192)))
    one, other = (head + "".join(("hmmhmhhm", "mhhmhmmh")[k >> i & 1] for i in range(26)) for k in (16210365, 31390418))
    hashes = [s.PrefixHashes(t.encode()).every(400)[0] for t in (one, other)]
    assert one != other and hashes[0] == hashes[1]
    for texts in ([one, other], [one, one, other], [one + "x", one + "y", other], [other + "x", other + "y", one], ["x" + one, other + "y", "z" + one]):
        rows = list(enumerate(texts))
        assert result(s.drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"))) == plain(rows), texts


def test_whole_table(spark, small):
    rows = [(r.doc_id, r.text) for r in documents(spark, small).collect()]
    assert sorted(map(tuple, s.deduplicated_documents(spark, small).collect()), key=str) == plain(rows)
