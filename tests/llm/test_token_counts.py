"""Document lengths from blocks against a plain reading of the whole file."""

import random

import numpy as np

from meshlens.llm.token_counts import document_lengths


def plain(ids, separator):
    out, first = [], 0
    for i, x in enumerate(ids):
        if x == separator:
            out.append((len(out), first, i - first, True))
            first = i + 1
    return out + [(len(out), first, len(ids) - first, False)] * (first < len(ids))


def test_documents_across_blocks(spark):
    # Invented files: many and few separators, none at all, at both ends, and an empty one.
    rng = random.Random(1)
    files = {f"f{n}": [rng.choice([9, *range(n)]) for _ in range(400)] for n in (1, 5, 9)}
    files |= {"none": [1] * 50, "edges": [9, 9, 1, 9], "empty": [], "one": [9]}
    rows, want = [], set()
    for name, ids in files.items():
        cuts = sorted(rng.randrange(len(ids) + 1) for _ in range(12))
        for b, (i, j) in enumerate(zip([0, *cuts], [*cuts, len(ids)])):
            rows.append((name, b, bytearray(np.array(ids[i:j], "<u4").tobytes()) if j > i else None, "x"))
        want |= {(name, *d) for d in plain(ids, 9)}
    rng.shuffle(rows)
    blocks = spark.createDataFrame(rows, "file string, block int, tokens binary, size string")
    assert {tuple(r) for r in document_lengths(blocks, 9).collect()} == want
    assert document_lengths(blocks.limit(0), 9).count() == 0
