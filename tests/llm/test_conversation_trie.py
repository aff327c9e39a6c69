"""The trie of conversation beginnings against a plain dictionary of prefixes."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from meshlens.llm import conversation_trie
from meshlens.llm.parentheses import Parentheses


def plain(rows, more=()):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [x[2:] for x in sorted(t)] for c, t in talks.items()} | {c: [] for c in more if c not in talks}
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for c, t in talks.items():
        ends[tuple(t)].append(c)
        for d in range(len(t) + 1):
            members[tuple(t[:d])].add(c)
            if d:
                children[tuple(t[:d - 1])].add(tuple(t[:d]))
    leaves, kept = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            kept[node[:d]] += (len(own) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    return sorted((min(own), len(n), min(members[n[:-1]]) if n else None, len(own), len(children.get(n, ())), leaves[n], kept[n],
                   sha256(",".join(map(str, sorted(ends.get(n, ())))).encode()).hexdigest()) for n, own in members.items())


def found(df):
    return sorted(tuple(r) for r in df.collect())


def made_up_talks(count, seed):
    """Made-up turns: many conversations begin alike, some are equal, one is long."""
    draw, rows = random.Random(seed), []
    for c in range(count):
        length = draw.choice([1, 1, 2, 3, 5, 9]) if c % 3 else 2
        rows += [(c, t, draw.choice(["user", "assistant"]) if c % 3 else "user", " ".join(["hm"] * draw.choice([0, 1, 3])) if c % 3 else "hello there") for t in range(length)]
    rows += [(7_000, t, "user", "hello there" if t < 150 else str(t)) for t in range(300)]
    return rows + [(7_001, t, "user", "hello there") for t in range(200)]


SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.mark.parametrize("shard", [1, 25, 100_000])
def test_equals_plain_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_BYTES", shard * 20)
    monkeypatch.setattr(conversation_trie, "SMALL_SHARD", 10 ** 9)
    rows = made_up_talks(60 if shard == 1 else 400, shard)
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"n": F.lit("x"), "depth": F.lit(1), "shard": F.lit(1)})
    more = spark.createDataFrame([(1,), (8_000,), (8_001,), (None,)], "conv_id long")
    assert found(conversation_trie.shared_beginnings(df, more)) == plain(rows, (1, 8_000, 8_001))


def test_odd_rows(spark):
    rows = [(1, None, "user", "a b"), (1, 2, None, None), (1, 2, None, None), (2, None, "user", "a b"), (2, 0, "", ""), (None, 1, "user", "x"),
            (3, 1, "user", "a b\x0bc " * 50_000), (4, 1, "us", "era b"), (5, 1, "user", "a b")]
    assert found(conversation_trie.shared_beginnings(spark.createDataFrame(rows, SCHEMA))) == plain(rows)
    assert found(conversation_trie.shared_beginnings(spark.createDataFrame([], SCHEMA))) == []
    only = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert found(conversation_trie.shared_beginnings(spark.createDataFrame([], SCHEMA), only)) == plain([], (4, 3))


def test_closing_parentheses():
    draw = random.Random(2)
    for size in (1, 5, 200, 5_000):
        steps, depth = [1], 1
        for _ in range(size):
            step = 1 if depth == 1 or draw.random() < 0.5 else -1
            steps.append(step)
            depth += step
        steps += [-1] * depth
        stack, want = [], {}
        for at, step in enumerate(steps):
            if step > 0:
                stack.append(at)
            else:
                want[stack.pop()] = at
        tree = Parentheses(np.array(steps))
        assert dict(zip(tree.opens.tolist(), tree.closes().tolist(), strict=True)) == want
