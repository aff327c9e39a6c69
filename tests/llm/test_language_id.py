"""Held-out accuracy, gradients against finite differences, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from meshlens.llm import language_id


def test_held_out_accuracy(spark, small):
    truth = language_id.documents(spark, small, "doc_id", "lang")
    rows = language_id.predicted_languages(spark, small).join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    held = [r for r in rows if r.held_out]
    assert len(held) > 200
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_gradients():
    rng = np.random.default_rng(0)
    model = language_id.PositionLabeller.new(["a", "b", "c"], rng, hidden=3)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    letters, label = rng.integers(97, 101, (5, 4)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    _, grads = model.gradients(letters, label)
    for name, weight in model.weights.items():
        flat = weight.reshape(-1)
        for i in np.flatnonzero(np.abs(grads[name].reshape(-1)) > 1e-4)[:15]:
            kept = flat[i]
            flat[i] = kept + 1e-3
            high = model.gradients(letters, label)[0]
            flat[i] = kept - 1e-3
            low = model.gradients(letters, label)[0]
            flat[i] = kept
            assert abs((high - low) / 2e-3 - grads[name].reshape(-1)[i]) < 1e-3


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "EPOCHS", 1)
    # Made-up rows: two invented languages, texts without letters, a long word, repeated rows.
    rows = [(i, *(("aba abba bab", "x") if i % 2 else ("odo oddo dod", "y"))) for i in range(40)]
    odd = [(100, None, "x"), (101, "", None), (102, "12 !? 😀\n", None), (103, "b" * 100_000, None), (104, "abba", None), (104, "abba", None), (None, "odo", "y")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("other"))
    model = language_id.fit(docs)
    assert model.languages == ["x", "y"]
    got = docs.select("doc_id", language_id.identify(model, F.col("text")).alias("f")).collect()
    assert len(got) == len(rows + odd)
    found = {r.doc_id: r.f.lang for r in got}
    assert [found[i] for i in (100, 101, 102)] == ["und"] * 3
    assert found[103] in ("x", "y") and found[1] in ("x", "y")
    empty = docs.limit(0)
    assert language_id.fit(empty) is None
    assert {r.f.lang for r in docs.select(language_id.identify(None, F.col("text")).alias("f")).collect()} == {"und"}
    assert empty.select(language_id.identify(model, F.col("text"))).count() == 0
