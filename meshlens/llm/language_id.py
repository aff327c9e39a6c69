"""Language identification by a bidirectional gated recurrent network.

The network reads the letters of a word byte by byte, forwards and backwards,
and labels every position with a language.  A document's probabilities pool the
labels of all its positions.  Training runs in numpy, by backpropagation
through time, on a bounded sample of labelled words.  Since words repeat, each
worker keeps the pooled labels of those it has met.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from meshlens.llm.common import documents, in_fold

SAMPLE_DOCUMENTS = 500    # labelled documents of each language that training words are drawn from
SAMPLE_WORDS = 8_000      # training words of each language
MAX_WORD = 32             # bytes that are read at once; longer words are read in pieces
HIDDEN = 12
EPOCHS = 6
TOGETHER = 1_000           # texts whose new words are read together
KEPT_WORDS = 400_000      # words whose labels a worker remembers
UNKNOWN = "und"

#: ASCII letters in lower case and all bytes above ASCII stay; the rest parts words.
LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def words_of(text: bytes) -> list[bytes]:
    words = text.translate(LETTERS).split()
    if len(max(words, key=len, default=b"")) > MAX_WORD:
        words = [w[i:i + MAX_WORD] for w in words for i in range(0, len(w), MAX_WORD)]
    return words


@dataclass
class PositionLabeller:
    """Weights: for each direction the input rows of all 256 bytes and the
    recurrent matrix, both for the update gate, reset gate and candidate; then
    the output layer."""
    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator, hidden: int = HIDDEN) -> PositionLabeller:
        near = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, {"in_f": near(256, 3 * hidden), "in_b": near(256, 3 * hidden), "rec_f": near(hidden, 3 * hidden),
                               "rec_b": near(hidden, 3 * hidden), "out": near(2 * hidden, len(languages)),
                               "bias": np.zeros(len(languages), np.float32)})

    @staticmethod
    def _states(letters: np.ndarray, into: np.ndarray, rec: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, word, unit) of words of one length, and what the
        way back needs."""
        n = rec.shape[0]
        h, states, steps = np.zeros((len(letters), n), np.float32), [], []
        for t in range(letters.shape[1]):
            x, g = into[letters[:, t]], h @ rec
            gates = _sigmoid(x[:, :2 * n] + g[:, :2 * n])
            z, r = gates[:, :n], gates[:, n:]
            c = np.tanh(x[:, 2 * n:] + r * g[:, 2 * n:])
            steps.append((h, z, r, c, g[:, 2 * n:]))
            h = c + z * (h - c)
            states.append(h)
        return np.stack(states), steps

    def log_probabilities(self, letters: np.ndarray) -> np.ndarray:
        """(time, word, language) for words of one length."""
        return self._forward(letters)[0]

    def _forward(self, letters: np.ndarray):
        w = self.weights
        ahead, steps_f = self._states(letters, w["in_f"], w["rec_f"])
        back, steps_b = self._states(letters[:, ::-1], w["in_b"], w["rec_b"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        scores = states @ w["out"] + w["bias"]
        scores -= scores.max(2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(2, keepdims=True)), states, steps_f, steps_b

    @staticmethod
    def _through_time(letters: np.ndarray, rec: np.ndarray, steps: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the input rows and the recurrent matrix."""
        n = rec.shape[0]
        d_in, d_rec, d_h = np.zeros((256, 3 * n), np.float32), np.zeros_like(rec), np.zeros_like(steps[0][0])
        for t in reversed(range(len(steps))):
            h, z, r, c, g = steps[t]
            d_h = d_h + d_states[t]
            d_c = d_h * (1 - z) * (1 - c * c)
            d_z = d_h * (h - c) * z * (1 - z)
            d_r = d_c * g * r * (1 - r)
            d_x = np.concatenate([d_z, d_r, d_c], 1)
            d_g = np.concatenate([d_z, d_r, d_c * r], 1)
            np.add.at(d_in, letters[:, t], d_x)
            d_rec += h.T @ d_g
            d_h = d_h * z + d_g @ rec.T
        return d_in, d_rec

    def gradients(self, letters: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over all positions, and its gradients."""
        w, n = self.weights, self.weights["rec_f"].shape[0]
        log_p, states, steps_f, steps_b = self._forward(letters)
        count = log_p.shape[0] * log_p.shape[1]
        loss = -log_p[:, np.arange(len(label)), label].mean()
        d = np.exp(log_p)
        d[:, np.arange(len(label)), label] -= 1
        d /= count
        d_states = d @ w["out"].T
        in_f, rec_f = self._through_time(letters, w["rec_f"], steps_f, d_states[:, :, :n])
        in_b, rec_b = self._through_time(letters[:, ::-1], w["rec_b"], steps_b, d_states[::-1, :, n:])
        out = np.tensordot(states, d, ((0, 1), (0, 1)))
        return float(loss), {"in_f": in_f, "in_b": in_b, "rec_f": rec_f, "rec_b": rec_b, "out": out, "bias": d.sum((0, 1))}

    def pooled(self, words: list[bytes]) -> np.ndarray:
        """For each word, the log probabilities summed over its positions and,
        in the last column, the number of positions."""
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        lengths = np.fromiter(map(len, words), int, len(words))
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            for part in np.array_split(at, len(at) // 1024 + 1):
                letters = np.frombuffer(b"".join([words[i] for i in part]), np.uint8).reshape(-1, n)
                out[part, :-1] = np.maximum(self.log_probabilities(letters), -6).sum(0)
        out[:, -1] = lengths
        return out


def train(words: pd.DataFrame, epochs: int = EPOCHS, batch: int = 128, rate: float = 0.01, seed: int = 7) -> PositionLabeller:
    """A labeller fitted to ``words`` (word: bytes, lang) with the Adam rule."""
    rng = np.random.default_rng(seed)
    model = PositionLabeller.new(sorted(words.lang.unique()), rng)
    label = np.searchsorted(model.languages, words.lang.to_numpy(str))
    lengths = words.word.map(len).to_numpy()
    groups = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    letters = {n: np.frombuffer(b"".join(words.word.iloc[at]), np.uint8).reshape(-1, n) for n, at in groups.items()}
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step, total = 0, epochs * sum(-(-len(at) // batch) for at in groups.values())
    for _ in range(epochs):
        batches = [(n, part) for n, at in groups.items() for part in np.array_split(rng.permutation(len(at)), -(-len(at) // batch))]
        for i in rng.permutation(len(batches)):
            n, part = batches[i]
            step += 1
            _, grads = model.gradients(letters[n][part], label[groups[n][part]])
            now = rate * (1 - step / (total + 1))
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                model.weights[k] -= (now * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> PositionLabeller | None:
    """A labeller trained on a sample of ``labelled``: words drawn by hash from
    the whole texts of at most SAMPLE_DOCUMENTS documents of each language.
    None if no labelled row has a letter."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(doc_id)).alias("draw")).dropna(subset=["text", "lang"])
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    picked = rows.select("lang", "draw").withColumn("n", first).filter(F.col("n") <= SAMPLE_DOCUMENTS).drop("n").distinct()
    texts = rows.join(F.broadcast(picked), ["lang", "draw"])

    @F.pandas_udf("array<binary>")
    def split(column: pd.Series) -> pd.Series:
        return column.map(words_of)

    words = texts.select("lang", "draw", F.posexplode(split(F.col("text").cast("binary"))).alias("at", "word"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("draw", "at"), "word"))
    sample = words.withColumn("n", place).filter(F.col("n") <= SAMPLE_WORDS).select("lang", "word").toPandas()
    return train(sample.assign(word=sample.word.map(bytes)).sort_values(["lang", "word"], ignore_index=True)) if len(sample) else None


class _Memory:
    """Pooled labels of the words met so far."""

    def __init__(self, model: PositionLabeller):
        self.model, self.known = model, {}
        self.labels = np.zeros((KEPT_WORDS, len(model.languages) + 1), np.float32)

    def sums(self, texts: list[bytes | None]) -> np.ndarray:
        """For each text the sums of :meth:`PositionLabeller.pooled` over its words."""
        known, words = self.known, [words_of(t or b"") for t in texts]
        met = set().union(*words)
        new = [w for w in met if w not in known]
        if len(known) + len(new) > len(self.labels):
            known.clear()
            new = list(met)
            self.labels = np.zeros((max(KEPT_WORDS, len(new)), self.labels.shape[1]), np.float32)
        if new:
            start = len(known)
            self.labels[start:start + len(new)] = self.model.pooled(new)
            known.update(zip(new, range(start, start + len(new)), strict=True))
        return np.stack([self.labels[[known[w] for w in own]].sum(0, dtype=float) for own in words])


def identify(model: PositionLabeller | None, text: Column) -> Column:
    """Struct of ``lang`` and ``score``, the pooled probability of that
    language.  A text that is null or without any letter is ``und`` with score
    1; without a model every other text is ``und`` with score 0."""
    if model is None:
        found = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    else:
        @F.pandas_udf("lang string, score double")
        def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            memory = _Memory(model)
            for batch in texts:
                # Some hundred documents at a time, so that new words go through the network together.
                sums = [memory.sums(list(batch.iloc[i:i + TOGETHER])) for i in range(0, len(batch), TOGETHER)]
                sums = np.concatenate(sums) if sums else np.zeros((0, len(model.languages) + 1))
                mean = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
                p = np.exp(mean - mean.max(1, keepdims=True))
                yield pd.DataFrame({"lang": np.array(model.languages, object)[p.argmax(1)], "score": p.max(1) / p.sum(1)})

        found = predict(text.cast("binary"))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(1.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that has seen the labels of
    two of three folds."""
    docs = documents(spark, folder, "doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = fit(docs.filter(~held_out))
    out = docs.select("doc_id", held_out.alias("held_out"), identify(model, F.col("text")).alias("found"))
    return out.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
