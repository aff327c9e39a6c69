"""Toxic documents by a learned lexicon that also catches misspelled terms.

Words and word stems that stand in toxic documents far more often than in
clean ones make the lexicon, kept as a trie.  Running a Levenshtein automaton
along the trie finds the terms within one edit of a word.  The states of both
together are built as words need them, and most words leave the trie after a
few letters.  The text around a match tells abuse from quotation.  A logistic
model turns the counts of each kind of match into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meshlens.llm.common import documents, in_fold, saved
from meshlens.sources.tables import read_table

SAMPLE_DOCUMENTS = 1_500  # labelled documents of each class that the lexicon and the model are learned from
STEM, LONGEST_STEM = 4, 8 # letters of a stem
PARTS = 8                 # tasks that read the sample
FUZZY_LENGTH = 5          # letters of the shortest word or stem that may be misspelled
RATIO = 30                # how much likelier a term must be in toxic documents
WHOLE = 0.8               # a stem gives way to a word that makes up this share of its documents
WINDOW = 80               # bytes around a match that may hold quotation marks
END = b"$"                # marks a candidate as a whole word

#: Letters in lower case, digits, signs that stand in for letters, and all bytes above ASCII stay; the rest parts words.
KEPT = bytes(b if b >= 128 or chr(b).isdigit() or chr(b) in "@*" else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
QUOTES = re.compile("[\"“”„«»]".encode().decode())

#: Starting weights: one term seen openly is abuse, a misspelled one probably, a quoted one rarely.
PRIOR = np.array([-4.0, 8.0, 7.0, 2.0])


class Lexicon:
    """Terms as a trie, run together with an automaton that allows one edit.

    A state is a set of (trie node, edits so far).  ``steps`` keeps the states
    that followed a state and a letter before."""

    def __init__(self, words: list[bytes], stems: list[bytes]):
        self.nodes: list[dict[int, int]] = [{}]
        self.ends: list[bytes | None] = [None]
        self.stems: set[int] = set()
        for term, stem in [*((w, False) for w in words), *((s, True) for s in stems)]:
            node = 0
            for letter in term:
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                    self.ends.append(None)
                node = self.nodes[node][letter]
            self.ends[node] = term
            if stem:
                self.stems.add(node)
        self.start = self._closed({(0, 0)})
        self.steps: dict[frozenset, dict[int, frozenset]] = {}

    def _closed(self, state: set) -> frozenset:
        """The state with all that a dropped letter of the term leads to."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.nodes[node].values()})

    def _counts(self, node: int, edits: int) -> bool:
        """Whether a term ends here that is long enough for the edits."""
        term = self.ends[node]
        return term is not None and (not edits or len(term) >= FUZZY_LENGTH)

    def _step(self, state: frozenset, letter: int) -> frozenset:
        out = set()
        for node, edits in state:
            if node in self.stems and self._counts(node, edits):
                out.add((node, edits))  # any ending may follow a stem
            if letter in self.nodes[node]:
                out.add((self.nodes[node][letter], edits))
            if not edits:
                out |= {(node, 1), *((child, 1) for child in self.nodes[node].values())}
        return self._closed(out)

    def _after(self, word: bytes) -> frozenset:
        state, steps = self.start, self.steps
        for letter in word:
            after = steps.get(state)
            if after is None:
                after = steps[state] = {}
            following = after.get(letter)
            if following is None:
                following = after[letter] = self._step(state, letter)
            if not following:
                return following
            state = following
        return state

    def find(self, word: bytes) -> int | None:
        """Edits between a word and the nearest term: 0, 1 or None."""
        return min((edits for node, edits in self._after(word) if self._counts(node, edits)), default=None)

    def misspelled(self, word: bytes) -> set[bytes]:
        """The terms that one edit makes of a word."""
        return {self.ends[node] for node, edits in self._after(word) if edits and self._counts(node, edits)}


@dataclass
class ToxicityModel:
    """``clean`` holds words that resemble a term but stand in clean documents.
    ``chance`` counts, for a term, those that stand in one of them only: where
    there are many, clean documents will bring more that were never seen."""
    lexicon: Lexicon
    clean: frozenset[bytes]
    chance: Counter[bytes]
    weights: np.ndarray

    def features(self, text: bytes | None) -> np.ndarray:
        """1 and the logarithms of the numbers of open, misspelled and quoted matches.
        A misspelled match counts less the likelier it is to be a harmless word."""
        out = np.array([1.0, 0, 0, 0])
        lower = (text or b"").translate(KEPT)
        find, clean = self.lexicon.find, self.clean
        for word in set(lower.split()):
            edits = find(word)
            if edits is None or edits and word in clean:
                continue
            weight = 1 / (1 + min(self.chance[t] for t in self.lexicon.misspelled(word))) if edits else 1
            for match in re.finditer(rb"(?<![^ ])" + re.escape(word) + rb"(?![^ ])", lower):
                out[3 if _quoted(text, *match.span()) else 1 + edits] += weight
        out[1:] = np.log1p(out[1:])
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(features @ self.weights / 2)


def _quoted(text: bytes, start: int, end: int) -> bool:
    """Whether a quotation opens in the window before a match and closes after it."""
    before = QUOTES.findall(text[max(0, start - WINDOW):start].decode("utf-8", "ignore"))
    return len(before) % 2 == 1 and QUOTES.search(text[end:end + WINDOW].decode("utf-8", "ignore")) is not None


def _stems(word: bytes) -> list[bytes]:
    return [word[:i] for i in range(STEM, min(len(word), LONGEST_STEM) + 1)]


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For all words and stems, the toxic (p) and clean (n) documents that hold
    them, counted within the partition before anything is shuffled."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = set((text or b"").translate(KEPT).split())
            counts[toxic].update({t for w in words for t in _stems(w)} | {w + END for w in words if len(w) >= STEM})
    terms = list(counts[0].keys() | counts[1].keys())
    yield pd.DataFrame({"term": terms, "p": [counts[1][t] for t in terms], "n": [counts[0][t] for t in terms]})


def _likely(counts: pd.DataFrame, toxic: int, clean: int) -> pd.DataFrame:
    """Candidates that toxic documents (p) hold far more often than clean ones (n),
    by more than chance among so many candidates."""
    surprise = counts.p * np.log((toxic + clean) / toxic)
    return counts[((counts.p + 0.5) / toxic > RATIO * counts.n / clean) & (surprise > np.log(len(counts) + 1) + 2)]


def _contexts(terms: frozenset[bytes]):
    """The neighbours of each occurrence of a term."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                words = [b"", *(text or b"").translate(KEPT).split(), b""]
                rows = {(t, words[i - 1] + b" " + words[i + 1]) for i, w in enumerate(words)
                        for t in (w + END, *_stems(w)) if t in terms}
                yield pd.DataFrame(list(rows), columns=["term", "context"])
    return run


def _choose(strong: pd.DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Words and stems of the lexicon from likely terms and their counts (p).  A
    stem stands for all longer terms, but one too short to be misspelled only for
    those that are too."""
    words = {t[:-1]: p for t, p in zip(strong.term, strong.p, strict=True) if t.endswith(END)}
    kept: dict[bytes, bool] = {}
    for term, p in sorted((t, p) for t, p in zip(strong.term, strong.p, strict=True) if not t.endswith(END)):
        if not any(term[:i] in kept for i in range(FUZZY_LENGTH if len(term) >= FUZZY_LENGTH else STEM, len(term))):
            kept[term] = True
            for word in sorted((w for w in words if w.startswith(term)), key=lambda w: -words[w])[:1]:
                if words[word] >= WHOLE * p:
                    kept[term] = False
    stems = [t for t, stem in kept.items() if stem]
    return sorted(w for w in words if not any(w.startswith(s) for s in stems if len(s) >= FUZZY_LENGTH or len(w) < FUZZY_LENGTH)), stems


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic
    0 or 1): the whole texts of at most SAMPLE_DOCUMENTS documents of each class,
    drawn by a hash of their id.  Without toxic documents the lexicon is empty and
    every score is low."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null")
    drawn = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for c in (0, 1)]
    # The sample is bounded, so it may go to every task, and no other text is moved.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = saved(texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").repartition(PARTS), "labelled-sample")
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    terms = sample.select("text", "toxic").mapInPandas(_candidates, "term binary, p long, n long")
    terms = saved(terms.groupBy("term").agg(F.sum("p").alias("p"), F.sum("n").alias("n")), "terms")
    counts = terms.filter(F.col("p") >= 3).toPandas()
    counts["term"] = counts["term"].map(bytes)
    toxic, clean = size.get(1, 0), max(1, size.get(0, 0))
    if toxic and len(counts := _likely(counts, toxic, clean)):
        # Copies of one document repeat its words among the same neighbours, so
        # what counts is how many different neighbours a term has.
        around = sample.filter("toxic = 1").select("text").mapInPandas(_contexts(frozenset(counts.term)), "term binary, context binary")
        varied = {bytes(r.term): r.p for r in around.groupBy("term").agg(F.countDistinct("context").alias("p")).collect()}
        counts = _likely(counts.assign(p=np.minimum(counts.p, counts.term.map(varied))), toxic, clean)
    lexicon = Lexicon(*_choose(counts)) if toxic else Lexicon([], [])

    @F.pandas_udf("boolean")
    def resembles(term: pd.Series) -> pd.Series:
        return term.map(lambda t: t.endswith(END) and lexicon.find(t[:-1]) == 1)

    alike = {bytes(r.term)[:-1]: r.n for r in terms.filter("n > 0").filter(resembles("term")).select("term", "n").collect()}
    chance = Counter(t for w, n in alike.items() if n == 1 for t in lexicon.misspelled(w))
    model = ToxicityModel(lexicon, frozenset(alike), chance, PRIOR.copy())
    # A clean document must not excuse its own words, or no misspelling would ever seem wrong.
    others = ToxicityModel(lexicon, frozenset(w for w, n in alike.items() if n > 1), chance, PRIOR)

    def describe(batches):
        for batch in batches:
            x = [(model if toxic else others).features(t).tolist() for t, toxic in zip(batch["text"], batch["toxic"], strict=True)]
            yield pd.DataFrame({"x": x, "toxic": batch["toxic"]})

    seen = sample.select("text", "toxic").mapInPandas(describe, "x array<double>, toxic int").toPandas()
    if len(seen):
        model.weights = _logistic(np.array(seen["x"].tolist()), seen["toxic"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, pulled towards PRIOR, by Newton's method."""
    w = PRIOR.copy()
    for _ in range(30):
        p = 0.5 + 0.5 * np.tanh(x @ w / 2)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), x.T @ (p - y) + pull * (w - PRIOR))
        w -= np.clip(step, -2, 2)
    return w


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score of each text, from 0 to 1; 0.5 or more means toxic.  Null and empty
    texts get the score of a text without matches."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(np.stack([model.features(t) for t in batch])) if len(batch) else [], dtype=float)

    return score(text.cast("binary"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = documents(spark, folder)
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).filter(~held_out)
    model = fit(docs, labels)
    out = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
