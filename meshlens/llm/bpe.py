"""Encode texts with a byte-pair vocabulary and decode the ids again.

Some pairs of neighbouring bytes stand inside no token of the vocabulary, such
as a letter and a full stop.  Where the tokenizer also separates such a pair
into two words, a text can be cut there without changing its ids.  Each
fragment between two certain cuts is encoded on its own, and the ids are put
end to end.  The fragments repeat far more often than the texts, so each worker
keeps the ids of those it has met.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from meshlens.llm.common import documents

KEPT_FRAGMENTS = 300_000   # ids remembered by a worker, for fragments of up to KEPT_BYTES
KEPT_BYTES = 48
ASCII = 128


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON file, from ``folder`` or $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class FragmentEncoder:
    """The ids that ``tokenizer.encode(text, add_special_tokens=False)`` gives,
    found fragment by fragment.  The vocabulary must drop white space and mark
    the ends of words."""

    def __init__(self, text: str):
        self.tokenizer = Tokenizer.from_str(text)
        if not json.loads(text)["model"].get("end_of_word_suffix") or self.tokenizer.encode(" \n", add_special_tokens=False).ids:
            raise ValueError("the vocabulary must drop white space and mark the ends of words")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut = self._certain_cuts(json.loads(text))
        self.lower = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("AZ") == "az"
        self.known: dict[bytes, bytes] = {}
        size = max(self.tokenizer.get_vocab().values(), default=-1) + 1
        self.pieces = [self.tokenizer.id_to_token(i) for i in range(size)]

    def _certain_cuts(self, config: dict) -> np.ndarray:
        """cut[a, b]: the bytes a, b never stand together in a token, and the
        tokenizer puts them into different words.  Bytes outside ASCII are cut
        from white space only, as normalisation may join them to a letter."""
        cut = np.zeros((256, 256), bool)
        tokens = [t.removesuffix(config["model"]["end_of_word_suffix"]) for t in config["model"]["vocab"]]
        together = {t[i:i + 2] for t in [*tokens, *(t["content"] for t in config["added_tokens"])] for i in range(len(t) - 1)}
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for a in map(chr, range(ASCII)):
            for b in map(chr, range(ASCII)):
                if not {a + b, (a + b).lower()} & together:
                    cut[ord(a), ord(b)] = all(end <= 1 or start >= 1 for _, (start, end) in words((a + b).lower()))
        for blank in b" \n":
            cut[blank, ASCII:] = cut[ASCII:, blank] = True
        return cut

    def fragments(self, text: bytes) -> list[bytes]:
        """``text`` cut at every certain place, without single white space."""
        codes = np.frombuffer(text, np.uint8)
        starts = np.concatenate([[0], np.flatnonzero(self.cut[codes[:-1], codes[1:]]) + 1])
        ends = np.append(starts[1:], len(text))
        blank = (ends - starts == 1) & ((codes[starts] == 32) | (codes[starts] == 10))
        return [text[i:j] for i, j in zip(starts[~blank].tolist(), ends[~blank].tolist(), strict=True)]

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self.lower and b"<|" not in text:  # special tokens are matched before letters are lowered
            text = text.lower()
        fragments, known = self.fragments(text), self.known
        if new := [x for x in dict.fromkeys(fragments) if x not in known]:
            if len(known) + len(new) > KEPT_FRAGMENTS:
                known.clear()
                new = list(dict.fromkeys(fragments))
            known.update((x, self._encode_fragment(x)) for x in new)
        ids = b"".join([known[x] for x in fragments])
        for x in new:
            if len(x) > KEPT_BYTES:
                del known[x]
        return ids

    def _encode_fragment(self, fragment: bytes) -> bytes:
        if self.lower and fragment.isalpha() and fragment.islower():  # one ASCII word, as the model takes it
            return np.array([x.id for x in self.tokenizer.model.tokenize(fragment.decode())], "<u4").tobytes()
        return np.array(self.tokenizer.encode(fragment.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """What ``tokenizer.decode(ids, skip_special_tokens=False)`` gives."""
        numbers = np.frombuffer(ids, "<u4")
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(numbers.tolist(), skip_special_tokens=False)
        return " ".join(map(self.pieces.__getitem__, numbers.tolist()))


@lru_cache(2)
def _encoder(text: str) -> FragmentEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return FragmentEncoder(text)


def encode_and_decode(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (binary: little-endian unsigned 32-bit integers) and
    ``decoded`` (the text that the ids stand for); columns of those names are
    replaced.  ``tokenizer`` is the text of a tokenizer's JSON file.  A null or
    empty text has no ids and decodes to an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = _encoder(shared.value)
        for batch in texts:
            ids = [own.encode(x or b"") for x in batch]
            yield pd.DataFrame({"ids": ids, "decoded": [own.decode(x) for x in ids]})

    out = df.drop("ids", "decoded").withColumn("_both", both(F.col(text).cast("binary")))
    return out.select("*", "_both.ids", "_both.decoded").drop("_both")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and digests of its ids and decoded text,
    under a vocabulary of lower-case word pieces."""
    out = encode_and_decode(documents(spark, folder), tokenizer_text("word_bpe_49k.json"))
    return out.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
