"""Fragment-wise encoding against the tokenizers library on whole texts."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meshlens.llm import bpe


@pytest.fixture(scope="module")
def pair():
    text = bpe.tokenizer_text("word_bpe_49k.json")
    return bpe.FragmentEncoder(text), Tokenizer.from_str(text)


# Made-up texts with contractions, special tokens, combining marks, odd spaces and controls.
ODD = ["", " ", "\n\n", "Don't !'s ''s I'LL we'Re", "a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|>", "é a ́b", "x\x1cy\x1f z\x00",
       "12 345a6,7", "世界 😀 ÉTÉ İ ς Σ", "tab\tand space x", "https://a.b/c?d=e&f", "x" * 5000, "KÅ ﬁ", "a  b   c \n d"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(pair, text):
    same(pair, text)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aAsStT'’!.,-12 \n\t<|>é́"), st.characters(codec="utf-8")), max_size=40))
def test_random_texts(pair, text):
    same(pair, text)


def same(pair, text):
    own, library = pair
    want = library.encode(text, add_special_tokens=False).ids
    ids = own.encode(text.encode())
    assert np.frombuffer(ids, "<u4").tolist() == want
    assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_documents(spark, small):
    text = bpe.tokenizer_text("word_bpe_49k.json")
    docs = bpe.documents(spark, small).filter("n_chars < 3000").unionByName(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    library = Tokenizer.from_str(text)
    got = bpe.encode_and_decode(docs.withColumn("ids", F.lit(1)), text).collect()
    assert len(got) == docs.count()
    for r in got:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.decoded == library.decode(want, skip_special_tokens=False)


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        bpe.FragmentEncoder(bpe.tokenizer_text("byte_bpe_50k.json"))
