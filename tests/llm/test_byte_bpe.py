"""Token ids and decoded texts against the tokenizers library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm.byte_bpe import VOCABULARY, Encoder, Vocabulary, decode_texts, encode_and_decode, encode_texts

TEXTS = ["", " ", "a", " a", "a ", "It's  the\n\n first   day\t of 2024's\r\nrest ", "ÄÖ über ciónñ 😀😀 日本語",
         "aaaaaaaaaaaaaaaaaaaaaaa" * 50, "x<|endoftext|> y <|endoftext|><|endoftext|>", "\n \n x", "a \n  \n\tb  c",
         "####&&& *** 12345678 1,234.50", " a b ​ c", "word " * 3000, "don't 's 'S \x1c \x00 \x85 x"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, encoding="utf-8") as file:
        return Encoder(Vocabulary(file.read()))


def ids(found):
    return memoryview(found).cast("i").tolist()


def test_known_texts(encoder, library):
    for text, found in zip(TEXTS, encoder(TEXTS)):
        assert ids(found) == library.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(list(" \n\tabtheing'sÄé1.,# 😀\r")), max_size=60))
def test_any_text(text, encoder, library):
    assert ids(encoder([text])[0]) == library.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, path, library):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, None, None), (1, " ", "clash")]
    tokens = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, token_ids string"), path)
    got = decode_texts(tokens, path).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    assert all(r.text == library.decode(r.token_ids, skip_special_tokens=False) for r in got)


def test_empty_table_and_null_ids(spark, path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_texts(encode_texts(empty, path), path).count() == 0
    tokens = spark.createDataFrame([(1, None)], "doc_id long, token_ids array<int>")
    assert decode_texts(tokens, path).first().text == ""


def test_one_pass_equals_two(spark, path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "doc_id long, text string")
    two = decode_texts(encode_texts(docs, path), path)
    one = encode_and_decode(docs, path)
    assert one.columns == two.columns and sorted(one.collect()) == sorted(two.collect())
