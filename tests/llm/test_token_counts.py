"""Token counts against the libraries' own encoding of whole texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm.token_counts import TokenCounter, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a \n b", "line\n\n\nline", "don't I'll 'tis", "the quick brown fox",
    "naïve café!!", "<|endoftext|> end", "a <|endoftext|> b", "日本語 のテキスト 🎉 ok", "a\x1cb \x1c c", "A" * 3000, "x" * 60 + " y", "ends \n ", "Straße ÉCOLE",
]


def library(name):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_equals_library(spark, name):
    rows = [(k, text, "clash") for k, text in enumerate(TEXTS)] + [(1, "again", "clash"), (None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").repartition(3)
    found = count_tokens(docs, os.path.join(FOLDER, name), limit=5).collect()
    count = library(name)
    expected = {(k, len((text or "").encode()), count(text), count(text) > 5) for k, text, _ in rows}
    assert len(found) == len(rows) and set(map(tuple, found)) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.json")).collect() == []


COUNTERS = [(TokenCounter(os.path.join(FOLDER, name)), library(name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\t\r.,'sté  A1_-!ab")) | st.text())
def test_equals_library_for_any_characters(text):
    text = text.encode("utf-8", "ignore").decode()
    for counter, expected in COUNTERS:
        assert counter.count(text) == expected(text)
