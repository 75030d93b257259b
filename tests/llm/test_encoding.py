"""Cached encoding against the tokenizers library on whole texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm.encoding import TextEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a   b ", "a\n b", "a \n b", "a\n\nb c", "a.\nThe end", "line\n\n\nline", "\n", "\na",
    "don't can't I'll 'tis rock'n'roll", "x y  z", "tab\tand \t tab", "naïve café, déjà-vu!!", "12 3.5 a1b2 v2.0", "<|endoftext|> end", "a <|endoftext|> b", "x<|endoftext|>",
    "日本語 のテキスト 🎉 ok", "a\x1cb \x1c c", "###word&&& *** $$$", "A" * 300, "CAPS!! CAPS!!", "\r\nwindows\r\nlines", "ends with\n ",
]


def library_ids(path: str, text: str) -> list[int]:
    """What a freshly loaded tokenizer gives."""
    return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def path(request):
    return os.path.join(FOLDER, request.param)


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(path, cached_bytes=4000)


@pytest.mark.parametrize("text", TEXTS)
def test_equals_whole_text(encoder, path, text):
    for _ in range(2):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(path, text)


def test_missing_text(encoder):
    assert encoder.encode(None) == b""


BYTE_LEVEL = TextEncoder(os.path.join(FOLDER, "byte_bpe_50k.json"))
LIBRARY = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\t\r.,'sté  A1_-!ab")) | st.text())
def test_equals_whole_text_for_any_characters(text):
    text = text.encode("utf-8", "ignore").decode()
    assert np.frombuffer(BYTE_LEVEL.encode(text), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
