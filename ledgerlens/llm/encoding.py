"""Encoding texts with a tokenizer file, one cached word at a time."""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

# A space inside or at the end of a run of white space: there the tokenizer's own
# splitting depends on what surrounds the space.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
OTHER_SPACE = re.compile(r"[^\S\n]")
# Printable ASCII punctuation except the apostrophe, which may begin a contraction.
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_LAST_PLAIN_LETTER = "ɏ"
# Memory for known words; more of it saves time.
WORD_CACHE = 240 << 20
# Longer words rarely come back, so they are not kept.
_KEPT_LETTERS = 48
# What a cached word takes with its ids and its place in the table.
_ENTRY_BYTES = 240


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {b: chr(b) if b in shown else chr(next(hidden)) for b in range(256)}


def is_plain_word(word: str) -> bool:
    """Whether a word is made of letters that the tokenizer surely keeps together."""
    return word.isalpha() and (word.isascii() or max(word) <= _LAST_PLAIN_LETTER)


class ByteLetters(dict):
    """``str.translate`` table from characters to the letters of their UTF-8 bytes."""

    letters = _byte_letters()

    def __missing__(self, code: int) -> str:
        self[code] = "".join(self.letters[b] for b in chr(code).encode())
        return self[code]


class _Words(dict):
    """Ids of a word after ``space`` (a space, or nothing where a line begins)."""

    def __init__(self, tokenizer: Tokenizer, space: str, line_starts: _Words | None = None):
        super().__init__()
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.space, self.line_starts = space, self if line_starts is None else line_starts
        self.letters, self.tails = ByteLetters(), {}

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def tail(self, text: str) -> bytes:
        if text in self.tails:
            return self.tails[text]
        found = self.whole(text)
        if len(text) <= _KEPT_LETTERS:
            self.tails[text] = found
        return found

    def empty(self) -> None:
        """Forget all words."""
        self.clear()
        self.tails.clear()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(PUNCTUATION)
        if is_plain_word(core):
            if core == word:
                spelled = core if core.isascii() else core.translate(self.letters)
                ids = [token.id for token in self.tokenize("Ġ" + spelled if self.space else spelled)]
                found = struct.pack(f"<{len(ids)}I", *ids)
            else:
                found = self[core] + self.tail(word[len(core) :])
        elif "\n" in word and all(lines := word.split("\n")) and not OTHER_SPACE.search(word):
            found = self[lines[0]] + b"".join(self.tail("\n") + self.line_starts[line] for line in lines[1:])
        else:
            found = self.whole(self.space + word)
        if len(word) <= _KEPT_LETTERS:
            self[word] = found
        return found


class TextEncoder:
    """Ids of whole texts, equal to what the tokenizers library gives for them.

    A byte-level tokenizer never joins a word with the next one, so texts are
    split at spaces and each distinct word is encoded once while it stays in
    the cache.  Texts with longer runs of white space or with the string of a
    special token, and all texts under tokenizers of another kind, are encoded in
    one piece.  As by the library's default, such a string becomes that token.

    :param path: the tokenizer's JSON file.
    :param cached_bytes: the cache is emptied when it takes more memory than this.
    """

    def __init__(self, path: str, cached_bytes: int = WORD_CACHE):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cached_words = cached_bytes // _ENTRY_BYTES
        self.vocabulary = self.tokenizer.get_vocab_size()
        described = json.loads(self.tokenizer.to_str())
        self.special = tuple(token["content"] for token in described["added_tokens"])
        splitter = described["pre_tokenizer"] or {}
        self.by_word = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not described["normalizer"]
            and all(token["special"] for token in described["added_tokens"])
        )
        self.line_starts = _Words(self.tokenizer, "")
        self.words = _Words(self.tokenizer, " ", self.line_starts)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit bytes; none for an empty or missing text."""
        if not text:
            return b""
        if not self.by_word or INNER_SPACE.search(text) or any(string in text for string in self.special):
            return self.words.whole(text)
        if sum(len(known) for words in (self.words, self.line_starts) for known in (words, words.tails)) > self.cached_words:
            self.words.empty()
            self.line_starts.empty()
        first, *rest = text.split(" ")
        return (self.line_starts[first] if first else b"") + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(path: str, cached_bytes: int = WORD_CACHE) -> TextEncoder:
    """One encoder per Python worker, so that its word cache outlives a task."""
    return TextEncoder(path, cached_bytes)
