"""Token counts of texts without their ids.

A tokenizer first splits a text into pre-tokens and then merges each one's letters into
tokens.  Most pre-tokens are in the vocabulary as a whole.  Before any text is read, the
vocabulary's strings are encoded alone to learn which of them stay one token; pre-tokens
among those count as one, and only the others are merged.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.encoding import INNER_SPACE, OTHER_SPACE, PUNCTUATION, ByteLetters, is_plain_word

LIMIT = 1024
_KEPT_LETTERS = 48
_KEPT_WORDS = 400_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Pre-tokens that the tokenizer encodes as one token, found by encoding its vocabulary."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = (string.removesuffix(suffix) for string in tokenizer.get_vocab(with_added_tokens=False))
    return frozenset(string for string in strings if string and len(tokenizer.model.tokenize(string)) == 1)


class TokenCounter(dict):
    """Counts the tokens of whole texts; as a dict, it keeps the counts of words after a space.

    :param path: the tokenizer's JSON file.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(self.tokenizer.to_str())
        added = described["added_tokens"]
        self.special = tuple(token["content"] for token in added)
        self.splits = described["pre_tokenizer"] is not None and not any(token["normalized"] for token in added)
        splitter = described["pre_tokenizer"] or {}
        self.by_word = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not described["normalizer"]
        )
        self.whole = whole_tokens(self.tokenizer)
        self.letters, self.tails = ByteLetters(), {}

    def merged(self, part: str) -> int:
        """Tokens of one pre-token."""
        return 1 if part in self.whole else len(self.tokenizer.model.tokenize(part))

    def pre_tokens(self, text: str) -> int:
        """Tokens of a text without special strings, one pre-token after the other."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return sum(self.merged(part) for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, word: str) -> int:
        core = word.rstrip(PUNCTUATION)
        if is_plain_word(core):
            # The letters are one pre-token with the space before them, and what follows does not depend on them.
            count = self.merged("Ġ" + (core if core.isascii() else core.translate(self.letters))) if core == word else self[core] + self.tail(word[len(core) :])
        elif "\n" in word and all(lines := word.split("\n")) and not OTHER_SPACE.search(word):
            count = self[lines[0]] + sum(self.tail("\n") + self.tail(line) for line in lines[1:])
        else:
            count = self.pre_tokens(" " + word)
        if len(word) <= _KEPT_LETTERS:
            self[word] = count
        return count

    def tail(self, text: str) -> int:
        if len(text) > _KEPT_LETTERS:
            return self.pre_tokens(text)
        if text not in self.tails:
            self.tails[text] = self.pre_tokens(text)
        return self.tails[text]

    def count(self, text: str | None) -> int:
        """The number of ids that the tokenizers library gives for ``text``."""
        if not text:
            return 0
        if not self.splits or any(string in text for string in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if not self.by_word or INNER_SPACE.search(text):
            return self.pre_tokens(text)
        if len(self) > _KEPT_WORDS:
            self.clear()
            self.tails.clear()
        first, *rest = text.split(" ")
        return (self.pre_tokens(first) if first else 0) + sum(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def text_counter(path: str) -> Callable[[str | None], int]:
    """The counting function of a tokenizer file, ``.json`` or ``.model``; made once per Python worker."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text)) if text else 0
    return TokenCounter(path).count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text, without begin, end or added special tokens.

    Returns per row ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  A null text is empty and has none; repeated rows are
    each counted; an empty table gives no rows.  Other columns are not read.  The
    tokenizer file must be at the same path on every executor.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_counter(tokenizer)
        for batch in batches:
            counts = pa.array([tokens(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), counts], names=["doc_id", "n_bytes", "n_tokens"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
