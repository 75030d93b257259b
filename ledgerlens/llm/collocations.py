"""Phrases of two to four words that stand together more often than their parts suggest.

Phrases are counted by length.  A phrase is only as frequent as the phrases inside it, so
each pass counts those whose first and last words, one fewer, were frequent in the pass
before.  The counts are then streams of sorted phrases.  Cut in two, every phrase is
sorted by its first part and merged in step with the counts, which gives the left count;
sorted by its last part, it gets the right count the same way.  Where one part is a single
word, the other is a phrase that this one extends, so the same rows tell how often a
phrase is only a part of a longer one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import mixed
from ledgerlens.llm.staging import staged

LONGEST = 4
LEAST_COUNT = 30
PART_PERCENT = 80
REPORTED = 2000
UNKNOWN = "und"
CHUNK_BYTES = 4 << 20
FILTER_BITS = 26
# A language's candidates are ranked in so many parts before the best of each meet.
SHARDS = 256

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_UPPER, _LOWER = bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1))
# A-Z in lower case, every end of a piece as a line end, and both kinds of blanks as a space.
_PLAIN = bytes.maketrans(_UPPER + b".,;:!?\x0b\x0c\x0d\t", _LOWER + b"\n" * 9 + b" ")
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(b" \n")] = False

COUNTS = "lang string, phrase binary, place int, a bigint"


def _chunks(texts: list[bytes]) -> Iterator[bytes]:
    """Texts joined to chunks of about ``CHUNK_BYTES``, cut only where pieces end."""
    held, size = [b""], 0
    for text in texts:
        text, start = text.translate(_PLAIN), 0
        while len(text) - start > CHUNK_BYTES:
            cut = text.rfind(b"\n", start, start + CHUNK_BYTES)
            cut = text.find(b"\n", start + CHUNK_BYTES) if cut < 0 else cut
            if cut < 0:
                break
            yield b"\n" + text[start : cut + 1]
            start = cut + 1
        held.append(text[start:])
        size += len(held[-1]) + 1
        if size > CHUNK_BYTES:
            yield b"\n".join([*held, b""])
            held, size = [b""], 0
    if size:
        yield b"\n".join([*held, b""])


class _Words:
    """The words of a chunk as numbers, with the piece that each stands in."""

    def __init__(self, chunk: bytes, lang: str):
        data = np.frombuffer(chunk, dtype=np.uint8)
        inside = _IS_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
        coded = words.dictionary_encode()
        self.word, self.distinct = np.asarray(coded.indices), coded.dictionary
        self.piece = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
        self.lang = pd.util.hash_array(np.array([lang], dtype=object))[0]
        self.hashes = pd.util.hash_array(np.array(self.distinct.to_pylist(), dtype=object), categorize=False)[self.word]

    def places(self, size: int) -> np.ndarray:
        """Where the filter keeps the phrase of ``size`` words from each position on."""
        count = max(len(self.word) - size + 1, 0)
        found = np.full(count, self.lang)
        for k in range(size):
            found = found * _FACTOR + self.hashes[k : k + count]
        return (mixed(found) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def phrases(self, size: int, frequent: np.ndarray | None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct phrases of ``size`` words, their places and counts."""
        places = self.places(size)
        at = np.arange(len(places))
        if frequent is not None:
            part = self.places(size - 1)
            passes = (frequent[part >> 5] >> (part & 31).astype(np.uint32)) & 1 == 1
            at = np.flatnonzero(passes[:-1] & passes[1:] & (self.piece[: len(places)] == self.piece[size - 1 :]))
        key = self.word[at].astype(np.int64)
        for k in range(1, size):
            key = np.asarray(pa.array(key * len(self.distinct) + self.word[at + k]).dictionary_encode().indices).astype(np.int64)
        counts = np.bincount(key)
        first = np.zeros(len(counts), dtype=np.int64)
        first[key] = at
        words = [self.distinct.take(pa.array(self.word[first + k])) for k in range(size)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.binary())), places[first], counts


def _counted(texts: DataFrame, size: int, frequent: np.ndarray | None, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``place`` and ``a`` of phrases of ``size`` words that occur ``least`` times.

    The pass over single words also counts the empty phrase, which stands before every word.
    """

    def count_texts(by_lang: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, some in by_lang.items():
            for chunk in _chunks(some):
                words = _Words(chunk, lang)
                if len(words.word) < size:
                    continue
                phrases, places, counts = words.phrases(size, frequent)
                if size == 1:
                    phrases = pa.concat_arrays([phrases, pa.array([b""])])
                    places, counts = np.append(places, 0), np.append(counts, len(words.word))
                columns = [pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(places.astype(np.int32)), pa.array(counts)]
                yield pa.record_batch(columns, names=["lang", "phrase", "place", "a"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[lang].append(text)
                held_bytes += len(text)
            if held_bytes > 2 * CHUNK_BYTES:
                yield from count_texts(held)
                held, held_bytes = defaultdict(list), 0
        yield from count_texts(held)

    sums = texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.min("place").alias("place"), F.sum("a").alias("a"))
    kept = sums.where((F.col("a") >= least) | (F.octet_length("phrase") == 0))
    return staged(kept.select("lang", F.col("phrase").cast("string").alias("phrase"), "place", "a", F.lit(size).alias("size")), "phrase-counts")


def _filter_of(counts: DataFrame) -> np.ndarray:
    """A bit filter of fixed size that every phrase of ``counts`` passes."""
    words = counts.selectExpr("shiftright(place, 5) AS word", "shiftleft(1L, place & 31) AS bit")
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    bits[np.asarray(found["word"])] = np.asarray(found["bits"])
    return bits


def count_phrases(texts: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """Counts of all phrases of up to ``longest`` words in ``lang`` and ``text`` (binary) that occur ``least`` times."""
    counts = [_counted(texts, 1, None, least)]
    for size in range(2, longest + 1):
        counts.append(_counted(texts, size, _filter_of(counts[-1].where("phrase <> ''")), least))
    found = counts[0]
    for more in counts[1:]:
        found = found.union(more)
    return found.drop("place")


def _with_part(phrases: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Merge phrases sorted by one of their parts with the sorted counts, whose count becomes ``name``."""
    stream = counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    return phrases.join(stream.hint("merge"), ["lang", part])


def _wide(count: str) -> Column:
    """A count whose sums and products do not overflow."""
    return F.col(count).cast("decimal(20,0)")


def score_phrases(counts: DataFrame, part_percent: int = PART_PERCENT) -> DataFrame:
    """Score phrases by their weakest cut and drop those that mostly stand inside a longer one.

    A longer phrase around this one is never more frequent than the phrase with only
    one of its further words, so only phrases with one more word need a look.
    """
    cuts = counts.where("size > 1").select("lang", "phrase", "size", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    parts = cuts.selectExpr("*", "substring_index(phrase, ' ', k) AS first", "substring_index(phrase, ' ', k - size) AS last")
    cuts = staged(_with_part(_with_part(parts, counts, "first", "l"), counts, "last", "r"), "phrase-cuts")

    def mostly_longer(part: str, count: str) -> DataFrame:
        extends = (F.col("size") > 2) & (F.col("size") - 1 == (F.col("k") if part == "first" else F.col("size") - F.col("k")))
        return cuts.where(extends & (100 * _wide("a") >= part_percent * _wide(count))).select("lang", F.col(part).alias("phrase"))

    inner = mostly_longer("first", "l").union(mostly_longer("last", "r")).distinct()
    score = F.expr("(2000000BD * CAST(a AS DECIMAL(20,0))) div (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.*").join(inner.hint("merge"), ["lang", "phrase"], "left_anti")


def mine_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, part_percent: int = PART_PERCENT, reported: int = REPORTED, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The best phrases of each language, from counts over all texts.

    Words are compared with A-Z in lower case; phrases do not cross ``.,;:!?`` or line
    ends.  A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r``
    times, scores ``2000000 * a / (l + r)`` rounded down; its lowest cut counts, the
    earliest if several do.  Phrases are dropped where at least ``part_percent`` of
    their occurrences lie in one longer phrase.

    Returns per language (``und`` for null) up to ``reported`` phrases: ``lang``, ``rank``
    from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and ``score``; ties go to the
    larger ``a``, then to the phrase that sorts first.  Null and empty texts have no
    words; repeated rows count each; an empty table gives no rows.  Other columns are
    not read.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    counts = count_phrases(texts, longest, least)
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    scored = score_phrases(counts.where("phrase <> ''"), part_percent).withColumn("shard", F.pmod(F.xxhash64("phrase"), F.lit(SHARDS)))
    for keys in (("lang", "shard"), ("lang",)):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")).where(F.col("rank") <= reported)
    words = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return scored.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
