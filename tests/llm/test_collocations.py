"""Collocations against a brute-force count over made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import collocations
from ledgerlens.llm.collocations import mine_collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n string"
WORDS = [*"abcdefgh", "NEW", "york", "é", "日本", "x" * 40]


def some_texts():
    random = np.random.default_rng(3)
    texts = []
    for k in range(150):
        words = random.choice(WORDS, random.integers(0, 40)).tolist()
        for _ in range(3):
            words.insert(int(random.integers(0, len(words) + 1)), ["New York city", "New York city hall", "b a b a b a"][int(random.integers(0, 3))])
        text = "".join(word + random.choice([" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]) for word in words)
        texts.append((k, text, ["en", "de", None, "und"][k % 4]))
    return [*texts, texts[0], (None, "new york city hall", "en"), (500, None, "en"), (501, "", "fr"), (502, " ,. ", "fr"), (503, "one two", "it")]


def brute_force(rows, least, percent, reported):
    counts, words_of = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + n])] += 1
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if 2 <= len(p) and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = any(
                len(q) > len(p) and 100 * b >= percent * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in candidates.items()
            )
            if not inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return found


@pytest.mark.parametrize("least, percent, reported", [(5, 80, 2000), (2, 50, 7), (30, 80, 2000)])
def test_equals_brute_force(spark, least, percent, reported):
    rows = some_texts()
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(3)
    found = mine_collocations(docs, least=least, part_percent=percent, reported=reported).collect()
    expected = brute_force(rows, least, percent, reported)
    assert expected and len(found) == len(expected) and set(map(tuple, found)) == expected


def test_chunks_keep_pieces_whole(monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 10)
    texts = [b"One two. three four five six seven\neight", b"", b"nine" * 9, b"ten, " * 5]
    pieces = [p for chunk in collocations._chunks(texts) for p in chunk.split(b"\n") if p.strip()]
    assert pieces == [p for text in texts for p in re.split(b"[.,\n]", text.lower()) if p.strip()]


def test_no_words(spark):
    for rows in ([], [(1, None, None, "x", "y"), (2, " . ", "en", "x", "y")]):
        assert mine_collocations(spark.createDataFrame(rows, SCHEMA)).collect() == []
