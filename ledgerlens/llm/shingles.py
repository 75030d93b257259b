"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1 << 19
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"


def _byte_codes() -> np.ndarray:
    """A random number for each byte; A-Z have those of a-z."""
    codes = np.random.default_rng(11).integers(1, 1 << 63, size=256, dtype=np.uint64)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SEPARATORS)] = False


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA3EC647659359ACD)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(count - 1, f, dtype=np.uint64)]) for f in (_FACTOR, _INVERSE))


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield held


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``words`` words, sorted.

    Words are what stands between ASCII white space, with A-Z in lower case.  A text
    with fewer words is one shingle; one without words has none.
    """
    for chunk in _chunks(texts):
        data = np.frombuffer(b" " + b" ".join(chunk) + b" ", dtype=np.uint8)
        size = 1 << max(len(data) - 1, CHUNK_BYTES * 2 - 1).bit_length()
        powers, inverse = _powers(size)
        inside = _IS_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum(_CODES[data] * powers[: len(data)])
        hashes = mixed((sums[ends - 1] - sums[starts - 1]) * inverse[starts] + (ends - starts).astype(np.uint64))
        runs = hashes[: max(len(hashes) - words + 1, 0)]
        for k in range(1, words):
            runs = runs * np.uint64(_FACTOR) + hashes[k : k + len(runs)]
        runs = mixed(runs)
        limits = np.cumsum([1, *(len(text) + 1 for text in chunk)])
        bounds = np.searchsorted(starts, limits)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= words:
                yield np.unique(runs[first : last - words + 1])
            elif last > first:
                whole = 0
                for value in hashes[first:last].tolist():
                    whole = (whole * _FACTOR + value) % (1 << 64)
                yield mixed(np.array([(whole + last - first) % (1 << 64)], dtype=np.uint64))
            else:
                yield runs[:0]
