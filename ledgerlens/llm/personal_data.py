"""Finding personal data: patterns, and a character tagger for what they leave out.

The patterns take the first match and try nothing else, so a number that runs on into
the next one is lost to them.  The tagger reads such places in overlapping windows and
tells the parts apart.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.span_tagger import PADDING, WINDOW, SpanTagger, character_classes, train_tagger

KINDS = ("email", "ip", "card", "phone")
# An address is ``[A-Za-z0-9._%+-]+@`` and a domain; it is searched from its ``@``, as its
# name may be any length.  A number that has no match from its first digit has none from a later one.
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Every kind of span holds one of these.
_SIGN = re.compile(r"[0-9@]")
STEP = WINDOW // 2
AROUND = WINDOW // 4
# What does not end an address.
_ADDRESS = re.compile(r"""[^\s@<>()\[\]{}"',;:|]""")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    parts = (part.lstrip("0") or "0" for part in text.split("."))
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every address, none of which begins before the end of the one before."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _NAME:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        end = domain.end() if domain else max(end, at)
        if domain:
            yield start, end
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of every pattern match that passes its check, by start and then kind."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if _is_phone(m[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


# What a tagged span must look like as a whole.
_SHAPES = {
    "email": (re.compile(r"[^\s@]+@[^\s@]+\.[^\s@.]+"), lambda text: True),
    "ip": (re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}"), _is_ip),
    "card": (re.compile(r"[0-9]([ .-]?[0-9])+"), _is_card),
    "phone": (re.compile(r"[+(][0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def _grown(text: str, start: int, end: int, part: re.Pattern[str] | None = None) -> tuple[int, int]:
    """The stretch with the characters joined to it: those that ``part`` matches, or all but white space."""
    joined = part.match if part else lambda c: not c.isspace()
    while start and joined(text[start - 1]):
        start -= 1
    while end < len(text) and joined(text[end]):
        end += 1
    return start, end


def _open_places(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Stretches around the characters that may belong to a span and are in no known one.

    Addresses have any length, so around ``@`` a stretch reaches to the white space.
    """
    places: list[tuple[int, int]] = []
    word = (0, 0)
    ends, nearest = sorted((start, end) for _, start, end in known), 0
    for sign in _SIGN.finditer(text):
        at = sign.start()
        while nearest < len(ends) and ends[nearest][1] <= at:
            nearest += 1
        if nearest < len(ends) and ends[nearest][0] <= at:
            continue
        first, last = max(at - AROUND, 0), min(at + AROUND, len(text))
        if sign[0] == "@":
            if at >= word[1]:
                word = _grown(text, at, at + 1)
            first, last = min(first, word[0]), max(last, word[1])
        while places and first <= places[-1][1]:
            before = places.pop()
            first, last = min(first, before[0]), max(last, before[1])
        places.append((first, last))
    return places


def tagged_spans(texts: list[str], known: list[list[Span]], tagger: SpanTagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text outside the ``known`` ones.

    Windows overlap by half; an address that one cuts is completed.  All spans found in a text are reconciled together: the
    longest stays, and none that overlaps a longer or a known one.
    """
    windows, origins = [], []
    found: list[list[Span]] = [[] for _ in texts]

    def decode() -> None:
        if not windows:
            return
        labels = tagger.labels(np.stack(windows))
        for (row, start), line in zip(origins, labels):
            begins = np.flatnonzero(line % 2 == 1)
            for begin in begins.tolist():
                end = begin + 1
                while end < WINDOW and line[end] == line[begin] + 1:
                    end += 1
                kind = tagger.kinds[line[begin] // 2]
                shape, valid = _SHAPES[kind]
                text, first, last = texts[row], start + begin, start + end
                if kind == "email" and "@" in text[first:last]:
                    left, right = _grown(text, first, last, _ADDRESS)
                    first, last = left if begin == 0 else first, right if end == WINDOW else last
                part = text[first:last]
                if shape.fullmatch(part) and valid(part):
                    found[row].append((kind, first, last))
        windows.clear()
        origins.clear()

    for row, (text, spans) in enumerate(zip(texts, known)):
        for first, last in _open_places(text, spans):
            for start in range(first, max(last - STEP, first + 1), STEP):
                codes = np.full(WINDOW, PADDING)
                part = character_classes(text[start : start + WINDOW])
                codes[: len(part)] = part
                windows.append(codes)
                origins.append((row, start))
                if len(windows) == 1024:
                    decode()
    decode()
    reconciled = []
    for spans, taken in zip(found, known):
        taken, kept = list(taken), []
        for span in sorted(set(spans), key=lambda s: (s[1] - s[2], s[1], s[0])):
            if all(span[2] <= start or end <= span[1] for _, start, end in taken):
                taken.append(span)
                kept.append(span)
        reconciled.append(kept)
    return reconciled


def labelled_examples(count: int = 6000, seed: int = 1) -> list[tuple[str, list[Span]]]:
    """Made-up lines with labelled personal data, side by side and among other numbers."""
    r = random.Random(seed)
    letters, hexadecimal = "abcdefghijklmnopqrstuvwxyzéüñç", "0123456789abcdef"

    def some(characters: str, least: int, most: int) -> str:
        return "".join(r.choices(characters, k=r.randint(least, most)))

    def number(least: int, most: int) -> str:
        return some("0123456789", least, most)

    def card() -> str:
        start = some("3456", 1, 1) + number(11, 17)
        digits = next(start + str(d) for d in range(10) if passes_luhn(start + str(d)))
        joint = r.choice(["", "", " ", "-"])
        return joint.join(digits[k : k + 4] for k in range(0, len(digits), 4))

    def phone() -> str:
        return r.choice(["+{a} ({b}) {c}-{d}", "+{a} {b} {c} {d}", "+{a}-{b}-{c}-{d}", "({b}) {c}-{d}", "+{a}{b}{c}{d}"]).format(
            a=number(1, 2), b=number(3, 3), c=number(3, 3), d=number(4, 4)
        )

    makers = {
        "email": lambda: f"{some(letters, 2, 8)}{r.choice(['', '.', '_'])}{number(0, 2)}@{some(letters, 3, 7)}{number(0, 1)}.{r.choice(['com', 'example.com', 'org'])}",
        "ip": lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": phone,
    }
    others = (
        lambda: some(hexadecimal, 12, 40), lambda: f"password={some(hexadecimal, 12, 20)}", lambda: number(1, 6),
        lambda: f"{number(1, 2)}.{number(1, 2)}.{number(0, 2)}", lambda: f"{number(4, 4)}-{number(2, 2)}-{number(2, 2)}", lambda: f"{number(1, 3)},{number(3, 3)}",
    )
    examples = []
    for _ in range(count):
        text, spans = some(letters, 0, 9)[r.randint(0, 3) :], []
        while len(text) < WINDOW - 8:
            text += r.choice([" ", " ", " ", " ", "\n", ", ", "### ", " | "]) if text else ""
            kind = r.choice([*KINDS, *KINDS, "other", "word", "word", "word"])
            part = makers[kind]() if kind in makers else r.choice(others)() if kind == "other" else some(letters, 1, 9)
            if kind == "word" and r.random() < 0.2:
                part = part.capitalize()
            if len(text) + len(part) > WINDOW:
                break
            if kind in makers:
                spans.append((kind, len(text), len(text) + len(part)))
            text += part + r.choice(["", "", "", ".", ","])
        examples.append((text[:WINDOW], spans))
    return examples


@lru_cache(maxsize=1)
def default_tagger() -> SpanTagger:
    """A tagger trained on ``labelled_examples``; trained once per process."""
    return train_tagger(labelled_examples(), KINDS)


def spell(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _all_spans(texts: list[str | None], tagger: SpanTagger) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans of each text, and those with the tagger's."""
    filled = [text or "" for text in texts]
    base = [pattern_spans(text) for text in filled]
    tagged = tagged_spans(filled, base, tagger)
    return base, [sorted(a + b, key=lambda span: (span[1], KINDS.index(span[0]))) for a, b in zip(base, tagged)]


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in every whole text.

    Returns per document ``doc_id``, the number of pattern matches of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` over these matches,
    and ``spans`` with those of the tagger too.  Positions count code points, the end is
    exclusive.  A null text is empty; repeated rows are each searched.  Other columns
    are not read.
    """
    tagger = tagger or default_tagger()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base, spans = _all_spans(batch["text"].tolist(), tagger)
            counts = [Counter(kind for kind, *_ in found) for found in base]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"]}
                | {f"n_{kind}": [count[kind] for count in counts] for kind in KINDS}
                | {"base_sha256": [hashlib.sha256(spell(found).encode()).hexdigest() for found in base], "spans": list(map(spell, spans))}
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(find, f"doc_id {id_type}, {', '.join(f'n_{kind} bigint' for kind in KINDS)}, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping ones, replaced by its kind in brackets."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redacted(text: Column, tagger: SpanTagger | None = None) -> Column:
    """A text column with personal data replaced; null stays null."""
    tagger = tagger or default_tagger()

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            _, spans = _all_spans(texts, tagger)
            yield pd.Series([redact(text, found) if found else text for text, found in zip(texts, spans)], dtype=object)

    return clean(text)
