"""Text operators against brute force, on made-up rows with nulls, repeats and clashing columns."""

import hashlib
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import mixing, near_duplicates, packing, personal_data, quality, secret_scan, token_files
from ledgerlens.llm.queries import default_tokenizer
from tokenizers import Tokenizer

SCHEMA = "doc_id bigint, text string, source string, score string, component_id string, size string"
WORDS = "the quick brown fox jumps over lazy dogs while seven wizards mix potions under a pale moon".split()


def sentence(seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(random.choice(WORDS, words) + random.integers(0, 40, words).astype(str))


# Credentials and personal data are made up for the test.
SECRET = 'token = "0123456789abcdef0123456789abcdef"'
PERSON = "call +1 (269) 555-3296 4539578763621486 or write to a.b@mail.example.com from 10.0.0.1"
TEXTS = {
    1: sentence(1, 400), 2: None, 3: "", 4: " \n ", 5: "one two", 6: "One TWO", 7: sentence(2, 3000),
    8: f"{sentence(3, 30)} {SECRET}", 9: f"{SECRET} {sentence(4, 30)}", 10: PERSON, 11: sentence(1, 400) + " end",
    12: sentence(1, 399), 13: sentence(5, 60), 14: "a\tb  c", 15: "Ünïcode façade " * 40,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if k % 5 == 0 else f"s{k % 3}", "x", "y", "z") for k, text in TEXTS.items()]
    rows += [rows[0], (None, "no id at all", None, "x", "y", "z")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokens(text):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, default_tokenizer(), capacity=256).collect()
    sequences, found = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        if r["doc_id"] not in (1, None):
            found.setdefault(r["doc_id"], []).append((r["piece"], r["start"], bytes(r["ids"])))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for doc_id, pieces in found.items():
        assert b"".join(ids for *_, ids in sorted(pieces)) == tokens(TEXTS[doc_id]).tobytes()
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= -(-total // 256) + 1


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_uses_each_piece_once(seed):
    random = np.random.default_rng(seed)
    counts = np.bincount(random.integers(1, 65, 500), minlength=65)
    filled, used = {}, {}
    for length, first, times, sequence, offset in packing.packing_plan(counts, 64).tolist():
        used.setdefault(length, []).extend(range(first, first + times))
        for k in range(times):
            filled.setdefault(sequence + k, []).append((offset, length))
    assert all(sorted(ranks) == list(range(counts[length])) for length, ranks in used.items())
    assert sum(map(len, filled.values())) == counts.sum()
    for places in filled.values():
        assert sum(length for _, length in places) <= 64
        assert [offset for offset, _ in sorted(places)] == list(np.cumsum([0, *(length for _, length in sorted(places))])[:-1])
    assert len(filled) <= best_fit_decreasing(np.repeat(np.arange(65), counts)[::-1].tolist(), 64)


def best_fit_decreasing(lengths, capacity):
    """Sequences that a plain best-fit packing of one piece after the other needs."""
    room = []
    for length in lengths:
        fits = [k for k, left in enumerate(room) if left >= length]
        if fits:
            room[min(fits, key=room.__getitem__)] -= length
        else:
            room.append(capacity - length)
    return len(room)


def test_token_files_round_trip(docs):
    rows = token_files.read_documents(token_files.write_token_files(docs, default_tokenizer(), end_id=2)).collect()
    assert len(rows) == len(TEXTS) + 2
    start = 0
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == start
        start += r["n_tokens"]
        assert bytes(r["ids"]) == tokens(TEXTS.get(r["doc_id"], "no id at all")).tobytes()


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_any_range_of_a_token_file(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000, dtype=np.uint64).astype(np.uint32)
    data = token_files.write_file(ids, bits, block_ids=64)
    for start, stop in ((0, None), (0, 1), (63, 65), (500, 777), (999, 1000), (1000, None)):
        assert (token_files.read_file(data, start, stop) == ids[start:stop]).all()
    assert token_files.read_file(token_files.write_file(ids[:0], bits)).size == 0


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=str)
    by_target = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", TEXTS.get(r["doc_id"], "no id at all") or ""))
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_target.setdefault((r["source_size"], r["target"]), []).append(r)
    for (size, target), members in by_target.items():
        assert size == sum(r["size"] for r in members)
        assert abs(sum(r["taken"] for r in members) - target) <= max(r["size"] for r in members)
    assert abs(sum(target for _, target in by_target) - 1.5 * sum(size for size, _ in by_target)) < 1e-6
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["taken"] // r["size"] if r["size"] else 1 for r in rows)


def brute_force_groups(words):
    sets = {}
    for doc_id, text in TEXTS.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(found[k : k + words]) for k in range(max(len(found) - words + 1, 1))] if found else []
        sets[doc_id] = set(runs)
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_equal_brute_force(docs, words):
    rows = near_duplicates.find_near_duplicates(docs, words).collect()
    assert len(rows) == len(TEXTS) + 2
    want = brute_force_groups(words)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows if r["doc_id"] is not None} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(ids, key=str) == sorted({group for _, group in brute_force_groups(5).values()} | {None}, key=str)


def test_documents_are_kept_or_dropped_where_they_are_read(spark):
    """Ids descend in the input; a join that shuffles the texts would sort them."""
    rows = [(k, sentence(k if k % 10 else 0, 30)) for k in reversed(range(200))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = [r["doc_id"] for r in near_duplicates.without_near_duplicates(docs).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept == [k for k in reversed(range(200)) if k == 0 or k % 10]


def test_ids_that_filters_cannot_tell_apart(docs, monkeypatch):
    """With filters of 32 bits most ids pass both; they are looked up."""
    other_text = docs.where("doc_id = 13").selectExpr("doc_id", "'other words for this id' AS text", "source", "score", "component_id", "size")
    docs = docs.union(other_text)
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", 32)
    ids = [r["doc_id"] for r in near_duplicates.without_near_duplicates(docs).collect()]
    groups = {group for _, group in brute_force_groups(5).values()}
    assert sorted(ids, key=str) == sorted([*groups, 13, None], key=str)


def test_large_group_of_near_copies(spark):
    """Longer than any posting that is paired out: every copy has one word of its own."""
    base = sentence(9, 120).split()
    rows = [(k, " ".join([*base[: k % 100], f"w{k}", *base[k % 100 + 1 :]])) for k in range(150)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["component_id"] for r in found} == {0}


def test_unevenly_edited_copies(spark):
    """The smaller the id, the more a copy was edited; much edited ones are near to little edited ones only."""
    random = np.random.default_rng(3)
    base = [f"b{k}" for k in range(1000)]
    texts = []
    for k in range(300):
        words = list(base)
        for place in random.choice(1000, round(22 * (1 - k / 299)), replace=False):
            words[place] = f"w{k}.{place}"
        texts.append(words)
    sets = [{tuple(words[k : k + 5]) for k in range(996)} for words in texts]
    group = list(range(300))
    for a in range(300):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.find_near_duplicates(docs).collect()} == dict(enumerate(group))


def test_secrets_and_their_owners(docs):
    rows = {r["doc_id"]: r for r in secret_scan.scan_secrets(docs).collect()}
    at = TEXTS[8].index("token")
    spans = f"assign:{at}:{at + len(SECRET) - 1},hex:{at + 9}:{at + len(SECRET) - 1}"
    assert rows[8]["spans"] == spans and rows[8]["n_assign"] == rows[8]["n_hex"] == 1
    assert rows[8]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert {(f["verdict"], f["owners"]) for f in rows[8]["findings"]} == {("live", 2)}
    assert rows[2]["spans"] == "" and rows[2]["findings"] == []


def test_copies_of_a_document_do_not_clear_its_secrets(spark):
    """Both keys are made up; one is in copies of a single document, the other in documents of their own."""
    copied, example = "Qm7xR2vLp9TzK4wYb8NcJ5hD", "Zt3kW8nHs6VbG1qXe5RfU9mC"
    rows = [(k, f"{sentence(20, 200)} {copied} end{k}", f"s{k}") for k in range(6)]
    rows += [(10 + k, f"{sentence(30 + k, 40)} {example}", f"s{k}") for k in range(6)]
    found = {r["doc_id"]: r for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    for k in range(6):
        assert [(f["verdict"], f["owners"], f["repositories"]) for f in found[k]["findings"]] == [("live", 1, 1)]
        assert found[k]["spans"].startswith("opaque:")
        assert [(f["verdict"], f["owners"], f["repositories"]) for f in found[10 + k]["findings"]] == [("example", 6, 6)]
        assert found[10 + k]["spans"] == ""


def test_personal_data(docs):
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    found = {kind: PERSON[int(a) : int(b)] for kind, a, b in (s.split(":") for s in rows[10]["spans"].split(","))}
    assert found == {"phone": "+1 (269) 555-3296", "card": "4539578763621486", "email": "a.b@mail.example.com", "ip": "10.0.0.1"}
    assert (rows[10]["n_email"], rows[10]["n_ip"], rows[10]["n_card"], rows[10]["n_phone"]) == (1, 1, 0, 0)
    assert all(rows[k]["spans"] == "" for k in (1, 2, 3, 7, 15))


def plain_spans(text):
    """The same search with the patterns as they are stated."""
    digits = lambda part: re.sub("[^0-9]", "", part)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda part: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda part: max(map(int, part.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda part: 12 <= len(digits(part)) <= 19 and luhn(digits(part))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda part: 9 <= len(digits(part)) <= 15),
    }
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (pattern, valid)) in enumerate(checks.items()) for m in re.finditer(pattern, text) if valid(m[0])]
    return ",".join(span for *_, span in sorted(found))


def luhn(number):
    doubled = [int(d) * (2 if k % 2 else 1) for k, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


@settings(max_examples=3000, deadline=None)
@given(st.text(alphabet="ab@@..-+%_ 0012589()é", max_size=60) | st.from_regex(r"([0-9]{1,4}[ .-]?){3,6}(\+[0-9 ()-]{8,18})?", fullmatch=True))
def test_patterns_equal_their_statement(text):
    assert personal_data.spell(personal_data.pattern_spans(text)) == plain_spans(text)


@pytest.mark.parametrize("text", ["a" * 1_000_000 + " a@b.c", "1" * 1_000_000, "0" * 5001 + ".2.3.4", "a@" * 300_000, "+1(" * 300_000, "1.2.3 " * 150_000])
def test_long_runs_end_in_time(text):
    started = time.monotonic()
    (base,), (spans,) = personal_data._all_spans([text], personal_data.default_tagger())
    assert set(base) <= set(spans)
    assert time.monotonic() - started < 60


@pytest.mark.parametrize("length", [12, 30, 45, 80, 130])
def test_long_addresses_are_redacted_whole(length):
    """The address is made up; its domain is not ASCII."""
    name = ("maria.lopez_garcia." * 8)[: length - 1] + "a"
    text = f"some words before it and {name}@müller.example.com and some words after it"
    _, (spans,) = personal_data._all_spans([text], personal_data.default_tagger())
    assert personal_data.redact(text, spans) == "some words before it and [email] and some words after it"


def test_tagger_on_held_out_examples():
    examples = personal_data.labelled_examples(300, seed=99)
    texts = [text for text, _ in examples]
    found = personal_data.tagged_spans(texts, [[] for _ in texts], personal_data.default_tagger())
    want = {(k, *span) for k, (_, spans) in enumerate(examples) for span in spans if span[0] == "ip"}
    got = {(k, *span) for k, spans in enumerate(found) for span in spans if span[0] == "ip"}
    assert len(want & got) >= 0.95 * len(want | got)


def test_quality_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    rows = quality.score_documents(docs, labels).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows) > 0


def test_scores_without_labels_or_words(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    rows = quality.score_documents(docs, labels).collect()
    assert len(rows) == len(TEXTS) + 2 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows if r["doc_id"] is not None)


def test_empty_table(docs):
    none = docs.limit(0)
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert token_files.token_digests(token_files.write_token_files(none, default_tokenizer(), 2)).count() == 0
    assert secret_scan.scan_secrets(none).count() == personal_data.find_personal_data(none).count() == 0


def test_parities_rule_out_only_pairs_that_are_not_similar():
    random = np.random.default_rng(3)
    rows, similar = [], []
    for pair in range(400):
        size = int(random.integers(1, 6000))
        # Similarities from about 0.7 to 0.9, some exactly at the threshold.
        own = size // 8 if pair % 4 == 0 else int(size * random.uniform(0.05, 0.2))
        pool = np.unique(random.integers(0, 1 << 63, size=size + 2 * own, dtype=np.uint64))
        a, b = pool[: len(pool) - own], pool[own:]
        similar.append(near_duplicates._similar(a, b))
        rows.append((pair, -pair, len(a), near_duplicates._parity(a), len(b), near_duplicates._parity(b)))
    batch = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["a", "b", "a_n", "a_parity", "b_n", "b_parity"])
    (left,) = near_duplicates._not_ruled_out(iter([batch]))
    left = set(left.column(0).to_pylist())
    assert {pair for pair, is_similar in enumerate(similar) if is_similar} <= left
    assert len(left) < 400
