"""Near-duplicate documents: an inverted join over MinHash signatures.

Texts with equal shingle sets form one class; the rest works on one text per class.
Each class is posted under the values of its first signature coordinates.  Two sets
that agree in ``LEAST_MATCHES`` of all coordinates must share one of those postings, so
the pairs in a posting are the only candidates; their agreeing coordinates are counted
and pairs below the threshold are skipped.

A long posting, as a passage that many texts share makes one, is not paired out.  Its
members are posted again under several coordinates at once, which separates texts that
share only the passage.  What is still long mostly holds copies of one text: each member
is paired with the one that has most of the common values.

Candidates are confirmed on the full sets.  A short summary of each set first rules out
pairs that differ too much for certain, so few sets are shuffled.  Pairs that confirmed
links already join need no confirmation of their own.  Where the members of a long posting are not all
joined by then, those outside its largest group are compared with every other member,
block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingles import mixed, shingle_sets
from ledgerlens.llm.staging import staged

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
COORDINATES = 64
# Sets with a similarity of 0.8 agree in 51 coordinates on average and in fewer than 38 about once in 30,000 pairs.
LEAST_MATCHES = 38
POSTED = COORDINATES - LEAST_MATCHES + 1
# Neighbouring coordinates in a band.  Narrower ones bring together many texts that only share a passage.
BAND = 4
BANDS = COORDINATES // BAND
LONG_POSTING = 24
FILTER_BITS = 1 << 24
PAIRS_AT_ONCE = 1 << 17
# A block of members holds about so many shingles; each member counts as some more, for its sketch.
BLOCK_SHINGLES = 1 << 19
MEMBER_SHINGLES = 256
PARITY_BITS = 4096

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``COORDINATES`` functions."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start : start + 4096, None] * _FACTORS).min(axis=0), out=least)
    return least


SKETCHES = "doc_id bigint, n_shingles bigint, set_low bigint, set_high bigint, postings array<bigint>, sketch binary"


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and 128-bit fingerprint, its postings, and the last byte of each coordinate."""
    places = np.arange(POSTED, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lows, highs, postings, sketches = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1).to_pylist(), words):
                low, high = shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)
                coordinates = mixed(signature(shingles))
                sizes.append(len(shingles))
                lows.append(int(low.view(np.int64)))
                highs.append(int(high.view(np.int64)))
                postings.append(mixed(coordinates[:POSTED] + places).view(np.int64) if len(shingles) else None)
                sketches.append(coordinates.astype(np.uint8).tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(lows, pa.int64()), pa.array(highs, pa.int64()), pa.array(postings, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_low", "set_high", "postings", "sketch"])

    return staged(docs.mapInArrow(sketch, SKETCHES), "sketches")


PAIRS = "a bigint, b bigint, matches int"
MEMBER = ("id", "size", "sketch")


def _matching(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Agreeing coordinates of pairs, and whether they are enough for sets of these sizes."""
    matches = (a["sketch"] == b["sketch"]).sum(axis=-1)
    small, large = np.minimum(a["size"], b["size"]), np.maximum(a["size"], b["size"])
    return matches, (matches >= LEAST_MATCHES) & (100 * small >= SIMILAR_PERCENT * large) & (a["id"] != b["id"])


def _members(column: pa.StructArray) -> dict[str, np.ndarray]:
    sketches = b"".join(column.field("sketch").to_pylist())
    return {
        "id": np.asarray(column.field("id")), "size": np.asarray(column.field("size")),
        "sketch": np.frombuffer(sketches, dtype=np.uint8).reshape(-1, COORDINATES),
    }


def _pairs(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> pa.RecordBatch:
    matches, enough = _matching(a, b)
    low, high = np.minimum(a["id"], b["id"])[enough], np.maximum(a["id"], b["id"])[enough]
    return pa.record_batch([pa.array(low), pa.array(high), pa.array(matches[enough].astype(np.int32))], names=["a", "b", "matches"])


def _pairs_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within short postings; all postings of one length are compared together."""
    for batch in batches:
        lists = batch.column(0)
        offsets = np.asarray(lists.offsets)
        members, starts, lengths = _members(lists.values), offsets[:-1], np.diff(offsets)
        for length in np.unique(lengths):
            left, right = np.triu_indices(int(length), 1)
            begin = starts[lengths == length]
            step = PAIRS_AT_ONCE // len(left)
            for some in range(0, len(begin), step):
                base = begin[some : some + step, None]
                yield _pairs(*({name: values[(base + side).ravel()] for name, values in members.items()} for side in (left, right)))


def _pairs_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _pairs(_members(batch.column(0)), _members(batch.column(1)))


def _posted(classes: DataFrame, keys: Column, name: str) -> tuple[DataFrame, DataFrame]:
    """Members of short and of long postings, as ``key`` and ``id``; those alone in a posting are left out."""
    rows = classes.select(F.explode(keys).alias("key"), "id")
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumnRenamed("key", "shared")
    rows = staged(rows.join(staged(counts, name), F.col("key") == F.col("shared")).select("key", "id", "n"), name)
    return rows.where(F.col("n") <= LONG_POSTING), rows.where(F.col("n") > LONG_POSTING)


def _short_pairs(members: DataFrame, classes: DataFrame) -> DataFrame:
    rows = members.select("key", F.col("id").alias("of")).join(classes, F.col("of") == F.col("id"))
    return rows.groupBy("key").agg(F.collect_list(F.struct(*MEMBER)).alias("members")).select("members").mapInArrow(_pairs_of_lists, PAIRS)


def _bands(sketch: Column) -> Column:
    """Keys of ``BAND`` neighbouring coordinates each."""
    starts = range(0, BANDS * BAND, BAND)
    return F.array(*(F.xxhash64(F.lit(start), F.substring(sketch, start + 1, BAND)) for start in starts))


def candidate_pairs(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of classes (``id``, ``size``, ``postings``, ``sketch``) that agree in enough coordinates.

    Also returns the members of long bands (``key``, ``id``), of which only the pairs
    with one member of each band are among the first.
    """
    rows = classes.select("id", "size", "sketch")
    short, long = _posted(classes, F.col("postings"), "postings")
    # How many long postings a class is in tells how much of it is common.
    common = staged(long.groupBy("id").agg(F.count(F.lit(1)).alias("common")), "common")
    again = staged(rows.join(common, "id"), "common-sketches")
    short_again, copies = _posted(again, _bands(F.col("sketch")), "band-postings")
    most_common = F.max_by("id", F.struct("common", -F.col("id")))
    centres = copies.join(common, "id").groupBy("key").agg(most_common.alias("centre")).withColumnRenamed("key", "of")
    stars = copies.join(centres, F.col("key") == F.col("of")).where("id <> centre").select("id", "centre").distinct()
    member = rows.select(F.col("id").alias("member_id"), F.struct(*MEMBER).alias("member"))
    centre = rows.select(F.col("id").alias("centre_id"), F.struct(*MEMBER).alias("middle"))
    stars = stars.join(member, F.col("id") == F.col("member_id")).join(centre, F.col("centre") == F.col("centre_id"))
    pairs = _short_pairs(short, rows).union(_short_pairs(short_again, again.drop("common")))
    pairs = pairs.union(stars.select("member", "middle").mapInArrow(_pairs_of_rows, PAIRS))
    return staged(pairs.distinct(), "candidate-pairs"), copies.select("key", "id")


def _place(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))


def _filter_words(ids: DataFrame) -> DataFrame:
    """A bit filter of fixed size that every one of ``ids`` passes, as its 32-bit words that are not 0."""
    places = ids.select(_place(F.col("id")).alias("place"))
    words = places.selectExpr("CAST(place DIV 32 AS INT) AS word", "shiftleft(1L, CAST(place % 32 AS INT)) AS bit")
    return words.groupBy("word").agg(F.bit_or("bit").alias("bits"))


def _filter_of(ids: DataFrame) -> np.ndarray:
    found = _filter_words(ids).toArrow()
    bits = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    bits[np.asarray(found["word"])] = np.asarray(found["bits"])
    return bits


def _with_passes(rows: DataFrame, doc_id: str, words: DataFrame, name: str) -> DataFrame:
    """Add whether the id passes a filter; its words are few enough to be broadcast."""
    place = _place(F.col(doc_id))
    words = F.broadcast(words.select(F.col("word").alias(f"{name} word"), F.col("bits").alias(f"{name} bits")))
    joined = rows.join(words, F.floor(place / 32).cast("int") == F.col(f"{name} word"), "left")
    passes = F.getbit(f"{name} bits", (place % 32).cast("int")) == 1
    return joined.withColumn(name, F.coalesce(passes, F.lit(False))).drop(f"{name} word", f"{name} bits")


def _parity(shingles: np.ndarray) -> bytes:
    """For each of ``PARITY_BITS`` places whether an odd number of shingles falls there."""
    places = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=PARITY_BITS) & 1).tobytes()


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id``, ``n``, ``parity`` and ``shingles`` of the documents with one of ``ids``, and of some others."""
    bits = _filter_of(ids)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.asarray(batch.column(2))
            batch = batch.filter(pa.array((bits[place // 32] >> (place % 32).astype(np.uint32)) & 1 == 1))
            sizes, parities, found = [], [], []
            for shingles in shingle_sets(batch.column(1).to_pylist(), words):
                sizes.append(len(shingles))
                parities.append(_parity(shingles))
                found.append(shingles.tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(parities, pa.binary()), pa.array(found, pa.binary())]
            yield pa.record_batch(columns, names=["id", "n", "parity", "shingles"])

    known = docs.where(F.col("doc_id").isNotNull()).withColumn("place", _place(F.col("doc_id")))
    return staged(known.mapInArrow(sets, "id bigint, n bigint, parity binary, shingles binary"), "full-sets")


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= SIMILAR_PERCENT * (len(both) - shared)


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Each pair with the ``columns`` of its two sets, those of ``a`` first."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), *(F.col(name).alias(f"{side}_{name}") for name in columns)), side)
    return pairs.select("a", "b", *(f"{side}_{name}" for side in ("a", "b") for name in columns))


def _not_ruled_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that may be similar.

    Each place where two parities differ holds at least one shingle that only one of the
    sets has, so a pair with too many such places is certainly not similar.
    """
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint8).reshape(-1, PARITY_BITS // 8) for k in (3, 5))
        apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
        both = np.asarray(batch.column(2)) + np.asarray(batch.column(4))
        yield batch.filter(pa.array((100 + SIMILAR_PERCENT) * (both - apart) >= 2 * SIMILAR_PERCENT * both)).select(["a", "b"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough."""
    pairs = staged(_with_both(pairs.select("a", "b"), sets, "n", "parity").mapInArrow(_not_ruled_out, "a bigint, b bigint"), "open-pairs")
    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "open-ids")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for row in range(batch.num_rows):
                similar.append(_similar(*(np.frombuffer(batch.column(k)[row].as_buffer(), dtype=np.uint64) for k in (2, 3))))
            yield batch.filter(pa.array(similar, pa.bool_())).select(["a", "b"])

    joined = _with_both(pairs, sets.join(ids, "id", "left_semi"), "shingles")
    return staged(joined.mapInArrow(compare, "a bigint, b bigint"), "links")


def _likely_tree(pairs: DataFrame) -> DataFrame:
    """For each class its most similar partner, and the partner that most others have too."""
    both = pairs.union(pairs.select("b", "a", "matches"))
    partners = both.groupBy(F.col("a").alias("of")).agg(F.count(F.lit(1)).alias("partners"))
    both = both.join(partners, F.col("b") == F.col("of"))
    best = both.groupBy("a").agg(
        F.max_by("b", F.struct("matches", "partners", -F.col("b"))).alias("closest"),
        F.max_by("b", F.struct("partners", "matches", -F.col("b"))).alias("central"),
    )
    chosen = best.select("a", F.explode(F.array("closest", "central")).alias("b"))
    return chosen.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _across(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs that lie in different components."""
    a = components.select(F.col("node").alias("a_node"), F.col("component").alias("a_in"))
    b = components.select(F.col("node").alias("b_node"), F.col("component").alias("b_in"))
    joined = pairs.join(a, F.col("a") == F.col("a_node"), "left").join(b, F.col("b") == F.col("b_node"), "left")
    return joined.where(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b")


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links."""
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def _in_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of bands that hold several components, once for each pair of blocks to compare.

    Two members in different components are not both in the band's largest one.  So the
    members outside it (``side`` 1) meet all members (``side`` 0).  Both are dealt into
    blocks, and each pair of blocks (``key``, ``outer``, ``inner``) is work of its own.
    """
    rows = members.join(components, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")).drop("node")
    parts = rows.groupBy("key", "component").agg(F.sum(F.col("size") + MEMBER_SHINGLES).alias("weight"))
    bands = parts.groupBy(F.col("key").alias("of")).agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"), F.sum("weight").alias("all"), F.max("weight").alias("most")
    )
    bands = bands.where(F.col("all") > F.col("most")).select(
        "of", "largest", F.ceil(F.col("all") / BLOCK_SHINGLES).alias("inners"), F.ceil((F.col("all") - F.col("most")) / BLOCK_SHINGLES).alias("outers")
    )
    rows = rows.join(bands, F.col("key") == F.col("of")).withColumn("apart", F.col("component") != F.col("largest"))

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    columns = [name for name in rows.columns if name not in ("of", "largest", "inners", "outers")]
    inner = rows.select(*columns, F.lit(0).alias("side"), block("inners").alias("inner"), every("outers").alias("outer"))
    outer = rows.where("apart").select(*columns, F.lit(1).alias("side"), block("outers").alias("outer"), every("inners").alias("inner"))
    return inner.unionByName(outer)


def _open_pairs(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row outside the largest component the rows it may link with, and the components of all rows.

    A change to the components holds for the rows that follow.  Pairs that share an
    earlier band are left to that one.
    """
    table = table.combine_chunks()
    ids, sizes, components, apart, side = (table[name].to_numpy() for name in ("id", "size", "component", "apart", "side"))
    components = components.copy()
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
    bands = sketches[:, : BANDS * BAND].reshape(-1, BANDS, BAND)
    band = table["band"][0].as_py()
    inner = np.flatnonzero(side == 0)
    for row in np.flatnonzero(side == 1).tolist():
        others = inner[(components[inner] != components[row]) & (~apart[inner] | (ids[inner] > ids[row]))]
        one = {"id": ids[row], "size": sizes[row], "sketch": sketches[row]}
        _, enough = _matching(one, {"id": ids[others], "size": sizes[others], "sketch": sketches[others]})
        others = others[enough]
        others = others[(bands[others] == bands[row]).all(axis=-1).argmax(axis=-1) == band]
        if len(others):
            yield row, others, components


def _ids_of_open_pairs(table: pa.Table) -> pa.Table:
    found = [np.append(others, row) for row, others, _ in _open_pairs(table)]
    return pa.table({"id": table["id"].to_numpy()[np.unique(np.concatenate(found))] if found else np.zeros(0, np.int64)})


def _links_of_open_pairs(table: pa.Table) -> pa.Table:
    """Similar pairs in different components; what these join is not compared again."""
    ids, sets = table["id"].to_numpy(), table["shingles"].combine_chunks()
    links = []
    for row, others, components in _open_pairs(table):
        mine = np.frombuffer(sets[row].as_buffer(), dtype=np.uint64)
        for other in others.tolist():
            if components[other] != components[row] and _similar(mine, np.frombuffer(sets[other].as_buffer(), dtype=np.uint64)):
                links.append((ids[row], ids[other]))
                components[components == components[other]] = components[row]
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _links_in_long_bands(docs: DataFrame, classes: DataFrame, copies: DataFrame, components: DataFrame, words: int) -> DataFrame | None:
    """Links between members of long bands that lie in different components."""
    sketches = classes.select(F.col("id").alias("member"), "size", "sketch")
    members = copies.join(sketches, F.col("id") == F.col("member")).drop("member")
    members = members.withColumn("band", F.array_position(_bands(F.col("sketch")), F.col("key")) - 1).where("band >= 0")
    # Without dealing them out, all blocks of a band would stay in the task that found them.
    pair = ("key", "outer", "inner")
    ids = _in_blocks(members, components).repartition(*pair).groupBy(*pair).applyInArrow(_ids_of_open_pairs, "id bigint")
    ids = staged(ids.distinct(), "open-members")
    if ids.isEmpty():
        return None
    blocks = _in_blocks(members.join(ids, "id", "left_semi"), components).join(_full_sets(docs, ids, words).select("id", "shingles").distinct(), "id")
    return staged(blocks.repartition(*pair).groupBy(*pair).applyInArrow(_links_of_open_pairs, "a bigint, b bigint"), "links")


def find_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least 0.8.

    Returns per document ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (the smallest id that links reach from it, itself included) and ``kept`` (whether
    that is its own).  Texts without words, and null texts, link with nothing.  A null
    id links with nothing and is kept.  Rows that share an id are judged each by its
    own text.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = sketch_documents(texts, words)
    filled = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = filled.groupBy("set_low", "set_high", F.col("n_shingles").alias("size")).agg(
        F.min("doc_id").alias("id"), F.any_value("postings").alias("postings"), F.any_value("sketch").alias("sketch")
    )
    classes = staged(classes, "set-classes")
    pairs, copies = candidate_pairs(classes)
    sets = _full_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), words)
    links = _confirmed(_likely_tree(pairs), sets)
    found = connected_components(links)
    rest = _across(pairs, found)
    more = _confirmed(rest, sets)
    if not more.isEmpty():
        found = _joined(found, more)
    more = _links_in_long_bands(texts, classes, copies, found, words)
    if more is not None:
        found = _joined(found, more)

    of = classes.select("set_low", "set_high", F.col("size").alias("n_shingles"), "id")
    rows = sketches.select("doc_id", "n_shingles", "set_low", "set_high").join(of, ["set_low", "set_high", "n_shingles"], "left")
    rows = rows.join(found, F.col("id") == F.col("node"), "left")
    linked = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id"))
    rows = rows.select("doc_id", "n_shingles", linked.alias("component_id"))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Where rows share an id, one row of each of their texts stays.

    Two bit filters settle nearly all rows where they are read, so that their texts are
    not shuffled.  Ids that miss the filter of those not kept exactly once stay.  Of the
    others, those that miss the filter of kept ones go.  Only ids that pass both are
    looked up.
    """
    found = find_near_duplicates(docs, words, id_col, text_col).where("doc_id IS NOT NULL")
    ids = staged(found.groupBy(F.col("doc_id").alias("id")).agg(F.count_if("kept").alias("kept rows")), "kept")
    unusual = staged(_filter_words(ids.where("`kept rows` <> 1")), "unusual-ids")
    ids = _with_passes(ids, "id", unusual, "unusual").where("unusual AND `kept rows` > 0")
    kept = staged(_filter_words(ids), "kept-ids")

    columns = [F.col(f"`{name}`").alias(f"doc.{name}") for name in docs.columns]
    rows = docs.select(*columns, F.col(f"`{id_col}`").cast("bigint").alias("row id"))
    rows = _with_passes(_with_passes(rows, "row id", unusual, "unusual"), "row id", kept, "kept")
    once = rows.where("`row id` IS NULL OR NOT unusual")
    joined = rows.where("unusual AND kept").join(ids.select("id", "kept rows"), F.col("row id") == F.col("id"))
    nth = F.row_number().over(Window.partitionBy("id", f"`doc.{text_col}`").orderBy(F.lit(0)))
    several = joined.where("`kept rows` > 1").withColumn("nth text", nth).where(F.col("nth text") == 1).drop("nth text")
    others = joined.where("`kept rows` = 1").union(several).drop("id", "kept rows")
    return once.union(others).select(*(F.col(f"`doc.{name}`").alias(name) for name in docs.columns))
