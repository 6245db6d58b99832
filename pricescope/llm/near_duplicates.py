"""Near-duplicate documents by min-max hashing.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more, and linked documents form groups. Of every hash
function both the smallest and the largest value over a set are kept: each
agrees between two sets with a probability equal to their similarity, so 64
functions give a signature of 128 values.

1. One pass over the texts computes the signature and a fingerprint of each
   set. Documents with equal sets are one class with one representative.
2. Signatures are cut into 32 bands of four values. Documents that agree in a
   band meet in a bucket. A pair at the threshold misses every bucket with a
   probability of about 5 in a million.
3. Each member of a bucket is compared with the bucket's smallest document, so
   a crowded bucket costs one comparison for each member.
4. Members that are still in different groups are compared by signature
   inside the tasks, in cells of bounded size. Those that look alike form
   clusters, and the documents of a cluster are compared on their full sets in
   the same way. A cell returns the links that hold its documents together, not
   all its pairs.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm.batches import whole_groups
from pricescope.llm.components import components
from pricescope.llm.words import LOWER, NOT_SPACE, find_words, mixed, ngram_hashes, pieces, word_hashes
from pricescope.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
FUNCTIONS = 64
BAND_VALUES = 4
CELL_ROWS = 1024
# Share of equal signature values under which a pair is not worth confirming:
# four standard deviations below the threshold.
ALIKE = 0.6
# Bits of the filter that picks documents to read again: at most 16 MB whatever
# the number of documents; a fuller filter lets more of them through.
FILTER_BITS = 1 << 27

_random = np.random.Generator(np.random.PCG64(5))
_FACTORS = _random.integers(0, 2**32, FUNCTIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (FUNCTIONS, 1), dtype=np.uint32)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, lower-cased in A-Z."""
    for piece in pieces(texts):
        data = LOWER[piece.data]
        words = find_words(piece, NOT_SPACE)
        hashes = word_hashes(data, words)
        shingles = ngram_hashes(hashes, shingle_words)
        for begin, end in zip(words.first[:-1], words.first[1:]):
            if end - begin >= shingle_words:
                yield np.unique(shingles[begin : end - shingle_words + 1])
            elif end > begin:
                yield ngram_hashes(hashes[begin:end], int(end - begin))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of each function over a set that is not empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(FUNCTIONS, 2**32 - 1, dtype=np.uint32), np.zeros(FUNCTIONS, dtype=np.uint32)
    for at in range(0, len(values), 4096):
        hashed = np.multiply.outer(_FACTORS, values[at : at + 4096])
        hashed += _SHIFTS
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.column_stack([low, high]).ravel()


def _signed(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, prints = np.zeros(n, dtype=np.int64), np.zeros((n, 2), dtype=np.int64)
            signatures = np.zeros((n, 2 * FUNCTIONS), dtype=np.uint32)
            for row, shingles in enumerate(_shingle_sets(batch.column("text"), shingle_words)):
                sizes[row] = len(shingles)
                if len(shingles):
                    signatures[row] = _signature(shingles)
                    prints[row] = shingles.sum().view(np.int64), np.bitwise_xor.reduce(mixed(shingles)).view(np.int64)
            bands = ngram_hashes(signatures.ravel().astype(np.uint64), BAND_VALUES)[::BAND_VALUES] if n else np.zeros(0, np.uint64)
            per_row = 2 * FUNCTIONS // BAND_VALUES
            bands = mixed(bands.reshape(n, per_row) + np.arange(per_row, dtype=np.uint64)).view(np.int64)
            offsets = np.arange(n + 1, dtype=np.int32) * per_row
            sketches = np.ascontiguousarray((signatures >> np.uint32(12)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(prints[:, 0]),
                    pa.array(prints[:, 1]),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands", "sketch"],
            )

    return run


def _with_sets(shingle_words: int, shared):
    """Shingle sets of the documents that pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            chosen = batch.filter(pa.array((bits[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1))
            sets = [s.tobytes() for s in _shingle_sets(chosen.column("text"), shingle_words)]
            yield pa.RecordBatch.from_arrays([chosen.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return run


def _sets_of(wanted: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Shingle sets of the documents in ``wanted(doc_id)``, without moving the other documents' texts."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    marks = wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[marks["word"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    texts = docs.where("doc_id is not null").select("doc_id", "text", slot.alias("slot"))
    sets = texts.mapInArrow(_with_sets(shingle_words, shared), "doc_id long, shingles binary")
    return materialize(sets.join(wanted, "doc_id", "left_semi"), "near-sets")


def _similar_sets(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for row, (a, b) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                keep[row] = _similar_sets(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    pairs = materialize(pairs, "near-pairs")
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-wanted")
    sets = _sets_of(wanted, docs, shingle_words)
    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
    joined = joined.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
    links = joined.select("a", "b", "set_a", "set_b").mapInArrow(_similar(percent), "a long, b long")
    return materialize(links, "near-links")


def _cells(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Spread each group over cells, so that every two of its rows meet in one and no cell is large."""
    parts = F.ceil(F.col(size) / CELL_ROWS).cast("int")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.withColumns({"row_cell": F.least("part", "other"), "column_cell": F.greatest("part", "other")}).drop("other", size)
    return rows.repartition(group, "row_cell", "column_cell").sortWithinPartitions(group, "row_cell", "column_cell")


def _joined(group: str, percent: int | None):
    """Links that join like documents of different components in a cell, as few as hold them together.

    With ``percent`` and a column of shingle sets, documents are alike when
    their sets are; without, when their signatures are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, [group, "row_cell", "column_cell"]):
            ids, parts = table["doc_id"].to_numpy(), table["part"].to_numpy()
            known = table["component"].to_numpy()
            # Likeness by signature must be known for every document, whatever its component holds together already.
            labels = known.copy() if percent else ids.copy()
            crossing = table["row_cell"].to_numpy() != table["column_cell"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(ids), 2 * FUNCTIONS)
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()] if percent else []
            links = []
            for begin, end in zip(cuts[:-1], cuts[1:]):
                own = labels[begin:end]
                for i in range(begin, end - 1):
                    others = np.flatnonzero((labels[i + 1 : end] != labels[i]) & (known[i + 1 : end] != known[i])) + i + 1
                    if crossing[i]:
                        others = others[parts[others] != parts[i]]
                    for j in others[(sketches[others] == sketches[i]).mean(axis=1) >= ALIKE]:
                        if labels[j] != labels[i] and (not percent or _similar_sets(sets[i], sets[j], percent)):
                            links.append((ids[i], ids[j]))
                            own[own == labels[j]] = labels[i]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _links_left(members: DataFrame, groups: DataFrame, sketches: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links among members of a bucket that the comparison with its smallest document left in different ``groups``."""
    placed = members.join(groups, "doc_id", "left").select("band", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
    placed = materialize(placed, "near-placed")
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_rows = placed.where("size > 2").join(split.select("band"), "band", "left_semi").join(sketches, "doc_id")
    alike = _cells(open_rows, "band", "size").mapInArrow(_joined("band", None), "a long, b long")

    clusters = materialize(components(alike, "near-clusters").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "near-clusters")
    sizes = materialize(clusters.groupBy("cluster").agg(F.count("*").alias("size")), "near-cluster-sizes")
    sets = _sets_of(clusters.select("doc_id"), docs, shingle_words)
    rows = clusters.join(sizes, "cluster").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rows = rows.join(sketches, "doc_id").join(sets, "doc_id")
    return materialize(_cells(rows, "cluster", "size").mapInArrow(_joined("cluster", percent), "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group near-duplicate rows of ``docs(doc_id, text)``; other columns are ignored.

    Returns one row for each input row: ``doc_id``, ``n_shingles`` (size of its
    shingle set), ``component_id`` (smallest doc_id of its group) and ``kept``
    (true for that smallest document). A text with fewer words than a shingle
    is one shingle. A null text, or one without words, has none and is linked
    with nothing. Rows that repeat a doc_id are one document with several
    texts and get the same group. A row without a doc_id is kept, without a
    component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, sketch binary"
    signed = materialize(docs.mapInArrow(_signed(shingle_words), schema), "near-signatures")

    filled = signed.where("n_shingles > 0 and doc_id is not null")
    alike = ["n_shingles", "print_a", "print_b"]
    classes = materialize(filled.groupBy(*alike).agg(F.min("doc_id").alias("first")), "near-classes")
    copies = materialize(filled.select("doc_id", *alike).join(classes, alike).select("doc_id", "first"), "near-copies")
    firsts = filled.join(copies.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = materialize(banded.join(materialize(buckets, "near-buckets"), "band"), "near-members")
    stars = members.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _confirmed(stars, docs, shingle_words, similar_percent)
    groups = components(links, "near-groups").select(F.col("node").alias("doc_id"), "component")
    left = _links_left(members, groups, firsts.select("doc_id", "sketch"), docs, shingle_words, similar_percent)
    # What the groups hold together already counts as one link for each document.
    known = groups.select(F.col("component").alias("a"), F.col("doc_id").alias("b"))
    same = copies.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    groups = components(known.unionByName(left).unionByName(same), "near-groups")

    found = signed.select("doc_id", "n_shingles").join(groups, signed.doc_id == groups.node, "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
