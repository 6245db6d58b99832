"""Removing lines that many documents share, by perfect hashing.

Every distinct line is reduced to a 128-bit hash, its number of documents and
the largest doc_id that holds it. The hashes are split over shards, and each
shard gets a minimal perfect hash: a function from its n hashes to 0..n-1 without
collisions, in about four bits a line. It points into plain arrays of
fingerprints, counts and keepers. Documents stream their line hashes past the
arrays instead of being joined with the lines. A shard with many visitors is
copied for several tasks, so a line in a third of all documents does not hold up
one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm.batches import whole_groups
from pricescope.llm.words import LOWER, NOT_SPACE, Words, find_words, mixed, pieces, word_hashes
from pricescope.session import materialize

MIN_CHARS = 20
MIN_DOCS = 3
SHARD_LINES = 1_000_000
TASK_PROBES = 1_000_000

_STARTS_CHARACTER = np.ones(256, dtype=np.int64)
_STARTS_CHARACTER[0x80:0xC0] = 0


class PerfectHash:
    """A minimal perfect hash over distinct 128-bit keys.

    Each level is a row of bits with room for every key that is left. Keys that
    are alone on their bit stay there, the others go on to the next level. A
    key's index is the number of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.before = np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)]

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(high + mixed(low + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(high):
            size = -(-2 * len(high) // 64) * 64
            place = cls._place(high, low, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = ~alone[place]
            high, low = high[left], low[left]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def index(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The index of each key, or -1 for most keys that are not in the table."""
        found, left, begin = np.full(len(high), -1, dtype=np.int64), np.arange(len(high)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = self._place(high[left], low[left], level, size) + begin
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            earlier = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.before[place >> 6] + earlier)[here]
            left, begin = left[~here], begin + size
        return found


def _lines(column: pa.Array) -> Iterator[tuple[range, np.ndarray, Words, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of a column: its rows, its bytes, all its lines, both halves of the hash of each line's key, and the key's length."""
    for piece in pieces(column):
        # A break after each text closes its last line, so that empty lines and texts count as well.
        n = len(piece.rows)
        ends = piece.offsets[1:] + np.arange(n)
        data = np.insert(piece.data, piece.offsets[1:], 0x0A)
        breaks = np.flatnonzero(data == 0x0A)
        starts = np.r_[0, breaks[:-1] + 1] if len(breaks) else breaks
        lines = Words(starts, breaks, np.r_[0, np.searchsorted(breaks, ends, "right")])
        visible = np.flatnonzero(NOT_SPACE[data])
        if len(visible):
            first, last = np.searchsorted(visible, starts), np.searchsorted(visible, breaks) - 1
            filled = last >= first
            begin = np.where(filled, visible[np.minimum(first, len(visible) - 1)], starts)
            end = np.where(filled, visible[np.maximum(last, 0)] + 1, starts)
        else:
            begin = end = starts
        lowered = LOWER[data]
        low = word_hashes(lowered, Words(begin, end, lines.first))
        high = word_hashes(~lowered, Words(begin, end, lines.first))
        characters = np.r_[0, np.cumsum(_STARTS_CHARACTER[data])]
        yield piece.rows, data, lines, high, low, characters[end] - characters[begin]


def _line_keys(min_chars: int):
    """Each long enough line key of a text once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, lines, high, low, length in _lines(batch.column("text")):
                row = np.repeat(np.arange(len(rows)), lines.counts)
                long = length >= min_chars
                row, high_, low_ = row[long], high[long], low[long]
                order = np.lexsort([low_, high_, row])
                row, high_, low_ = row[order], high_[order], low_[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (high_[1:] != high_[:-1]) | (low_[1:] != low_[:-1])
                ids = batch.column("doc_id").slice(rows.start, len(rows)).take(pa.array(row[new]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(high_[new].view(np.int64)), pa.array(low_[new].view(np.int64))], ["doc_id", "high", "low"])

    return run


_ARRAYS = {"sizes": np.int64, "bits": np.uint64, "prints": np.uint32, "counts": np.int64, "keepers": np.int64}


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shard: its perfect hash and the arrays it points into."""
    for table, cuts in whole_groups(batches, ["shard"]):
        for begin, end in zip(cuts[:-1], cuts[1:]):
            own = table.slice(begin, end - begin)
            high, low = (own[c].to_numpy().view(np.uint64) for c in ("high", "low"))
            hashed = PerfectHash.build(high, low)
            order = np.argsort(hashed.index(high, low))
            arrays = {
                "sizes": hashed.sizes,
                "bits": hashed.bits,
                "prints": (high[order] >> np.uint64(32)).astype(np.uint32),
                "counts": own["n_docs"].to_numpy()[order],
                "keepers": own["keeper"].to_numpy()[order],
            }
            binary = [pa.array([arrays[name].tobytes()], pa.binary()) for name in _ARRAYS]
            yield pa.RecordBatch.from_arrays([pa.array([own["shard"][0].as_py()], pa.int32()), *binary], ["shard", *_ARRAYS])


def _dropped(min_docs: int):
    """Stream line keys past their shard's arrays; returns those that their document loses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, arrays, hashed = None, {}, None
        for batch in batches:
            shards, is_key = batch.column("shard").to_numpy(), batch.column("is_key").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (shards[1:] != shards[:-1]) | (is_key[1:] != is_key[:-1]), True]) if len(shards) else []
            for begin, end in zip(cuts[:-1], cuts[1:]):
                own = batch.slice(begin, end - begin)
                if not is_key[begin]:
                    shard = shards[begin]
                    arrays = {name: np.frombuffer(own.column(name)[0].as_py(), kind) for name, kind in _ARRAYS.items()}
                    hashed = PerfectHash(arrays["sizes"], arrays["bits"])
                    continue
                assert shard == shards[begin], "a shard's arrays come before its keys"
                high, low = (own.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
                at = hashed.index(high, low)
                lost = (at >= 0) & (arrays["prints"][at] == (high >> np.uint64(32)).astype(np.uint32))
                lost &= (arrays["counts"][at] >= min_docs) & (arrays["keepers"][at] != own.column("doc_id").to_numpy())
                yield own.select(["doc_id", "high", "low"]).filter(pa.array(lost))

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lost = batch.column("lost").to_pylist()
        n_lines, n_dropped, texts = [], [], []
        for rows, data, lines, high, low, _ in _lines(batch.column("text")):
            for i, row in enumerate(rows):
                begin, end = lines.first[i], lines.first[i + 1]
                keep = np.ones(end - begin, dtype=bool)
                if lost[row]:
                    gone = np.array([(k["high"], k["low"]) for k in lost[row]], dtype=np.int64).view(np.uint64)
                    maybe = np.flatnonzero(np.isin(low[begin:end], gone[:, 1]))
                    pairs = set(map(tuple, gone.tolist()))
                    keep[[m for m in maybe if (int(high[begin + m]), int(low[begin + m])) in pairs]] = False
                if keep.all():
                    texts.append(data[lines.starts[begin] : lines.ends[end - 1]].tobytes())
                else:
                    spans = zip(lines.starts[begin:end][keep], lines.ends[begin:end][keep])
                    texts.append(b"\n".join(data[a:b].tobytes() for a, b in spans))
                n_lines.append(end - begin)
                n_dropped.append(int((~keep).sum()))
        text = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])


def without_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, shard_lines: int = SHARD_LINES, task_probes: int = TASK_PROBES
) -> DataFrame:
    """Drop lines of ``docs(doc_id, text)`` that at least ``min_docs`` documents hold; other columns are ignored.

    Lines are compared without white space at their ends and without regard
    to case in A-Z, and only with ``min_chars`` characters or more. The
    document with the largest doc_id keeps its lines.

    Returns for each input row ``doc_id``, the remaining ``text``, ``n_lines``
    before and ``n_dropped``. A null or empty text is one empty line. Rows that
    repeat a doc_id count as separate documents but share what they lose. Rows
    without a doc_id lose and count for nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys = rows.where("doc_id is not null").mapInArrow(_line_keys(min_chars), "doc_id long, high long, low long")
    keys = materialize(keys, "line-keys")
    lines = materialize(keys.groupBy("high", "low").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")), "lines")
    shards = max(1, -(-lines.count() // shard_lines))
    shard = F.pmod(F.col("low"), F.lit(shards)).cast("int").alias("shard")

    numbered = lines.select("high", "low", "n_docs", "keeper", shard).repartition("shard").sortWithinPartitions("shard")
    arrays = materialize(numbered.mapInArrow(_arrays, "shard int, " + ", ".join(f"{name} binary" for name in _ARRAYS)), "line-arrays")
    visits = materialize(
        lines.groupBy(shard).agg(F.ceil(F.sum("n_docs") / task_probes).cast("int").alias("copies")), "line-visits"
    )
    copied = arrays.join(visits, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    asked = keys.select("*", shard).join(visits, "shard")
    asked = asked.withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.col("copies")).cast("int"))
    stream = copied.withColumn("is_key", F.lit(False)).drop("copies").unionByName(asked.withColumn("is_key", F.lit(True)).drop("copies"), True)
    stream = stream.repartition("shard", "copy").sortWithinPartitions("shard", "copy", "is_key")
    lost = stream.mapInArrow(_dropped(min_docs), "doc_id long, high long, low long")
    lost = materialize(lost.groupBy("doc_id").agg(F.collect_set(F.struct("high", "low")).alias("lost")), "lines-lost")
    return rows.join(lost, "doc_id", "left").select("doc_id", "text", "lost").mapInArrow(
        _without, "doc_id long, text string, n_lines long, n_dropped long"
    )
