"""Benchmark decontamination by winnowing.

A benchmark window is 13 consecutive words of an item. Of the eight-word hashes
inside each window only the smallest is kept as its fingerprint, for documents
and benchmark alike. Equal windows have equal fingerprints, so joining the two
sets of fingerprints finds every shared span of 13 words or more; each hit is
then extended to whole windows and confirmed. Neighbouring windows mostly share
their fingerprint, so far fewer values are looked up than there are words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricescope.llm.words import ALPHANUMERIC, LOWER, find_words, ngram_hashes, pieces, spread, word_hashes
from pricescope.session import materialize

WINDOW_WORDS = 13
GRAM_WORDS = 8
# A block of benchmark text is broadcast; larger benchmarks take several passes.
BLOCK_BYTES = 32 << 20
HIT_PERCENT = 5

_FILTER_BITS = 20


@dataclass
class _Lookup:
    """Sorted hashes with the place of an item for each, behind a bitmap that turns most misses away."""

    hashes: np.ndarray
    items: np.ndarray
    seen: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.items = self.hashes[order], self.items[order]
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes`` that hold a known hash."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        if not len(maybe) or not len(self.hashes):
            return maybe[:0]
        at = np.searchsorted(self.hashes, hashes[maybe])
        return maybe[self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes[maybe]]

    def items_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every item of each known hash: places in ``hashes`` and items."""
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        return np.repeat(np.arange(len(hashes)), high - low), self.items[np.repeat(low, high - low) + spread(high - low)]


def _fingerprints(hashes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """The smallest gram hash inside the window that begins at each word."""
    grams = ngram_hashes(hashes, gram)
    n = len(hashes) - window + 1
    smallest = grams[:n].copy()
    for shift in range(1, window - gram + 1):
        np.minimum(smallest, grams[shift : shift + n], out=smallest)
    return smallest


@dataclass
class _Block:
    """Windows of some benchmark items: by length in words, and the fingerprints of full windows."""

    ids: list
    windows: dict[int, _Lookup]
    fingerprints: _Lookup


def _block(items: pa.Table, window: int, gram: int) -> _Block:
    ids, found, prints = items["item_id"].to_pylist(), {}, [np.zeros(0, np.uint64)]
    for piece in pieces(items["text"]):
        data = LOWER[piece.data]
        words = find_words(piece, ALPHANUMERIC)
        hashes = word_hashes(data, words)
        for row, begin, end in zip(piece.rows, words.first[:-1], words.first[1:]):
            length = min(int(end - begin), window)
            if length:
                found.setdefault(length, []).append((row, ngram_hashes(hashes[begin:end], length)))
            if length == window:
                prints.append(_fingerprints(hashes[begin:end], window, gram))
    lookups = {
        length: _Lookup(np.concatenate([h for _, h in rows]), np.concatenate([np.full(len(h), row) for row, h in rows]))
        for length, rows in found.items()
    }
    prints = np.unique(np.concatenate(prints))
    return _Block(ids, lookups, _Lookup(prints, np.zeros(len(prints), np.int64)))


def _candidates(hashes: np.ndarray, length: int, block: _Block, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window of ``length`` words may occur, and the window hashes there."""
    if length < window:
        grams = ngram_hashes(hashes, length)
        at = block.windows[length].hits(grams)
        return at, grams[at]
    prints = _fingerprints(hashes, window, gram)
    begins = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])
    hit = block.fingerprints.hits(prints[begins])
    lengths = np.diff(np.r_[begins, len(prints)])[hit]
    at = np.repeat(begins[hit], lengths) + spread(lengths)
    windows = ngram_hashes(hashes, window)[at] if len(at) else np.zeros(0, np.uint64)
    known = block.windows[window].hits(windows)
    return at[known], windows[known]


def _marked(shared, window: int, gram: int):
    """Add a block's hits to the columns ``n_words, hit_from, hit_to, item_ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: _Block = shared.value
        for batch in batches:
            earlier = batch.select(["hit_from", "hit_to", "item_ids"]).to_pylist()
            n_words, hit_from, hit_to, item_ids = [], [], [], []
            for piece in pieces(batch.column("text")):
                data = LOWER[piece.data]
                words = find_words(piece, ALPHANUMERIC)
                hashes = word_hashes(data, words)
                steps = np.zeros(len(hashes) + 1, dtype=np.int64)
                items: list[set] = [set(earlier[row]["item_ids"]) for row in piece.rows]
                for i, row in enumerate(piece.rows):
                    np.add.at(steps, np.array(earlier[row]["hit_from"], np.int64) + words.first[i], 1)
                    np.add.at(steps, np.array(earlier[row]["hit_to"], np.int64) + words.first[i], -1)
                for length, lookup in block.windows.items():
                    if len(hashes) < length:
                        continue
                    at, windows = _candidates(hashes, length, block, window, gram)
                    texts = np.searchsorted(words.first, at, "right") - 1
                    whole = at + length <= words.first[texts + 1]
                    at, windows, texts = at[whole], windows[whole], texts[whole]
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + length, -1)
                    places, which = lookup.items_of(windows)
                    for text, item in set(zip(texts[places].tolist(), which.tolist())):
                        items[text].add(block.ids[item])
                hit = np.cumsum(steps[:-1]) > 0
                for i, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:])):
                    edges = np.flatnonzero(np.diff(np.r_[False, hit[begin:end], False]))
                    n_words.append(int(end - begin))
                    hit_from.append(edges[::2])
                    hit_to.append(edges[1::2])
                    item_ids.append(sorted(items[i] - {None}))
            new = {
                "n_words": pa.array(n_words, pa.int64()),
                "hit_from": pa.array(hit_from, pa.list_(pa.int32())),
                "hit_to": pa.array(hit_to, pa.list_(pa.int32())),
                "item_ids": pa.array(item_ids, pa.list_(pa.int64())),
            }
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names)

    return run


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Mark the words of each text that stand in a benchmark window.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Words are runs of ASCII letters,
    digits and characters beyond ASCII, lower-cased in A-Z. An item with
    fewer words than a window is one window.

    Returns for each input row ``doc_id``, ``n_words``, the hit word ranges as
    ``hit_from`` and ``hit_to`` (end exclusive), ``n_hit``, and the distinct
    ``item_ids`` found. A null or empty text has no words. Items without an
    id still hit, but cannot be named. An empty benchmark hits nothing.

    The benchmark is broadcast in blocks of at most ``block_bytes`` of text
    (a longer single item excepted), each in a pass of its own.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-2 * total // block_bytes)) if total > block_bytes else 1
    none = F.array().cast("array<int>")
    marked = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("n_words"),
        none.alias("hit_from"), none.alias("hit_to"), F.array().cast("array<long>").alias("item_ids"),
    )
    schema = marked.schema
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        shared = docs.sparkSession.sparkContext.broadcast(_block(part.toArrow(), window, gram))
        marked = marked.mapInArrow(_marked(shared, window, gram), schema)
        if number < blocks - 1:
            marked = materialize(marked, "benchmark-hits")
    lengths = F.zip_with("hit_to", "hit_from", lambda to, begin: (to - begin).cast("long"))
    return marked.select(
        "doc_id", "n_words", "hit_from", "hit_to", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_hit"), "item_ids"
    )


def contaminated(percent: int = HIT_PERCENT) -> Column:
    """True where at least ``percent`` percent of the words, and one at least, are benchmark words."""
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)
