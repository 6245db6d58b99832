"""Words of whole texts as numpy arrays, for the tasks that work on Arrow batches.

A batch of texts is cut into pieces of about a megabyte (a longer text is a
piece of its own), so the arrays stay small whatever the batch holds. Words
are runs of bytes that a 256-entry table marks as word bytes. All separators
used here are ASCII, so cutting UTF-8 bytes never splits a character.

Hashes are 64-bit polynomial sums over a fixed random table. They are the same
in every task and every run, and equal word sequences have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_random = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LETTER_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xD6E8FEB86659FD93


def byte_table(separators: bytes | range | list[int]) -> np.ndarray:
    """A table that is true for every byte that can be part of a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Anything but ASCII white space.
NOT_SPACE = byte_table([0x20, *range(0x09, 0x0E)])
# ASCII letters and digits and every character beyond ASCII.
ALPHANUMERIC = byte_table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, extended when a longer text needs them."""

    def __init__(self, base: int) -> None:
        self._base, self._inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (self._run(b, size) for b in (self._base, self._inverse))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _run(base: int, size: int) -> np.ndarray:
        run = np.full(size, base, dtype=np.uint64)
        run[0] = 1
        return np.multiply.accumulate(run)


_LETTER_POWERS, _WORD_POWERS = _Powers(_LETTER_BASE), _Powers(_WORD_BASE)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x9FB21C651E98DF25)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Piece:
    """Some consecutive texts of a batch.

    ``rows`` are their places in the batch, ``data`` their bytes joined
    together, and text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
    """

    rows: range
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """Words in order: byte positions in the piece, and text ``i`` has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a column of texts into pieces; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + piece_bytes, "right")) - 1)
        yield Piece(range(at, to), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def find_words(piece: Piece, word_bytes: np.ndarray) -> Words:
    inside = word_bytes[piece.data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = piece.offsets[(piece.offsets > 0) & (piece.offsets < len(inside))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, piece.offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """One 64-bit hash for each word; equal words have equal hashes."""
    up, down = _LETTER_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mixed((sums[words.ends] - sums[words.starts]) * down[words.starts])


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on; runs over the end of a text must be left out by the caller."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    up, down = _WORD_POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mixed((sums[n:] - sums[:-n]) * down[: len(hashes) - n + 1])


def spread(counts: np.ndarray) -> np.ndarray:
    """``0..count - 1`` for each count, one after the other."""
    total = int(counts.sum())
    begins = np.cumsum(counts) - counts
    return np.arange(total) - np.repeat(begins, counts)
