"""Removing passages that earlier documents hold already, with Aho-Corasick automata.

A passage is repeated when 50 consecutive words also occur in a document with a
smaller doc_id.

0. A document whose words all repeat an earlier document's loses them without
   further search.
1. Inside every 50 words one phrase of eight words is chosen by the smallest
   hash, the same one wherever the 50 words occur. Phrases found in two
   documents or more recur; every repeated passage holds one.
2. Documents are dealt into shards of a few megabytes. For each shard the
   recurring phrases of its own documents are compiled into one automaton, so
   automata stay small however large the corpus is.
3. Every document runs through its shard's automaton once, which locates all
   recurring phrases in it.
4. The 50-word windows around the located phrases are confirmed by their own
   hashes: the smallest doc_id with a window keeps it, others lose its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm.words import NOT_SPACE, Piece, Words, find_words, ngram_hashes, pieces, word_hashes
from pricescope.session import materialize

WINDOW_WORDS = 50
PHRASE_WORDS = 8
SHARD_BYTES = 4 << 20

PHRASE, COPY, TEXT = 0, 1, 2  # What a row of a shard holds, in the order in which a task needs them.
ALL = -1  # In place of a window's first word: every word is lost.

def _plain(piece: Piece, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of a piece with one space after each, and the places of those spaces."""
    lengths = words.ends - words.starts + 1
    ends = np.cumsum(lengths)
    plain = np.append(piece.data, np.uint8(0x20))[np.arange(lengths.sum()) + np.repeat(words.starts - ends + lengths, lengths)]
    plain[ends - 1] = 0x20
    return plain, ends - 1


def _chosen(hashes: np.ndarray, words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the phrases chosen in any window, without equal neighbours."""
    grams = ngram_hashes(hashes, phrase)
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), grams[:0]
    # Smallest value of each window by doubling: spans of 1, 2, 4, ... phrases.
    span, smallest = 1, grams
    while 2 * span <= window - phrase + 1:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    smallest = np.minimum(smallest[:n], smallest[window - phrase + 1 - span :][:n])
    inside = np.zeros(n, dtype=bool)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        inside[begin : max(begin, end - window + 1)] = True
    new = inside.copy()
    new[1:] &= (smallest[1:] != smallest[:-1]) | ~inside[:-1]
    at = np.flatnonzero(new)
    return at, smallest[at]


def _fingerprints(window: int):
    """A hash of all words of each text that is long enough to hold a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.uint64)]
            for piece in pieces(batch.column("text")):
                words = find_words(piece, NOT_SPACE)
                hashes = word_hashes(piece.data, words)
                own = batch.column("doc_id").slice(piece.rows.start, len(piece.rows)).to_numpy()
                long = np.flatnonzero(words.counts >= window)
                spans = [hashes[words.first[i] : words.first[i + 1]] for i in long]
                ids.append(own[long])
                prints.append(np.array([(ngram_hashes(h, len(h))[0], ngram_hashes(~h, len(h))[0]) for h in spans], np.uint64).reshape(-1, 2))
            prints = np.concatenate(prints).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(prints[:, 0]), pa.array(prints[:, 1])], ["doc_id", "print_a", "print_b"])

    return run


def _phrases(window: int, phrase: int):
    """Each phrase chosen in a text: its hash, and the text it stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                words = find_words(piece, NOT_SPACE)
                hashes = word_hashes(piece.data, words)
                at, chosen = _chosen(hashes, words, window, phrase)
                row = np.searchsorted(words.first, at, "right") - 1
                order = np.lexsort([chosen, row])
                row, chosen, at = row[order], chosen[order], at[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (chosen[1:] != chosen[:-1])
                row, chosen, at = row[new], chosen[new], at[new]
                # The phrase may begin anywhere in the window; look for its hash from there on.
                grams = ngram_hashes(hashes, phrase)
                begin = at.copy()
                open_ = np.flatnonzero(grams[begin] != chosen)
                while len(open_):
                    begin[open_] += 1
                    open_ = open_[grams[begin[open_]] != chosen[open_]]
                ids = batch.column("doc_id").slice(piece.rows.start, len(piece.rows)).take(pa.array(row))
                spans = zip(words.starts[begin], words.ends[begin + phrase - 1]) if len(begin) else []
                texts = [b" ".join(piece.data[a:b].tobytes().split()) for a, b in spans]
                yield pa.RecordBatch.from_arrays([ids, pa.array(chosen.view(np.int64)), pa.array(texts, pa.binary())], ["doc_id", "hash", "phrase"])

    return run


def _located(automaton: ahocorasick.Automaton, piece: Piece, words: Words, window: int, phrase: int) -> np.ndarray:
    """First words of all windows that hold a recurring phrase."""
    plain, spaces = _plain(piece, words)
    ends = np.array([end for end, _ in automaton.iter(" " + plain.tobytes().decode("latin-1"))], dtype=np.int64)
    # A match ends with the space after its last word, one place further on for the leading space.
    last = np.searchsorted(spaces, ends - 1)
    steps = np.zeros(len(words.starts) + 2, dtype=np.int64)
    text = np.searchsorted(words.first, last, "right") - 1
    low = np.maximum(last - window + 1, words.first[text])
    high = np.minimum(last - phrase + 1, words.first[text + 1] - window)
    fits = high >= low
    np.add.at(steps, low[fits], 1)
    np.add.at(steps, high[fits] + 1, -1)
    return np.flatnonzero(np.cumsum(steps) > 0)


def _windows(window: int, phrase: int):
    """From each shard's phrases, then its documents, the windows that may be repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton, copies, filled = None, None, [], False
        for batch in batches:
            shards, kinds = batch.column("shard").to_numpy(), batch.column("kind").to_numpy()
            cuts = np.flatnonzero(np.r_[True, (shards[1:] != shards[:-1]) | (kinds[1:] != kinds[:-1]), True]) if len(shards) else []
            for begin, end in zip(cuts[:-1], cuts[1:]):
                own = batch.slice(begin, end - begin)
                if shard != shards[begin]:
                    shard, automaton, copies, filled = shards[begin], ahocorasick.Automaton(ahocorasick.STORE_LENGTH), [], False
                if kinds[begin] == PHRASE:
                    for found in own.column("phrase").to_pylist():
                        automaton.add_word(" " + found.decode("latin-1") + " ")
                    continue
                if kinds[begin] == COPY:
                    copies.append(own.column("doc_id").to_numpy())
                    continue
                if not filled:
                    automaton.make_automaton()
                    filled = True
                if not len(automaton):
                    continue
                if copies:
                    own = own.filter(pa.array(~np.isin(own.column("doc_id").to_numpy(), np.concatenate(copies))))
                for piece in pieces(own.column("text")):
                    words = find_words(piece, NOT_SPACE)
                    at = _located(automaton, piece, words, window, phrase)
                    if not len(at):
                        continue
                    hashes = ngram_hashes(word_hashes(piece.data, words), window)[at]
                    row = np.searchsorted(words.first, at, "right") - 1
                    ids = own.column("doc_id").slice(piece.rows.start, len(piece.rows)).take(pa.array(row))
                    begins = (at - words.first[row]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64)), pa.array(begins)], ["doc_id", "window", "at"])

    return run


def _without(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lost, texts = batch.column("lost"), []
            n_words, n_removed = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for piece in pieces(batch.column("text")):
                words = find_words(piece, NOT_SPACE)
                steps = np.zeros(len(words.starts) + 1, dtype=np.int64)
                for i, row in enumerate(piece.rows):
                    if lost[row].is_valid:
                        at = lost[row].values.to_numpy() + words.first[i]
                        if lost[row].values[0].as_py() == ALL:
                            steps[words.first[i]] += 1
                            steps[words.first[i + 1]] -= 1
                            continue
                        at = at[at + window <= words.first[i + 1]]
                        np.add.at(steps, at, 1)
                        np.add.at(steps, at + window, -1)
                removed = np.cumsum(steps[:-1]) > 0
                n_words[piece.rows.start : piece.rows.stop] = words.counts
                n_removed[piece.rows.start : piece.rows.stop] = np.diff(np.r_[0, np.cumsum(removed)][words.first])
                plain, _ = _plain(piece, words)
                lengths = words.ends - words.starts + 1
                kept = plain[np.repeat(~removed, lengths)]
                bounds = np.r_[0, np.cumsum(np.where(removed, 0, lengths))][words.first]
                texts += [kept[a : max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words), pa.array(n_removed)],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    return run


def without_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` the words of passages that a smaller doc_id holds too; other columns are ignored.

    Words are separated by ASCII white space and compared as they are. Returns
    for each input row ``doc_id``, the remaining words as ``text`` with one
    space between them, ``n_words`` before and ``n_removed``. A null or empty
    text has no words. Passages that a document repeats within itself stay. Rows
    that repeat a doc_id share what they lose. Rows without a doc_id lose
    nothing and count for nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = rows.where("doc_id is not null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, -(-total // shard_bytes)))).cast("int").alias("shard")

    prints = materialize(named.mapInArrow(_fingerprints(window), "doc_id long, print_a long, print_b long"), "text-prints")
    first = prints.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = materialize(first.where("first < last"), "text-copies")
    copies = prints.join(first, ["print_a", "print_b"]).where("doc_id > first").select("doc_id").distinct()
    copies = materialize(copies, "copies")

    found = named.mapInArrow(_phrases(window, phrase), "doc_id long, hash long, phrase binary")
    found = materialize(found.join(copies, "doc_id", "left_anti"), "phrases")
    holders = found.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    recurring = materialize(holders.where("first < last").select("hash"), "phrases-recurring")
    needed = found.join(recurring, "hash", "left_semi").select(shard, "phrase").distinct()

    # Copies are named to their shard ahead of its texts: a join would move all texts once more.
    stream = needed.withColumn("kind", F.lit(PHRASE)).unionByName(copies.select(shard, "doc_id", F.lit(COPY).alias("kind")), True)
    stream = stream.unionByName(named.select(shard, "doc_id", "text", F.lit(TEXT).alias("kind")), True)
    stream = stream.repartition("shard").sortWithinPartitions("shard", "kind")
    windows = materialize(stream.mapInArrow(_windows(window, phrase), "doc_id long, window long, at int"), "passage-windows")
    keepers = windows.groupBy("window").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
    keepers = materialize(keepers.where("keeper < last").select("window", "keeper"), "passage-keepers")
    lost = windows.join(keepers, "window").where("doc_id > keeper").groupBy("doc_id").agg(F.collect_set("at").alias("lost"))
    lost = materialize(lost.unionByName(copies.select("doc_id", F.array(F.lit(ALL)).alias("lost"))), "passages-lost")
    return rows.join(lost, "doc_id", "left").select("doc_id", "text", "lost").mapInArrow(
        _without(window), "doc_id long, text string, n_words long, n_removed long"
    )
