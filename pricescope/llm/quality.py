"""Quality rules for documents and for the hosts they come from.

Each text is measured once. Hard rules reject a document by itself. Softer
rules only count against its host: failures are added up for each host and
their rate is drawn toward the rate of all hosts by a beta prior fitted to the
hosts, so that a host with three documents is not judged like one with three
million. The soft rules then reject documents too, and the host's rate decides how
strictly: a host that fails less often than the prior expects gets wider limits,
one that fails more often gets tighter ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricescope.llm.words import NOT_SPACE, byte_table, find_words, ngram_hashes, pieces, word_hashes
from pricescope.session import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Soft rules: symbols a word, repeated lines a word, and mean letters a word.
MAX_SYMBOL_PERCENT = 20
MAX_DUPLICATE_LINES = 3
WORD_CHARS = (2, 12)
# The worst hosts get this part of what the soft rules allow others.
TIGHTEST = 0.5

_LINE = byte_table([0x0A])
_SYMBOL = ~byte_table(b"#*$%&|<>")
_NOT_CONTINUED = byte_table(range(0x80, 0xC0))

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two offsets."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def _repeated_words(hashes: np.ndarray, window: int) -> int:
    """Words inside windows that occur twice or more."""
    if len(hashes) <= window:
        return 0
    order = np.argsort(grams := ngram_hashes(hashes, window), kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    if not same.any():
        return 0
    steps = np.zeros(len(hashes) + 1, dtype=np.int64)
    at = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    steps[at] += 1
    steps[at + window] -= 1
    return int((np.cumsum(steps) > 0).sum())


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros((0, len(MEASURES)), np.int64)]
        for piece in pieces(batch.column("text")):
            words, lines = find_words(piece, NOT_SPACE), find_words(piece, _LINE)
            hashes, line_hashes = word_hashes(piece.data, words), word_hashes(piece.data, lines)
            filled = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
            rows = np.zeros((len(piece.rows), len(MEASURES)), np.int64)
            rows[:, 0] = words.counts
            rows[:, 1] = _sums(NOT_SPACE[piece.data] & _NOT_CONTINUED[piece.data], piece.offsets)
            rows[:, 2] = _sums(_SYMBOL[piece.data], piece.offsets)
            for i in range(len(piece.rows)):
                own = line_hashes[lines.first[i] : lines.first[i + 1]][filled[lines.first[i] : lines.first[i + 1]]]
                rows[i, 3] = len(own) - len(np.unique(own))
                rows[i, 4] = _repeated_words(hashes[words.first[i] : words.first[i + 1]], REPEAT_WINDOW)
            found.append(rows)
        columns = [pa.array(c) for c in np.concatenate(found).T]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *columns], ["doc_id", "host", *MEASURES])


def hard_failure() -> Column:
    """Too few words, or too many of them in passages that the text repeats."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def soft_failure(slack: Column | None = None) -> Column:
    """Many symbols, repeated lines, or words of an unusual length; ``slack`` multiplies each limit.

    Word lengths are a matter of the language, so a slack below 1 leaves their limits alone.
    """
    slack = F.lit(1) if slack is None else slack
    wider = F.greatest(slack, F.lit(1))
    words = F.greatest("n_words", F.lit(1))
    shortest, longest = WORD_CHARS
    return (
        (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * words * slack)
        | (F.col("n_dup_lines") > F.round(MAX_DUPLICATE_LINES * slack))
        | ~(F.col("word_chars") / words).between(shortest / wider, longest * wider)
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Documents, failures, expected failure rate and slack for each host of ``measured(host, failed)``.

    The prior is a beta distribution with the mean and the variance of the
    rates over all hosts (method of moments, less what chance alone adds). The
    slack says how many times less often than the prior's mean a host fails; it
    is below 1, but at least ``TIGHTEST``, for hosts that surely fail more
    often: two standard deviations below their expected rate they still do.
    """
    hosts = materialize(
        measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")), "host-counts"
    )
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    chance = min(chance or 1.0, 1 - 1e-6)
    between = max(((spread or 0.0) - mean * (1 - mean) * chance) / (1 - chance), 1e-6)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    expected = (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight)
    surely = expected - 2 * F.sqrt(expected * (1 - expected) / (F.col("n_docs") + weight + 1))
    slack = F.when(surely > mean, F.greatest(F.lit(TIGHTEST), mean / surely)).otherwise(F.greatest(F.lit(1.0), mean / expected))
    return hosts.withColumns({"failure_rate": expected, "slack": slack})


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge each row of ``docs(doc_id, text, <host>)``; other columns are ignored.

    Returns for each input row ``doc_id``, ``host``, the measures ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (a hard rule fails), ``host_failure_rate``, ``host_slack``, by
    which the host's soft limits are multiplied, and ``kept``. A
    null or empty text has no words and fails. Rows without a host are one
    host of their own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(host).cast("string").alias("host"))
    schema = "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES)
    measured = materialize(rows.mapInArrow(_measured, schema), "quality-measures")
    measured = measured.withColumns({"base_failed": hard_failure(), "soft_failed": soft_failure()})
    rates = host_rates(measured.select("host", (F.col("base_failed") | F.col("soft_failed")).alias("failed")))
    rates = rates.select(F.col("host").alias("rated"), F.col("failure_rate").alias("host_failure_rate"), F.col("slack").alias("host_slack"))
    judged = measured.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left")
    kept = ~F.col("base_failed") & ~soft_failure(F.col("host_slack"))
    return judged.select("doc_id", "host", *MEASURES, "base_failed", "host_failure_rate", "host_slack", kept.alias("kept"))
