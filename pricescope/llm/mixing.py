"""Mixing sources to target weights with a temperature.

Each source's share of the tokens is raised to an exponent between 0 and 1:
1 keeps the shares as they are, 0 makes all sources equal. The exponent is
bisected until the mixture reaches a target entropy, or until the smallest
source would be repeated more often than allowed. The weights are then realised
block by block: every block holds a random part of every source, and takes
documents in a random order until the source's budget for the block is used up.
The document at which the budget ends is repeated with the probability that
keeps the weights right, however few documents of a source a block holds.
No document is left out: the largest source appears once, smaller ones are
repeated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.llm.row_keys import keyed
from pricescope.session import ROW_KEY, materialize

MAX_REPEATS = 2.0
BLOCK_TOKENS = 4_000_000
SEED = 20240607

# Exponents tried in one pass over the sources: as good as four bisections.
_CUTS = 16


def source_shares(docs: DataFrame) -> DataFrame:
    """Tokens of each source of ``docs(source, tokens)`` and the log of its share; sources without tokens are left out."""
    totals = docs.groupBy("source").agg(F.sum("tokens").alias("source_tokens")).where("source_tokens > 0")
    totals = materialize(totals, "source-tokens")
    total = totals.agg(F.sum("source_tokens")).first()[0] or 1
    return totals.withColumn("log_share", F.log(F.col("source_tokens") / total))


def _entropies(shares: DataFrame, exponents: list[float], top: float) -> list[float]:
    """Entropy in nats of the mixture that each exponent gives."""
    sums = []
    for exponent in exponents:
        power = exponent * (F.col("log_share") - top)
        sums += [F.sum(F.exp(power)), F.sum(F.exp(power) * power)]
    row = shares.agg(*sums).first()
    return [math.log(total) - weighted / total for total, weighted in zip(row[::2], row[1::2])]


def fitted_exponent(shares: DataFrame, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None) -> float:
    """The exponent closest to 1 that reaches ``min_entropy``, or without that target the smallest within ``max_repeats``.

    Entropy and repeats both fall as the exponent grows, so the range that
    holds the answer is narrowed step by step. Only one row of sums reaches
    the driver for each step. A target that no exponent between 0 and 1
    meets gives the nearest end.
    """
    top, bottom = shares.agg(F.max("log_share"), F.min("log_share")).first()
    if top is None:
        return 1.0
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        tried = [low + (high - low) * i / _CUTS for i in range(_CUTS + 1)]
        if min_entropy is None:
            flat = [(1 - exponent) * (top - bottom) > math.log(max_repeats) for exponent in tried]
        else:
            flat = [entropy >= min_entropy for entropy in _entropies(shares, tried, top)]
        if not flat[0]:
            return low
        if flat[-1]:
            return high
        last = flat.index(False) - 1
        low, high = tried[last], tried[last + 1]
    return high if min_entropy is None else low


def _budget_ends(parts: DataFrame, seed: int) -> DataFrame:
    """Where each source's budget ends in each block, from ``parts(source, block, place, row, tokens, rate)``.

    A block holds the documents of a source in the order of ``place``. They
    are taken once more until the fraction of ``rate`` is used up; the last
    one taken is ``ends``, null where none is.
    """
    group = Window.partitionBy("source", "block")
    running = group.orderBy("place", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = parts.withColumns({"passed": F.sum("tokens").over(running), "held": F.sum("tokens").over(group)})
    # One number from 0 up to 1 for each source and block decides about the document at which the budget ends.
    offset = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "block"), F.lit(1 << 30)) / (1 << 30)
    within = F.col("passed") - F.col("tokens") * offset < (F.col("rate") - F.floor("rate")) * F.col("held")
    return counted.groupBy("source", "block").agg(F.max(F.when(within, F.struct("place", "row"))).alias("ends"), F.first("rate").alias("rate"))


def mixed_sources(
    docs: DataFrame,
    source: str = "source",
    max_repeats: float = MAX_REPEATS,
    min_entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = SEED,
) -> DataFrame:
    """Repeat rows of ``docs(doc_id, text, <source>, ...)`` so that sources get their target weights.

    Returns all columns of ``docs`` with ``tokens`` (words of the text),
    ``repeat`` (0 for a document's first appearance), ``block``, the part of
    the mixture that the row belongs to, and ``place``, by which the rows of a
    block are ordered; columns of these names are replaced. Every input row
    appears at least once. Rows without a source are one source of their own.
    Null or empty texts have no tokens and appear once.

    Only keys, sources and token counts are shuffled. Texts meet the small
    table of budget ends where they are read, unless that table has outgrown
    a broadcast.
    """
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("tokens", "repeat", "block", "place")]
    tokens = F.coalesce(F.regexp_count("row.text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = keyed(docs, "mixture-rows").select(F.struct("*").alias("row"), F.col(ROW_KEY).alias("key"))
    rows = rows.select("row", "key", F.col(f"row.`{source}`").alias("source"))
    counted = materialize(rows.select("key", "source", tokens.alias("tokens")), "mixture-tokens")
    shares = source_shares(counted)
    exponent = fitted_exponent(shares, max_repeats, min_entropy)
    total, top = shares.agg(F.sum("source_tokens"), F.max("log_share")).first()
    blocks = max(1, math.ceil((total or 0) / block_tokens))
    rates = shares.select(F.col("source").alias("rated"), F.exp((exponent - 1) * (F.col("log_share") - (top or 0.0))).alias("rate"))

    block = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(blocks)).cast("int")
    place = F.xxhash64(F.lit(seed + 1), "key")
    parts = counted.where("tokens > 0").join(rates, F.col("source").eqNullSafe(F.col("rated")))
    ends = _budget_ends(parts.select("source", block.alias("block"), place.alias("place"), F.col("key").alias("row"), "tokens", "rate"), seed)
    ends = materialize(ends.select(F.col("source").alias("ended"), F.col("block").alias("ended_block"), "ends", "rate"), "mixture-ends")

    dealt = rows.select("row", "key", "source", tokens.alias("tokens"), block.alias("block"), place.alias("place"))
    dealt = dealt.join(ends, F.col("source").eqNullSafe(F.col("ended")) & (F.col("block") == F.col("ended_block")), "left")
    within = F.coalesce(F.struct(F.col("place"), F.col("key").alias("row")) <= F.col("ends"), F.lit(False))
    last = F.when(F.col("tokens") > 0, F.floor("rate") - F.when(within, 0).otherwise(1))
    repeats = F.sequence(F.lit(0), F.greatest(F.coalesce(last, F.lit(0)), F.lit(0)).cast("int"))
    repeated = dealt.select("row", "tokens", "block", "place", F.explode(repeats).alias("repeat"))
    return repeated.select(*columns, "tokens", "repeat", F.pmod(F.col("block") + F.col("repeat"), F.lit(blocks)).cast("int").alias("block"), "place")
