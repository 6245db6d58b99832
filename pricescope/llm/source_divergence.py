"""How far the vocabularies of sources are apart, language by language.

Every source of a language is compared with every other one, and with the
language as a whole, term by term. The value of a term is the triangular
discrimination (p - q)^2 / (p + q) of its smoothed shares in the two, in whole
billionths, so that results are exact and the same on every run.

1. One pass over the texts splits, encodes and counts words with Arrow's
   compute functions. Each task adds up its own counts before they are shuffled.
2. Terms that stand in enough documents of a language are kept.
3. The kept counts are dealt into shards by term. A shard is a small dense
   table of terms by sources, and gives its part of every pair's sum and its own
   best terms. Shards grow in number, not in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.session import materialize

# Whatever is not an ASCII letter or a character beyond ASCII stands between terms.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 10
TOP_TERMS = 10
SHARE_UNITS = 1_000_000_000
SMOOTHING = 2

# Texts are counted a few megabytes at a time, and a task hands on its counts when it holds this many.
SLICE_BYTES = 4 << 20
HELD_COUNTS = 1 << 20
# Cells (terms times sources) of a shard. It holds as many terms as sources at least, so that its sums
# for the pairs of sources are no more than what it has read.
SHARD_CELLS = 1 << 18

_GROUP = ["lang", "source", "term"]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``SLICE_BYTES`` of text; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        limit = (ends[at - 1] if at else 0) + SLICE_BYTES
        to = max(at + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def _term_counts(rows: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term by language and source."""
    split = pc.split_pattern_regex(pc.ascii_lower(rows.column("text")), pattern=BETWEEN_TERMS)
    terms, row = pc.list_flatten(split), pc.list_parent_indices(split)
    encoded = terms.dictionary_encode()
    by_row = pa.table({"row": row, "code": encoded.indices}).group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    group = pa.table({"lang": rows.column("lang"), "source": rows.column("source")})
    named = pa.StructArray.from_arrays([group["lang"].combine_chunks(), group["source"].combine_chunks()], ["lang", "source"])
    names = {}
    numbers = pa.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in named.to_pylist()], pa.int32())
    by_group = pa.table({"group": numbers.take(by_row["row"]), "code": by_row["code"], "n": by_row["count_all"]})
    by_group = by_group.group_by(["group", "code"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    langs, sources = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
    table = pa.table(
        {
            "lang": langs.take(by_group["group"]), "source": sources.take(by_group["group"]),
            "term": encoded.dictionary.take(by_group["code"]), "n": by_group["n_sum"], "docs": by_group["n_count"],
        }
    )
    # Text that begins or ends between terms leaves an empty piece there.
    return table.filter(pc.not_equal(table["term"], ""))


def _added_up(tables: list[pa.Table]) -> pa.Table:
    added = pa.concat_tables(tables).group_by(_GROUP, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return added.select([*_GROUP, "n_sum", "docs_sum"]).rename_columns([*_GROUP, "n", "docs"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        for rows in _slices(batch):
            held.append(_term_counts(rows))
            if sum(t.num_rows for t in held) > HELD_COUNTS:
                held = [_added_up(held)]
                if held[0].num_rows > HELD_COUNTS // 2:
                    yield from held.pop().to_batches(max_chunksize=1 << 16)
    if held:
        yield from _added_up(held).to_batches(max_chunksize=1 << 16)


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(SHARE_UNITS * counts / totals)``, exactly, by long division in steps of a thousand."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digit
    return share + 1


def _discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compared(top_terms: int):
    """Sums of a shard for each pair of sources, and the best terms of each source."""

    def run(counts: pa.Table, groups: pa.Table) -> pa.Table:
        sources, totals = groups["source"].to_pylist(), groups["total"].to_numpy()
        lang, lang_total = groups["lang"][0].as_py(), groups["lang_total"][0].as_py()
        found = {"source": [], "part": [], "item": [], "value": []}

        def add(source: str, part: str, items: list, values: np.ndarray) -> None:
            found["source"] += [source] * len(items)
            found["part"] += [part] * len(items)
            found["item"] += items
            found["value"] += values.tolist()

        encoded = counts["term"].combine_chunks().dictionary_encode()
        terms = encoded.dictionary.to_pylist()
        matrix = np.zeros((len(sources), len(terms)), np.int64)
        place = {source: i for i, source in enumerate(sources)}
        matrix[[place[s] for s in counts["source"].to_pylist()], encoded.indices.to_numpy()] = counts["n"].to_numpy()
        shares = _shares(matrix + SMOOTHING, totals[:, None])
        whole = _shares(matrix.sum(axis=0) + SMOOTHING, np.int64(lang_total)) if terms else np.zeros(0, np.int64)
        for i, source in enumerate(sources):
            sums = np.array([_discrimination(shares[i], other).sum() for other in shares], np.int64)
            add(source, "pair", sources[:i] + sources[i + 1 :], np.delete(sums, i))
            own = np.flatnonzero((matrix[i] > 0) & (shares[i] > whole))
            values = _discrimination(shares[i][own], whole[own])
            best = sorted(range(len(own)), key=lambda k: (-values[k], terms[own[k]].encode("utf-8")))[:top_terms]
            add(source, "term", [terms[own[k]] for k in best], values[best])
        return pa.table({"lang": pa.array([lang] * len(found["source"]), pa.string()), **found}).cast(
            pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])
        )

    return run


def source_divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language of ``docs(text, lang, source)``; other columns are ignored.

    Terms are runs of ASCII letters and characters beyond ASCII, lower-cased in
    A-Z. A language keeps the terms that stand in at least ``min_docs`` of its
    documents. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``:

    - part ``pair``: for each other source of the language, the sum over all
      kept terms. A source without kept terms is compared too, and in a
      language without any the sums are 0.
    - part ``term``: the ``top_terms`` terms by which the source stands out most
      from its language.

    Values fall with the rank, equal ones are in the order of their items. A
    null text, language or source counts as empty text. Repeated rows count as
    often as they occur. A table without rows gives none.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = rows.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    counted = materialize(counted.groupBy(*_GROUP).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("in_docs")).where(F.col("in_docs") >= min_docs)
    kept = materialize(counted.join(kept.select("lang", "term"), ["lang", "term"], "left_semi").drop("docs"), "term-counts-kept")

    # Totals of every source and language, those without a kept term included.
    sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_n"))
    found = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = rows.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(sizes, "lang", "left")
    none = F.lit(0).cast("long")
    smooth = SMOOTHING * F.coalesce("n_terms", none)
    groups = groups.select(
        "lang", "source", F.coalesce("n_terms", none).alias("n_terms"), (F.coalesce("n", none) + smooth).alias("total"),
        (F.coalesce("lang_n", none) + smooth).alias("lang_total"),
    )
    groups = materialize(groups, "term-groups")
    shard_terms = F.greatest(F.lit(SHARD_CELLS) / F.count("*"), F.count("*"))
    shards = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.max("n_terms") / shard_terms)).cast("int").alias("shards"))
    shards = materialize(shards, "term-shards")

    dealt = kept.join(shards, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int")).drop("shards")
    sides = groups.join(shards, "lang").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).drop("shards")
    schema = "lang string, source string, part string, item string, value long"
    compared = dealt.groupBy("lang", "shard").cogroup(sides.groupBy("lang", "shard")).applyInArrow(_compared(top_terms), schema)
    merged = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = merged.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
