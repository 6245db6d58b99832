"""Source divergences against a plain count. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricescope.llm import source_divergence
from tests.llm.plain import lower


def plainly(rows, min_docs, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    found = []
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = {o: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept) for o, q in own.items() if o != s}
            terms = {t: (p[t] - whole[t]) ** 2 // (p[t] + whole[t]) for t in kept if sources[s][t] and p[t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                best = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                found += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(best, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["the", "The", "été", "ÉTÉ", "über-all", "x1y", "naïve", "мир", "don't", "a", "zz", "qq", "end\n"]
    made = [(" ".join(rng.choices(words, weights=range(1, 14), k=rng.randrange(30))), rng.choice(["en", "fr", None]), rng.choice("abcd")) for _ in range(300)]
    odd = [(None, "en", "only null"), ("", None, None), ("12 34", "xx", "p"), ("12", "xx", "q"), ("word " * 60_000, "en", "a"), ("rare", "yy", "alone")]
    return made + odd


@pytest.mark.parametrize("small", [False, True])
def test_same_as_a_plain_count(spark, rows, small, monkeypatch):
    if small:  # Many shards; the tasks' own limits are tested below.
        monkeypatch.setattr(source_divergence, "SHARD_CELLS", 8)
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit("x"))
    got = source_divergence.source_divergences(docs, min_docs=5, top_terms=3)
    assert sorted(map(tuple, got.collect())) == plainly(rows, 5, 3)


def test_a_task_hands_on_counts_in_parts(rows, monkeypatch):
    table = pa.table({name: [r[i] or "" for r in rows] for i, name in enumerate(("text", "lang", "source"))})

    def total():
        counts = Counter()
        for batch in source_divergence._counted(iter(table.to_batches(max_chunksize=40))):
            for row in batch.to_pylist():
                counts[row["lang"], row["source"], row["term"]] += row["n"]
        return counts

    want = total()
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 100)
    monkeypatch.setattr(source_divergence, "HELD_COUNTS", 20)
    assert total() == want


def test_an_empty_table(spark):
    assert source_divergence.source_divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
