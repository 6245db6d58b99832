"""Source mixtures of rows with other columns, and against a plain count. All rows are made up for the test."""

from collections import defaultdict

from pricescope.llm.mixing import mixed_sources


def test_other_columns_come_back_unchanged(spark):
    names = ["order", "held", "passed", "rate", "key", "row", "ends", "first_block", "mixed_source", "rated", "stored_row_place"]
    rows = [(i, "some words", "big" if i < 15 else "small", *[f"{name}{i}" for name in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    got = {tuple(r)[: len(docs.columns)] for r in mixed_sources(docs, block_tokens=10).collect()}
    assert got == set(rows)


def test_each_block_keeps_its_budget(spark):
    """In every block a source has its tokens times its rate, give or take one document."""
    rows = [(i, "w " * (1 + i % 9), "small" if i % 4 == 0 else "big") for i in range(2000)]
    mixed = mixed_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=1.5, block_tokens=2500).collect()
    blocks = 1 + max(r.block for r in mixed)
    assert blocks > 3
    held, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        home = (r.source, (r.block - r.repeat) % blocks)
        taken[home] += r.tokens
        held[home] += r.tokens * (r.repeat == 0)
    for (source, _), tokens in held.items():
        assert abs(taken[source, _] - tokens * (1.5 if source == "small" else 1.0)) <= 9
