"""Hard negatives against a plain search over all pairs. All vectors are made up for the test."""

import math
import random

import pytest

from pricescope.llm.hard_negatives import hard_negatives


def plainly(rows, positives=5, negatives=3):
    valid = []
    for vec_id, vector, label, is_anchor in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            valid.append((vec_id, [math.floor(256 * x) for x in vector], label, is_anchor))
    found = []
    for a, (anchor_id, anchor, label, is_anchor) in enumerate(valid):
        if not is_anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), vec_id, other) for i, (vec_id, v, other, _) in enumerate(valid) if i != a)
        for score, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            found += [(anchor_id, positive_id, rank, s[1], -score, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(found)


def clustered(n, width=6, spread=0.2):
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(n):
        vector = [round(x + rng.gauss(0, spread), 2) for x in rng.choice(centres)]
        rows.append((i, vector, rng.randrange(4), i % 9 == 0))
    return rows


ODD = [
    (900, None, 1, True), (901, [1.0] * 6, None, True), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, True), (903, [math.nan] * 6, 1, True),
    (904, [math.inf] * 6, 1, False), (None, [1.0] * 6, 1, True), (905, [0.0] * 6, 1, True), (906, [], 2, True), (907, [1.5, -2.0], 2, True),
    (908, [1e6] * 6, 3, True), (909, [-1e6] * 6, 3, False), (910, [1e6, 1e6, 1e6, 0.0, 1e5, 9e5], 2, False),
]
SCHEMA = "vec_id long, embedding array<double>, label int, is_anchor boolean"


@pytest.mark.parametrize("anchor_components", [1 << 22, 100])
def test_same_as_a_search_over_all_pairs(spark, anchor_components):
    copies = [(1000 + i, [0.5] * 6, i % 3, i % 20 == 0) for i in range(150)]
    rows = clustered(700) + ODD + copies
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), anchor_components=anchor_components)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plainly(rows)


def test_tables_without_rows_or_pairs(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, True)], SCHEMA)).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, False)], SCHEMA)).count() == 0
