"""Like-for-like price levels against a dense least-squares fit on made-up prices."""

import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricescope.operators import price_levels

SCHEMA = "store_code string, itemcode long, itemprice decimal(12,2)"


def plain_levels(rows):
    """The same fit with one dense matrix: ``{store: (group, items, level)}``."""
    prices = defaultdict(list)
    for store, item, price in rows:
        prices[store, item].append(price)
    pairs = sorted(prices)
    stores, items = sorted({s for s, _ in pairs}), sorted({i for _, i in pairs})
    matrix = np.zeros((len(pairs), len(stores) + len(items)))
    for n, (store, item) in enumerate(pairs):
        matrix[n, stores.index(store)] = 1
        matrix[n, len(stores) + items.index(item)] = 1
    means = [math.log(float(sum(prices[p])) / len(prices[p])) for p in pairs]
    fitted = dict(zip(stores, np.linalg.lstsq(matrix, np.array(means), rcond=None)[0]))
    group = {s: s for s in stores}
    sellers = defaultdict(list)
    for store, item in pairs:
        sellers[item].append(store)
    for _ in stores:
        for near in sellers.values():
            group.update(dict.fromkeys(near, min(group[s] for s in near)))
    typical = {g: np.mean([fitted[s] for s in stores if group[s] == g]) for g in group.values()}
    return {s: (group[s], sum(p[0] == s for p in pairs), 100 * math.exp(fitted[s] - typical[group[s]])) for s in stores}


def assert_levels(found, expected):
    found = {r["store_code"]: (r["group_store"], r["item_count"], r["price_level"]) for r in found.collect()}
    assert {s: v[:2] for s, v in found.items()} == {s: v[:2] for s, v in expected.items()}
    for store, (_, _, level) in expected.items():
        assert found[store][2] == pytest.approx(level, rel=1e-6)


def test_levels_equal_a_dense_fit(spark):
    random.seed(5)
    rows = [
        (f"s{s:02d}", i, Decimal(random.randrange(100, 9000)) / 100)
        for s in range(12) for i in range(30) if random.random() < 0.3 for _ in range(random.choice((1, 1, 3)))
    ]
    # A group of its own, and a store whose only product nobody else sells.
    rows += [("z1", 100, Decimal("4.00")), ("z2", 100, Decimal("9.00")), ("z3", 101, Decimal("5.00"))]
    assert_levels(price_levels.like_for_like_index(spark.createDataFrame(rows, SCHEMA)), plain_levels(rows))


def test_stores_linked_in_a_chain(spark):
    """Each store shares one product with the next: the slowest case for both the groups and the fit."""
    random.seed(6)
    rows = [(f"s{s:02d}", s + k, Decimal(random.randrange(100, 900)) / 100) for s in range(8) for k in (0, 1)]
    assert_levels(price_levels.like_for_like_index(spark.createDataFrame(rows, SCHEMA)), plain_levels(rows))


def test_assortment_does_not_count(spark):
    """Store b sells dear products only, one of them very dear, and each a tenth below store a."""
    rows = [("a", i, Decimal(10 * i**3)) for i in range(1, 9)] + [("b", i, Decimal(9 * i**3)) for i in range(5, 9)]
    levels = {r["store_code"]: r["price_level"] for r in price_levels.like_for_like_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert levels["b"] / levels["a"] == pytest.approx(0.9, rel=1e-6)


def test_pairs_stay_in_place_when_joined(spark):
    """Only the other side of a join moves, also when it is too large to be sent to every task. All rows are made up."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    pairs = price_levels.PlacedPairs.of(spark.range(500).selectExpr("concat('s', id % 7) store_code", "id % 90 itemcode", "id / 9D log_price"))
    try:
        for copy, column in ((pairs.by_store, "store_code"), (pairs.by_item, "itemcode")):
            other = spark.range(90).select(F.col("id").cast(copy.schema[column].dataType).alias(column))
            plan = copy.join(other, column)._jdf.queryExecution().executedPlan().toString()
            assert plan.count("ENSURE_REQUIREMENTS") == 1, plan
    finally:
        pairs.release()
        spark.conf.set(setting, before)


def test_no_prices(spark):
    assert price_levels.like_for_like_index(spark.createDataFrame([], SCHEMA)).collect() == []
