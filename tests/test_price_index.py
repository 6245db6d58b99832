import datetime as dt
from decimal import Decimal

import pytest

from pricescope.operators import index
from pricescope.plans import price_index
from pricescope.schemas import PRICE_SNAPSHOTS, PRODUCT_CATALOG, STORE_DIRECTORY
from tests.conftest import  scale_dir

D = dt.date(2025, 6, 1)
TS = dt.datetime(2025, 6, 1, 8, 0, 0)


def _stores(spark, rows):
    full = [(code, f"name {code}", chain, sub, 1, "addr", "city", "1000000", 32.0, 34.8) for code, chain, sub in rows]
    return spark.createDataFrame(full, STORE_DIRECTORY)


def _prices(spark, rows):
    return spark.createDataFrame(
        [(s, i, None if p is None else Decimal(str(p)), d, TS) for s, i, p, d in rows], PRICE_SNAPSHOTS
    )


def _catalog(spark, codes):
    return spark.createDataFrame([(c, f"item {c}", None, None, None) for c in codes], PRODUCT_CATALOG)


@pytest.fixture
def worked_example(spark):
    stores = _stores(
        spark,
        [("a", "Chain A", "s"), ("b", "Chain B", "s"), ("c", "Chain C", "s"), ("x", "Yellow", "s"), ("n", "Chain N", None)],
    )
    rows = []
    for store, price in [("a", 8), ("b", 10), ("c", 12), ("x", 99), ("n", 99)]:
        rows.append((store, 1, price, D))
    for store, price in [("a", 22), ("b", 18), ("c", 0)]:
        rows.append((store, 2, price, D))
    rows += [("a", 3, 5, D), ("x", 3, 5, D), ("a", 4, 7, D), ("b", 4, 9, D)]
    return _prices(spark, rows), stores, _catalog(spark, [1, 2, 3])


def test_worked_example_scores(spark, worked_example):
    prices, stores, catalog = worked_example
    out = index.store_price_comparisons(prices, stores, catalog, D, more_than=1)
    got = {r["store_code"]: (round(r["average_price_diff"], 9), r["popular_item_count"]) for r in out.collect()}
    assert got == {"a": (-5.0, 2), "b": (-5.0, 2), "c": (20.0, 1)}


def test_popularity_is_strict_and_counts_distinct_stores(spark):
    stores = _stores(spark, [(f"s{i}", "Chain", "sub") for i in range(12)])
    rows = [(f"s{i}", 10, 5, D) for i in range(10)]
    rows += [(f"s{i}", 11, 5, D) for i in range(11)]
    rows += [(f"s{i}", 12, 5, D) for i in range(10)] + [("s0", 12, 6, D)]
    parts = index.IndexParts(_prices(spark, rows), stores, _catalog(spark, [10, 11, 12]), D, 10)
    assert {r["itemcode"] for r in parts.popular.collect()} == {11}


def test_average_counts_every_row(spark):
    stores = _stores(spark, [("a", "C", "s"), ("b", "C", "s")])
    prices = _prices(spark, [("a", 1, 10, D), ("a", 1, 10, D), ("b", 1, 40, D)])
    parts = index.IndexParts(prices, stores, _catalog(spark, [1]), D, 1)
    (row,) = parts.averages.collect()
    assert row["average_price"] == 20.0 and row["store_count"] == 2


def test_exclusions_are_exact_and_null_excludes(spark):
    stores = _stores(
        spark,
        [("y1", "Yellow", "s"), ("y2", "Yellow ", "s"), ("y3", "YELLOW", "s"), ("b1", "C", "Be"), ("n1", None, "s"), ("n2", "C", None), ("ok", "C", "s")],
    )
    kept = {r["store_code"] for r in index.eligible_stores(stores).collect()}
    assert kept == {"y2", "y3", "ok"}


def test_scaling_prices_leaves_scores_unchanged(spark):
    stores = _stores(spark, [(s, "C", "s") for s in "abcd"])
    rows = [(s, i, p, D) for i, ps in enumerate([(3, 4, 5, 6), (10, 10, 11, 12), (1, 2, 3, 4)]) for s, p in zip("abcd", ps)]
    catalog = _catalog(spark, [0, 1, 2])
    base = index.store_price_comparisons(_prices(spark, rows), stores, catalog, D, 1)
    scaled = index.store_price_comparisons(
        _prices(spark, [(s, i, p * 3, d) for s, i, p, d in rows]), stores, catalog, D, 1
    )
    a = {r["store_code"]: r["average_price_diff"] for r in base.collect()}
    b = {r["store_code"]: r["average_price_diff"] for r in scaled.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k] - b[k]) < 1e-9


def test_gaps_of_a_product_sum_to_zero(spark):
    tables = scale_dir("sf0.001")
    gaps = price_index.price_gaps(spark, tables)
    sums = gaps.groupBy("itemcode").sum("price_diff_percent").collect()
    assert sums and all(abs(r[1]) < 1e-6 for r in sums)


def test_no_snapshot_raises(spark):
    stores = _stores(spark, [("a", "C", "s")])
    prices = _prices(spark, [("a", 1, 5, None)])
    with pytest.raises(index.NoSnapshotError):
        index.store_price_comparisons(prices, stores, _catalog(spark, [1]))


def test_rerun_replaces_scores_of_the_date(spark, scratch):
    tables = scale_dir("sf0.001")
    first = price_index.store_price_index(spark, tables, output_dir=scratch).count()
    second = price_index.store_price_index(spark, tables, output_dir=scratch).count()
    assert first == second > 0


def test_empty_snapshot_funnel_is_all_zeros(spark):
    from pricescope.operators import profiling
    from pricescope.sources.tables import read_catalog, read_prices, read_stores

    tables = scale_dir("sf0.001")
    parts = index.IndexParts(read_prices(spark, tables), read_stores(spark, tables), read_catalog(spark, tables), "1999-01-01")
    for p in (parts, parts.stored()):
        rows = [(r["step"], r["row_count"]) for r in profiling.index_funnel(p).orderBy("step").collect()]
        assert rows == [(i, 0) for i in range(1, 8)]
    (profile,) = profiling.coverage_profile(parts).collect()
    assert (profile["total_items"], profile["items_5_plus"], profile["items_3_plus"], profile["max_stores"]) == (0, 0, 0, None)


def test_worked_example_funnel(spark, worked_example):
    from pricescope.operators import profiling

    prices, stores, catalog = worked_example
    parts = index.IndexParts(prices, stores, catalog, D, more_than=1).stored()
    got = {r["stage"]: r["row_count"] for r in profiling.index_funnel(parts).collect()}
    assert (got["popular"], got["catalogued"], got["averaged"], got["gaps"], got["scored_stores"]) == (3, 2, 2, 5, 3)
