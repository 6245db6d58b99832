"""Comparisons of prices, dates and published files on small tables. All rows are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from pricescope.operators.inflation import price_inflation_index
from pricescope.plans import price_index, price_lists, store_map
from pricescope.schemas import PRICE_SNAPSHOTS, PRODUCT_CATALOG, STORE_DIRECTORY

MARCH, APRIL, MAY = (dt.date(2025, m, 1) for m in (3, 4, 5))


def tables(spark, folder, prices, stores, items=range(1, 9)):
    """Price rows ``(store, item, price, date, received)``, stores ``{code: (chain, latitude)}`` and catalogued items."""
    rows = [(s, i, Decimal(str(p)), day, seen) for s, i, p, day, seen in prices]
    spark.createDataFrame(rows, PRICE_SNAPSHOTS).write.mode("append").parquet(f"{folder}/price_snapshots.parquet")
    directory = [(code, code, chain, "sub", 1, "a", "c", "z", lat, 34.0) for code, (chain, lat) in stores.items()]
    spark.createDataFrame(directory, STORE_DIRECTORY).write.mode("ignore").parquet(f"{folder}/store_directory.parquet")
    names = [(i, f"item {i}", None, None, None) for i in items]
    spark.createDataFrame(names, PRODUCT_CATALOG).write.mode("ignore").parquet(f"{folder}/product_catalog.parquet")
    return folder


STORES = {f"s{i:02}": (f"chain{i % 3}", 32.0 + i / 100) for i in range(12)}


def list_of(day, seen, factor=1.0):
    return [(s, 1, round(factor * (10 + k), 2), day, seen) for k, s in enumerate(STORES)]


def test_late_rows_rescore_their_dates_only(spark, scratch):
    on_time = [dt.datetime(d.year, d.month, 1, 5) for d in (MARCH, APRIL, MAY)]
    folder = tables(spark, f"{scratch}/in", [r for d, seen in zip((MARCH, APRIL, MAY), on_time) for r in list_of(d, seen)], STORES)
    out = f"{scratch}/out"
    first = price_index.refresh_late_snapshots(spark, folder, output_dir=out).collect()
    assert {r.upload_date for r in first} == {MAY} and all(r.previous_diff is None for r in first)

    late = dt.datetime(2025, 5, 9)
    tables(spark, folder, [("s00", 1, 500, MARCH, late), (None, 1, 5, None, late)], STORES)
    history = {(r.upload_date, r.store_code): r.average_price_diff for r in price_index.store_price_index_history(spark, folder, output_dir=out).collect()}
    for _ in range(2):
        again = price_index.refresh_late_snapshots(spark, folder, since="2025-05-08", output_dir=out).collect()
        assert {r.upload_date for r in again} == {MARCH} and len(again) == 12
        assert all(r.current_diff == pytest.approx(history[MARCH, r.store_code]) for r in again)
        assert all(r.previous_diff == pytest.approx(history[APRIL, r.store_code]) for r in again)
    kept = price_index.kept_scores(spark, out).collect()
    assert {(r.upload_date, r.store_code): r.average_price_diff for r in kept} == pytest.approx(history)
    assert price_index.refresh_late_snapshots(spark, folder, since="2026-01-01", output_dir=out).count() == 0


def test_inflation_links_neighbouring_dates(spark):
    rows = [
        (MARCH, "a", 1, 10, 1), (MARCH, "a", 2, 1, 1), (MARCH, "b", 1, 4, 1), (APRIL, "a", 1, 40, 2), (APRIL, "a", 2, 10, 1),
        (APRIL, "b", 2, 9, 1), (MAY, "b", 1, 8, 1), (dt.date(2025, 6, 1), "b", 1, "80.01", 1), (dt.date(2025, 7, 1), "b", 1, "40.005", 1),
    ]
    rows = [(day, s, i, Decimal(str(p)), n) for day, s, i, p, n in rows]
    pairs = spark.createDataFrame(rows, "upload_date date, store_code string, itemcode long, price_sum decimal(22,3), price_rows long")
    got = [tuple(r)[1:] for r in price_inflation_index(pairs).orderBy("upload_date").collect()]
    up = 20**0.5
    assert got == [
        (None, 0, None, 100.0), (MARCH, 2, pytest.approx(100 * (up - 1)), pytest.approx(100 * up)), (APRIL, 0, None, pytest.approx(100 * up)),
        (MAY, 0, None, pytest.approx(100 * up)), (dt.date(2025, 6, 1), 1, pytest.approx(-50, abs=0.1), pytest.approx(50 * up, rel=1e-3)),
    ]


def test_two_chosen_stores(spark, scratch):
    seen = dt.datetime(2025, 3, 1)
    rows = [("s00", 1, 4, MARCH, seen), ("s00", 1, 2, MARCH, seen), ("s01", 1, 3, MARCH, seen), ("s01", 2, 3, MARCH, seen), ("s02", 1, 2, MARCH, seen), ("s00", 99, 1, MARCH, seen), ("s02", 99, 2, MARCH, seen)]
    folder = tables(spark, scratch, rows, STORES)

    def compared(**stores):
        return {r.itemcode: (r.itemname, r.price_a, r.price_b, r.diff_pct, r.cheaper) for r in price_lists.compare_stores(spark, folder, **stores).collect()}

    assert compared() == {1: ("item 1", 2.0, 3.0, 50.0, "a")}
    assert compared(store_a="s02", store_b="s00") == {1: ("item 1", 2.0, 2.0, 0.0, "same"), 99: (None, 2.0, 1.0, -50.0, "b")}
    assert compared(store_a="s00") == {1: ("item 1", 2.0, 3.0, 50.0, "a")}
    assert compared(store_b="nowhere") == {}


def test_exclusions_and_cuts(spark, scratch):
    folder = tables(spark, scratch, list_of(MARCH, dt.datetime(2025, 3, 1)), STORES)
    same = price_index.exclusion_impact(spark, folder).collect()
    assert len(same) == 12 and all(r.standard_diff == r.alternative_diff for r in same)
    fewer = price_index.exclusion_impact(spark, folder, excluded_chains=["chain1"]).collect()
    assert len(fewer) == 12 and all(r.alternative_diff is None for r in fewer)
    moved = store_map.band_cut_impact(spark, folder, new_cuts=[-8, -3, 3, 8]).collect()
    assert sum(r.store_count for r in moved) == 12 and all(r.current_band == r.new_band for r in moved)
    with pytest.raises(ValueError):
        store_map.band_cut_impact(spark, folder, new_cuts=[3, 1, 5, 8])
