"""Sorting, display text, bands, markers and sketches, checked by brute force in Python."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from pricescope.operators import stores
from pricescope.plans import diagnostics, exports, price_lists, store_map
from tests.conftest import scale_dir


def exact_round(x, n):
    q = Decimal(x).copy_abs().quantize(Decimal(1).scaleb(-n), rounding=ROUND_HALF_UP)
    return -float(q) if x < 0 else float(q)


def exact_text(x, n):
    q = Decimal(x).copy_abs().quantize(Decimal(1).scaleb(-n), rounding=ROUND_HALF_UP)
    return ("-" if x < 0 else "") + f"{q:.{n}f}"


def trim(text):
    return text[:-2] if text.endswith(".0") else text


@pytest.fixture(scope="module")
def price_list(spark):
    return price_lists.store_price_list(spark, scale_dir("odd")).collect()


@pytest.mark.parametrize("by", ["price", "diff"])
@pytest.mark.parametrize("direction", ["asc", "desc"])
def test_sort_items_matches_python_sort(spark, price_list, by, direction):
    def key(r):
        v = r["price"] if by == "price" else (r["price_diff_pct"] if r["price_diff_pct"] is not None else 0.0)
        return v

    expected = {}
    for store in {r["store_code"] for r in price_list}:
        rows = [r for r in price_list if r["store_code"] == store]
        rows.sort(key=lambda r: (r["itemcode"], r["price"]))
        rows.sort(key=key, reverse=(direction == "desc"))
        for i, r in enumerate(rows, 1):
            expected[(store, i)] = (r["itemcode"], r["price"])
    got = price_lists.sort_items(spark, scale_dir("odd"), by, direction).collect()
    assert {(r["store_code"], r["position"]): (r["itemcode"], r["price"]) for r in got} == expected


def test_price_report_text_matches_python(spark, price_list):
    got = price_lists.price_report(spark, scale_dir("odd")).collect()
    assert len(got) == len(price_list)

    def money(x):
        return "-" if x is None or x == 0 else exact_text(x, 2)

    def gap(x):
        if x is None:
            return "-"
        if x == 0:
            return "0.0"
        return ("-" if x < 0 else "+") + exact_text(abs(x), 1)

    expected = sorted(
        (money(r["price"]), money(r["average_price"]), gap(r["price_diff_pct"]),
         "lower" if r["price_diff_pct"] is not None and r["price_diff_pct"] < -3
         else "higher" if r["price_diff_pct"] is not None and r["price_diff_pct"] > 3 else "neutral",
         r["itemname"] if r["itemname"] else "-")
        for r in price_list
    )
    assert sorted((r["price_text"], r["average_text"], r["diff_text"], r["band"], r["name_text"]) for r in got) == expected


def test_store_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-8.0, -3.0, 3.0, 3.04, 8.0, 8.01, None]], "average_price_diff double").withColumn(
        "store_code", F.lit("s")
    )
    got = [(r["band"], r["color"]) for r in stores.band_stores(df).collect()]
    assert got == [
        ("dark_green", "#006400"), ("light_green", "#32CD32"), ("yellow", "#FFFF00"), ("orange", "#FF8C00"),
        ("orange", "#FF8C00"), ("red", "#FF0000"), (None, None),
    ]


def test_store_report_matches_python(spark):
    tables = scale_dir("odd")
    index = {r["store_code"]: r for r in store_map.filter_stores(spark, tables, max_diff=None).collect()}
    logos = {r["store_code"]: r["logo"] for r in store_map.resolve_chains(spark, tables).collect()}
    got = {r["store_code"]: r for r in store_map.store_report(spark, tables).collect()}
    assert got.keys() == index.keys()
    for code, row in got.items():
        x = index[code]["average_price_diff"]
        r = 0.0 if x is None else exact_round(x, 1)
        band = ("dark_green" if r <= -8 else "light_green" if r <= -3 else "neutral" if r <= 3 else "orange" if r <= 8 else "higher")
        sign = "-" if r < 0 else "+" if band in ("orange", "higher") else ""
        assert row["detail_band"] == band
        assert row["score_text"] == sign + trim(exact_text(abs(r), 1)) + "%"
        assert row["logo"] == logos[code]


def test_store_report_edge_values(spark):
    df = spark.createDataFrame([("a", 3.04), ("b", 3.05), ("c", -2.96), ("d", None)], "store_code string, average_price_diff double")
    logos = spark.createDataFrame([], "store_code string, logo string")
    got = {r["store_code"]: (r["detail_band"], r["score_text"]) for r in stores.store_report(df, logos).collect()}
    assert got == {"a": ("neutral", "3%"), "b": ("neutral", "3%"), "c": ("light_green", "-3%"), "d": ("neutral", "0%")}


def test_map_markers_match_python(spark):
    tables = scale_dir("odd")
    features = {r["store_code"]: r for r in exports.scores_to_geojson(spark, tables, report_dropped=False).collect()}
    shown = {r["store_code"] for r in store_map.filter_stores(spark, tables).collect()}
    got = {r["store_code"]: r for r in exports.map_markers(spark, tables).collect()}
    assert got.keys() == features.keys() & shown
    for code, row in got.items():
        x = features[code]["average_price_diff"]
        r = exact_round(x, 1)
        sign = "-" if r < 0 else "+" if r > 0 else ""
        assert row["label"] == sign + trim(exact_text(abs(r), 1)) + "%"
        assert (row["latitude"], row["longitude"]) == (features[code]["latitude"], features[code]["longitude"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_store_counts_within_five_percent(spark, scale):
    tables = scale_dir(scale)
    exact = {r["itemcode"]: r["store_count"] for r in diagnostics.index_parts(spark, tables).totals.collect()}
    approx = {r["itemcode"]: r["approx_store_count"] for r in diagnostics.approx_store_counts(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    (profile,) = diagnostics.coverage_profile(spark, tables).collect()
    (estimate,) = diagnostics.approx_coverage_profile(spark, tables).collect()
    assert estimate["total_items"] == profile["total_items"]
    for c in ("items_5_plus", "items_3_plus", "max_stores"):
        assert abs(estimate[c] - profile[c]) <= 0.05 * profile[c]


def test_resolve_chains_precedence(spark):
    lookup = spark.createDataFrame([(1, "Mart", "first"), (2, "Big Mart", "second")], "priority int, pattern string, value string")
    names = spark.createDataFrame(
        [("a", "Big Mart"), ("b", "Big Mart East"), ("c", "mart"), ("d", None), ("e", "")], "store_code string, chainname string"
    )
    got = {r["store_code"]: (r["logo"], r["match_kind"]) for r in stores.resolve_chains(names, lookup, "dflt").collect()}
    assert got == {
        "a": ("second", "exact"), "b": ("first", "contains"), "c": ("dflt", "default"), "d": ("dflt", "default"), "e": ("dflt", "default")
    }


def test_cluster_counts_add_up_per_zoom(spark):
    tables = scale_dir("sf0.01")
    located = stores.valid_coordinates(store_map.scores(spark, tables), True)
    n = located.count()
    per_zoom = {r["zoom"]: r["n"] for r in store_map.cluster_stores(spark, tables).groupBy("zoom").agg(F.sum("store_count").alias("n")).collect()}
    assert per_zoom == {6: n, 10: n, 14: n, 15: n}


def test_cluster_means(spark):
    from pricescope.operators.geo import cluster_stores

    rows = [("a", 31.0, 34.8, -10.0), ("b", 31.0, 34.8, 2.0), ("c", 31.0, 34.8, None), ("d", 20.0, 10.0, None)]
    df = spark.createDataFrame(rows, "store_code string, latitude double, longitude double, average_price_diff double")
    got = {(r["store_count"], r["mean_diff"], r["band"]) for r in cluster_stores(df, zooms=[6]).collect()}
    assert got == {(3, -4.0, "light_green"), (1, 0.0, "yellow")}


def test_score_change_between_two_dates(spark):
    from pricescope.operators.index import store_index_by_date

    # Made-up prices on two dates: store c is scored only on the later one.
    import datetime as dt
    from decimal import Decimal

    from pricescope.schemas import PRICE_SNAPSHOTS, PRODUCT_CATALOG, STORE_DIRECTORY

    d0, d1 = dt.date(2025, 12, 1), dt.date(2026, 1, 1)
    ts = dt.datetime(2026, 1, 1)
    rows = [("a", 1, "10", d0, ts), ("b", 1, "30", d0, ts), ("a", 1, "12", d1, ts), ("b", 1, "8", d1, ts), ("c", 1, "10", d1, ts)]
    prices = spark.createDataFrame([(s, i, Decimal(p), d, t) for s, i, p, d, t in rows], PRICE_SNAPSHOTS)
    dims = spark.createDataFrame([(c, c, "C", "s", 1, None, None, None, 1.0, 1.0) for c in "abc"], STORE_DIRECTORY)
    catalog = spark.createDataFrame([(1, "x", None, None, None)], PRODUCT_CATALOG)
    history = store_index_by_date(prices, dims, catalog, more_than=1)
    got = {r["store_code"]: r for r in stores.score_change(history, d0, d1).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["previous_diff"] == -50.0 and got["a"]["current_diff"] == 20.0 and got["a"]["change"] == 70.0
    assert got["b"]["previous_count"] == 1 and got["b"]["current_count"] == 1


def test_find_store_by_map_id(spark):
    rows = [("s1", 0, 1.0), ("s2", None, 2.0), ("s3", 7, 3.0), ("s0", 7, 4.0)]
    df = spark.createDataFrame(rows, "store_code string, storeid long, average_price_diff double")
    assert [r["store_code"] for r in stores.find_store(df, "s1").collect()] == ["s1"]
    assert [r["store_code"] for r in stores.find_store(df, "s2").collect()] == ["s2"]
    assert [r["store_code"] for r in stores.find_store(df, "7").collect()] == ["s0"]
    assert stores.find_store(df, "0").count() == 0


def test_store_estimates_are_exact_until_stores_are_many(spark):
    """Sketches hold single stores until they are many, so they stay small. All rows are made up."""
    from types import SimpleNamespace

    from pricescope.operators.profiling import approx_coverage_profile, approx_store_counts

    rows = spark.range(1, 21).selectExpr("id as itemcode", "explode(sequence(1, id * 50)) as n").selectExpr("itemcode", "concat('s', n) as store_code")
    parts = SimpleNamespace(eligible=rows.union(rows))
    assert {r.itemcode: r.approx_store_count for r in approx_store_counts(parts).collect()} == {i: i * 50.0 for i in range(1, 21)}
    assert approx_coverage_profile(parts).first().max_stores == 1000.0
