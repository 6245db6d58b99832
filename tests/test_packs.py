"""Pack sizes in product names. All names and prices are made up for the tests."""

from decimal import Decimal

from pricescope.operators.packs import cheaper_equivalents, pack_sizes


def test_pack_sizes(spark):
    names = [
        "Milk 1.5 ליטר", "milk  750מ\"ל  3%", "12 יח' Eggs 6 יח'", "Rice 1.2.5 ק\"ג", "Tea 250 גרם 250 גרם",
        "500 גרם", "Air 0 גרם", "Bread", "", None, "Gum 5 10 גרם",
    ]
    got = pack_sizes(spark.createDataFrame(list(enumerate(names)), "itemcode bigint, itemname string")).collect()
    assert {r.itemcode: (r.kind, r.unit, r.quantity) for r in got} == {
        0: ("milk", "l", 1.5),
        1: ("milk 3%", "l", 0.75),
        2: ("12 יח' eggs", "piece", 6.0),
        3: ("rice 1.", "kg", 2.5),
        4: ("tea 250 גרם", "kg", 0.25),
        10: ("gum 5", "kg", 0.01),
    }


def test_cheapest_of_a_kind(spark):
    names = spark.createDataFrame([(1, "Tea 1 ק\"ג"), (2, "tea 500 גרם"), (3, "TEA 250 גרם"), (4, "tea 1 ליטר"), (5, "tea 9 גרם")], "itemcode bigint, itemname string")
    rows = [(1, "8.00"), (1, "12.00"), (2, "4.00"), (3, "2.00"), (4, "1.00"), (6, "1.00")]
    prices = spark.createDataFrame([(code, Decimal(p)) for code, p in rows], "itemcode bigint, itemprice decimal(12,2)")
    got = {r.itemcode: (r.unit_price, r.price_ratio, r.cheapest_item) for r in cheaper_equivalents(prices, names).collect()}
    assert got == {1: (10.0, 1.25, 2), 2: (8.0, 1.0, 2), 3: (8.0, 1.0, 2), 4: (1.0, 1.0, 4)}
