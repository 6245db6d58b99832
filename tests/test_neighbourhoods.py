"""Heat cells, savings nearby and the store search against plain versions. All stores and prices are made up for the tests."""

import json
import random
import re
from decimal import Decimal
from pathlib import Path

import pytest

from pricescope.operators.geo import price_heatmap
from pricescope.operators.stores import search_stores
from pricescope.plans import exports
from tests.conftest import scale_dir


def test_heat_layer_is_one_strict_collection(spark, scratch):
    cells = exports.price_heatmap(spark, scale_dir("sf0.001"), output_dir=scratch)
    (path,) = Path(scratch).glob("price_heatmap/run=*/geojson/shard=0/*.txt")
    features = json.loads(path.read_text(encoding="utf-8"), parse_constant=lambda name: pytest.fail(name))["features"]
    assert len(features) == cells.count() > 0
    assert set(features[0]["properties"]) == {"cell_x", "cell_y", "store_count", "heat"}


def test_store_search(spark):
    schema = "store_code string, store_name string, chainname string, subchainname string, address string, city string"
    rows = [
        ("1", "Market Nord", "Blue", None, "Long Road 5%", "Haven"),
        ("2", "market", "BLUE", "Nord", None, "haven"),
        ("3", "שָׁלוֹם", "Blue", None, "a_b", None),
        ("4", None, None, None, None, None),
    ]
    table = spark.createDataFrame(rows, schema)

    def found(term):
        return "".join(sorted(r.store_code for r in search_stores(table, term).collect()))

    assert found("nord MARKET") == found("market nord ") == "12"
    assert found("marketnord") == "" and found("5%") == "1" and found("%") == "1" and found("a_b") == "3" and found("a.b") == ""
    assert found("שלום") == "3" and found("  ") == found("") == "1234"
