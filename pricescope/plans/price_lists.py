"""Per-store price list jobs: the list itself, search, sort, bands and the report table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricescope.functions.bands import ITEM_TOLERANCE
from pricescope.operators import comparisons, items, outliers, packs
from pricescope.operators.index import resolve_snapshot, snapshot_prices
from pricescope.plans.exports import price_list_parts
from pricescope.plans.price_index import index_parts
from pricescope.sources.tables import read_catalog, read_prices, read_stores


def store_price_list(spark: SparkSession, tables_dir: str, upload_date: date | str | None = None) -> DataFrame:
    """Every product each directory store sells on the snapshot, with attributes, average and gap."""
    return price_list_parts(spark, tables_dir, upload_date)[1]


def _list_to_sort(spark: SparkSession, tables_dir: str, by: str) -> DataFrame:
    return price_list_parts(spark, tables_dir, with_name_places=by == "name")[1]


def search_items(spark: SparkSession, tables_dir: str, term: str = "milk") -> DataFrame:
    """Priced products whose name, manufacturer, brand or category contains ``term``."""
    return items.search_items(store_price_list(spark, tables_dir), term).select(
        "store_code", "itemcode", "price", "itemname"
    )


def sort_items(spark: SparkSession, tables_dir: str, by: str = "name", direction: str = "asc") -> DataFrame:
    """Each store's price list numbered by name, price or gap."""
    return items.sort_items(_list_to_sort(spark, tables_dir, by), by, direction).select(
        "store_code", "position", "itemcode", "price", "price_diff_pct"
    )


def band_items(spark: SparkSession, tables_dir: str, tolerance: float = ITEM_TOLERANCE) -> DataFrame:
    """Each priced product marked lower, neutral or higher than its market average."""
    return items.band_items(store_price_list(spark, tables_dir), tolerance).select(
        "store_code", "itemcode", "price", "price_diff_pct", "band"
    )


def price_report(
    spark: SparkSession, tables_dir: str, term: str = "", by: str = "name", direction: str = "asc"
) -> DataFrame:
    """The seven-column comparison table of every store, as display text."""
    return items.price_report(_list_to_sort(spark, tables_dir, by), term, by, direction)


def compare_stores(
    spark: SparkSession,
    tables_dir: str,
    store_a: str | None = None,
    store_b: str | None = None,
    upload_date: date | str | None = None,
) -> DataFrame:
    """Two stores side by side, product by product; by default the two that sell the most different products."""
    prices = read_prices(spark, tables_dir)
    listed = snapshot_prices(prices, resolve_snapshot(prices, upload_date)).where("itemcode is not null")
    listed = listed.join(read_stores(spark, tables_dir).select("store_code"), "store_code", "left_semi")
    if store_a is None or store_b is None:
        others = [code for code in comparisons.widest_ranges(listed, 3) if code not in (store_a, store_b)] + [None, None]
        store_a = store_a if store_a is not None else others.pop(0)
        store_b = store_b if store_b is not None else others.pop(0)
    return comparisons.compare_stores(listed, items.catalog_attributes(read_catalog(spark, tables_dir)), store_a, store_b)


def cheaper_equivalents(
    spark: SparkSession, tables_dir: str, factor: float = outliers.FACTOR, upload_date: date | str | None = None
) -> DataFrame:
    """Popular products by price per kilogram, litre or piece, with the cheapest pack or make of the same thing.

    Prices that look like typing errors are left out.
    """
    parts = index_parts(spark, tables_dir, upload_date)
    prices = outliers.usual_prices(parts.eligible, parts.averages, factor)
    return packs.cheaper_equivalents(prices, items.catalog_attributes(read_catalog(spark, tables_dir)))
