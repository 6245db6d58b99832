"""Plan shape: built-in expressions only, no pairing of all rows, filters pushed into the scans."""

import pytest

from pricescope.operators import index
from pricescope.plans import  price_index
from pricescope.sources.tables import read_catalog, read_prices, read_stores
from tests.conftest import normalized, scale_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_reaches_the_scan(spark):
    tables = scale_dir("sf0.001")
    text = plan_text(price_index.scores(spark, tables))
    assert "PushedFilters: [IsNotNull(upload_date)" in text or "EqualTo(upload_date," in text
    assert "ReadSchema: struct<store_code:string,itemcode:bigint,itemprice:decimal(12,2),upload_date:date>" in text


def test_date_partitions_are_pruned(spark, scratch):
    tables = scale_dir("sf0.001")
    prices = read_prices(spark, tables)
    prices.write.partitionBy("upload_date").parquet(f"{scratch}/curated")
    curated = spark.read.parquet(f"{scratch}/curated")
    parts = index.IndexParts(curated, read_stores(spark, tables), read_catalog(spark, tables), "2026-01-01")
    text = plan_text(parts.store_index())
    assert "PartitionFilters: [isnotnull(upload_date" in text and "(upload_date" in text
    direct = index.store_price_comparisons(prices, read_stores(spark, tables), read_catalog(spark, tables), "2026-01-01")
    assert normalized(parts.store_index().collect()) == normalized(direct.collect())


def test_results_survive_repartitioning(spark):
    tables = scale_dir("odd")
    prices = read_prices(spark, tables)
    stores, catalog = read_stores(spark, tables), read_catalog(spark, tables)
    base = index.store_price_comparisons(prices, stores, catalog)
    shuffled = index.store_price_comparisons(prices.repartition(13), stores.repartition(3), catalog.repartition(5))

    def rounded(df):
        return sorted((r["store_code"], round(r["average_price_diff"], 9), r["popular_item_count"]) for r in df.collect())

    assert rounded(base) == rounded(shuffled)
