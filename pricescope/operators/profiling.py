"""Diagnostics of a snapshot: sizes, coverage, funnel counts and samples.

These answer "is this snapshot fit to publish?" before the index runs. All of
them are aggregates over the same intermediates as the index; when several
counts come from one intermediate the plan reuses its shuffle instead of
scanning the price table again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.operators.index import IndexParts, average_price, catalogued, pair_gaps, popular_products

def latest_snapshot(prices: DataFrame) -> DataFrame:
    """One row: the greatest non-null ``upload_date`` (NULL for an empty or undated table)."""
    return prices.agg(F.max("upload_date").alias("latest_date"))


def _positions(df: DataFrame, order: Sequence, n: int) -> DataFrame:
    """Keep the first ``n`` rows in ``order`` and number them 1..n.

    The limit runs first as a top-k, so the numbering window sees at most
    ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_snapshots(prices: DataFrame, n: int = 10) -> DataFrame:
    """Row counts of the newest ``n`` upload dates, NULL date first."""
    counts = prices.groupBy("upload_date").agg(F.count(F.lit(1)).alias("record_count"))
    ranked = _positions(counts, [F.col("upload_date").desc_nulls_first()], n)
    return ranked.select("position", "upload_date", "record_count")


def top_chains(stores: DataFrame, n: int = 10) -> DataFrame:
    """Chains with the most directory rows; NULL is a group, ties by name with NULL last."""
    counts = stores.groupBy("chainname").agg(F.count(F.lit(1)).alias("store_count"))
    order = [F.col("store_count").desc(), F.col("chainname").asc_nulls_last()]
    return _positions(counts, order, n).select("position", "chainname", "store_count")


def coverage_profile(parts: IndexParts, thresholds: tuple[int, int] = (5, 3)) -> DataFrame:
    """One row: products sold, products in at least each threshold of stores, widest reach."""
    high, low = thresholds
    sc = F.col("store_count")
    return parts.totals.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count(F.when(sc >= high, 1)).alias(f"items_{high}_plus"),
        F.count(F.when(sc >= low, 1)).alias(f"items_{low}_plus"),
        F.max(sc).alias("max_stores"),
    )


def approx_store_counts(parts: IndexParts, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct eligible stores per product from HyperLogLog sketches.

    Each task merges its rows into one sketch per product before the shuffle,
    so a hot store or product costs no more than any other. A sketch holds no
    more than the stores it has seen until they are many, and a task works on
    few of them at once, so memory does not grow with the number of products.
    With a relative standard deviation of 1%, a 5% error is five deviations away.
    """
    precision = math.ceil(2 * math.log2(1.04 / rsd))
    # Hashes, because a sketch leaves out empty text.
    sketch = F.hll_sketch_agg(F.xxhash64("store_code"), precision)
    return (
        parts.eligible.filter(F.col("itemcode").isNotNull())
        .groupBy("itemcode")
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_store_count"))
    )


def approx_coverage_profile(parts: IndexParts, rsd: float = 0.01, thresholds: tuple[int, int] = (5, 3)) -> DataFrame:
    """The coverage profile from sketch estimates; the number of products stays exact."""
    high, low = thresholds
    est = F.col("approx_store_count")
    return approx_store_counts(parts, rsd).agg(
        F.count(F.lit(1)).cast("double").alias("total_items"),
        F.count(F.when(est >= high, 1)).cast("double").alias(f"items_{high}_plus"),
        F.count(F.when(est >= low, 1)).cast("double").alias(f"items_{low}_plus"),
        F.max(est).alias("max_stores"),
    )


def _count_row(df: DataFrame, name: str, name_col: str = "table_name") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count")


def table_counts(stores: DataFrame, catalog: DataFrame, parts: IndexParts) -> DataFrame:
    """Row counts of the two dimension tables and the two derived tables."""
    return (
        _count_row(stores, "store_directory")
        .unionByName(_count_row(catalog, "product_catalog"))
        .unionByName(_count_row(parts.averages, "popular_item_averages"))
        .unionByName(_count_row(parts.scores, "store_price_index"))
    )


def index_funnel(parts: IndexParts) -> DataFrame:
    """Rows surviving each stage of the index, seven rows even for an empty snapshot.

    Every count is an aggregate without grouping, so an empty stage yields 0.
    """
    eligible_rows = getattr(parts, "eligible_rows", None)
    if eligible_rows is None:
        eligible_rows = parts.eligible.agg(F.count(F.lit(1)).alias("n"))
    stages = [
        (1, "eligible_prices", eligible_rows),
        (2, "popular", parts.popular.agg(F.count(F.lit(1)).alias("n"))),
        (3, "catalogued", parts.catalogued.agg(F.count(F.lit(1)).alias("n"))),
        (4, "averaged", parts.averages.agg(F.count("average_price").alias("n"))),
        (5, "gaps", parts.gaps.agg(F.coalesce(F.sum("gap_rows"), F.lit(0)).alias("n"))),
        (6, "scored_stores", parts.scores.agg(F.count(F.lit(1)).alias("n"))),
        (
            7,
            "popular_item_count_sum",
            parts.scores.agg(F.coalesce(F.sum("popular_item_count"), F.lit(0)).alias("n")),
        ),
    ]
    out = None
    for step, stage, counted in stages:
        row = counted.select(
            F.lit(step).cast("int").alias("step"),
            F.lit(stage).alias("stage"),
            F.col("n").cast("long").alias("row_count"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def snapshot_health_check(
    prices: DataFrame, stores: DataFrame, catalog: DataFrame, parts: IndexParts, low_more_than: int = 5
) -> DataFrame:
    """One row of sizes, popularity at two thresholds and gap rows at the lower one.

    Both thresholds are filters over the same per-product totals, so one pass
    over the snapshot serves both.
    """
    low_popular = popular_products(parts.totals, low_more_than)
    low_averages = catalogued(low_popular, parts.catalog).select(
        "itemcode", average_price(F.col("price_sum"), F.col("price_rows")).alias("average_price")
    )
    low_gaps = pair_gaps(parts.pairs, low_averages)
    d = parts.snapshot_date
    metrics = [
        ("snapshot_rows", prices.filter(F.col("upload_date") == F.lit(d)).agg(F.count(F.lit(1)).alias("v"))),
        ("store_rows", stores.agg(F.count(F.lit(1)).alias("v"))),
        ("catalog_rows", catalog.agg(F.count(F.lit(1)).alias("v"))),
        (f"popular_{parts.more_than}", parts.popular.agg(F.count(F.lit(1)).alias("v"))),
        (f"popular_{low_more_than}", low_popular.agg(F.count(F.lit(1)).alias("v"))),
        (f"gap_rows_{low_more_than}", low_gaps.agg(F.coalesce(F.sum("gap_rows"), F.lit(0)).alias("v"))),
        ("max_stores", parts.totals.agg(F.max("store_count").alias("v"))),
    ]
    # Each metric is a one-row aggregate; a union of (metric, value) rows and
    # one conditional aggregate line them up into a single row.
    values = None
    for name, piece in metrics:
        row = piece.select(F.lit(name).alias("metric"), F.col("v").cast("long").alias("v"))
        values = row if values is None else values.unionByName(row)
    return values.agg(
        F.lit(d).alias("snapshot_date"),
        *[F.max(F.when(F.col("metric") == name, F.col("v"))).alias(name) for name, _ in metrics],
    )


def sample_located_stores(index: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` scored stores by code whose coordinates are both present."""
    located = index.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.orderBy("store_code").limit(n).select(
        "store_code",
        "store_name",
        "chainname",
        "city",
        "latitude",
        "longitude",
        "average_price_diff",
        "popular_item_count",
    )


def pipeline_funnel(prices: DataFrame, stores: DataFrame, catalog: DataFrame, upload_date=None, more_than: int = 10) -> DataFrame:
    """The index funnel straight from the three tables."""
    return index_funnel(IndexParts(prices, stores, catalog, upload_date, more_than))
