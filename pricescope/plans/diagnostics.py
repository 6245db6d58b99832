"""Diagnostic and data-quality jobs run before a snapshot is published."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricescope.operators import profiling, quality
from pricescope.operators.index import POPULAR_MORE_THAN
from pricescope.plans.price_index import index_parts
from pricescope.sources.tables import read_catalog, read_prices, read_stores


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest non-null upload date of the price table, or NULL."""
    return profiling.latest_snapshot(read_prices(spark, tables_dir))


def recent_snapshots(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Row counts of the newest ``n`` upload dates, to judge whether the latest is complete."""
    return profiling.recent_snapshots(read_prices(spark, tables_dir), n)


def top_chains(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` chains with the most directory stores."""
    return profiling.top_chains(read_stores(spark, tables_dir), n)


def coverage_profile(
    spark: SparkSession, tables_dir: str, upload_date: date | str | None = None
) -> DataFrame:
    """How widely products are sold on the snapshot, to choose a popularity threshold."""
    return profiling.coverage_profile(index_parts(spark, tables_dir, upload_date))


def approx_store_counts(
    spark: SparkSession, tables_dir: str, upload_date: date | str | None = None
) -> DataFrame:
    """Sketch estimate of distinct eligible stores per product."""
    return profiling.approx_store_counts(index_parts(spark, tables_dir, upload_date))


def approx_coverage_profile(
    spark: SparkSession, tables_dir: str, upload_date: date | str | None = None
) -> DataFrame:
    """The coverage profile from sketches, for quick threshold decisions on very large inputs."""
    return profiling.approx_coverage_profile(index_parts(spark, tables_dir, upload_date))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the store and product tables and of the two derived tables."""
    parts = index_parts(spark, tables_dir).stored()
    return profiling.table_counts(read_stores(spark, tables_dir), read_catalog(spark, tables_dir), parts)


def index_funnel(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
) -> DataFrame:
    """Rows surviving each stage of the price index."""
    return profiling.index_funnel(index_parts(spark, tables_dir, upload_date, more_than).stored())


def snapshot_health_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row diagnostic of the latest snapshot; raises ``NoSnapshotError`` when none exists."""
    parts = index_parts(spark, tables_dir).stored()
    return profiling.snapshot_health_check(
        read_prices(spark, tables_dir), read_stores(spark, tables_dir), read_catalog(spark, tables_dir), parts
    )


def late_arrivals(spark: SparkSession, tables_dir: str, late_after_days: int = 3) -> DataFrame:
    """Per snapshot date, how many rows arrived late and the longest delay."""
    return quality.late_arrivals(read_prices(spark, tables_dir), late_after_days)


def unknown_store_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price volume from store codes the directory lacks, which the index drops."""
    return quality.unknown_store_prices(read_prices(spark, tables_dir), read_stores(spark, tables_dir))


def uncatalogued_popular_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular products without a market average because the catalog lacks them."""
    parts = index_parts(spark, tables_dir)
    return quality.uncatalogued_popular_items(parts.popular, read_catalog(spark, tables_dir))


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcodes listed more than once, with their number of attribute sets."""
    return quality.catalog_conflicts(read_catalog(spark, tables_dir))


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store, product and date keys uploaded more than once, with their price spread."""
    return quality.duplicate_observations(read_prices(spark, tables_dir))


def price_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows the index can never use, each with the first failing check."""
    return quality.price_quarantine(read_prices(spark, tables_dir), read_stores(spark, tables_dir))


def sample_located_stores(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few scored stores with coordinates, to inspect the export input by eye."""
    return profiling.sample_located_stores(index_parts(spark, tables_dir).store_index(), n)
