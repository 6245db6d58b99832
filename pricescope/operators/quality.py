"""Data quality of the raw uploads: rejects, duplicates, late rows and gaps in the dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a price row can never enter the index, checked in this order.
QUARANTINE_REASONS = (
    "missing_store",
    "missing_item",
    "missing_date",
    "missing_price",
    "non_positive_price",
    "unknown_store",
)

# Reasons an upload is refused by the curated table, checked in this order.
LOAD_REJECT_REASONS = ("missing_store", "missing_item", "missing_date")


def missing_key_reason() -> Column:
    """The first missing part of ``(store_code, itemcode, upload_date)``, else NULL."""
    return (
        F.when(F.col("store_code").isNull(), "missing_store")
        .when(F.col("itemcode").isNull(), "missing_item")
        .when(F.col("upload_date").isNull(), "missing_date")
    )


def split_uploads(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Uploads with a complete key, and the others with their reason.

    Prices stay as uploaded, NULL and non-positive ones included, and repeated
    rows are kept: each upload counts in the market average.
    """
    reason = missing_key_reason()
    kept = prices.filter(
        F.col("store_code").isNotNull() & F.col("itemcode").isNotNull() & F.col("upload_date").isNotNull()
    )
    rejected = prices.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return kept, rejected


def price_quarantine(prices: DataFrame, stores: DataFrame) -> DataFrame:
    """Every price row the index can never use, with the first failing check.

    The directory lookup is a left join on the store code only for rows that
    passed the other checks' order; a row with several problems reports the
    first one.
    """
    known = stores.select("store_code").distinct().withColumn("_known", F.lit(True))
    flagged = prices.join(known, "store_code", "left")
    reason = (
        F.when(F.col("store_code").isNull(), "missing_store")
        .when(F.col("itemcode").isNull(), "missing_item")
        .when(F.col("upload_date").isNull(), "missing_date")
        .when(F.col("itemprice").isNull(), "missing_price")
        .when(F.col("itemprice") <= 0, "non_positive_price")
        .when(F.col("_known").isNull(), "unknown_store")
    )
    return (
        flagged.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("store_code", "itemcode", "itemprice", "upload_date", "received_at", "reason")
    )


def unknown_store_prices(prices: DataFrame, stores: DataFrame) -> DataFrame:
    """Price volume per ``(store_code, upload_date)`` from codes missing in the directory."""
    unknown = prices.filter(F.col("store_code").isNotNull()).join(
        stores.select("store_code"), "store_code", "left_anti"
    )
    return unknown.groupBy("store_code", "upload_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("itemprice") > 0, 1)).alias("positive_rows"),
    )


def uncatalogued_popular_items(popular: DataFrame, catalog: DataFrame) -> DataFrame:
    """Popular products the catalog does not list, so they get no market average."""
    return popular.join(catalog.select("itemcode"), "itemcode", "left_anti").select("itemcode", "store_count")


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Barcodes listed more than once, with the number of distinct attribute sets.

    Attribute sets are compared NULL-safely by first collapsing identical
    listings, then counting them per barcode; both steps aggregate on the map
    side before shuffling.
    """
    attrs = ["itemname", "manufacturer", "brand", "category"]
    variants = catalog.groupBy("itemcode", *attrs).agg(F.count(F.lit(1)).alias("copies"))
    return (
        variants.groupBy("itemcode")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("variant_count"))
        .filter(F.col("row_count") > 1)
    )


def duplicate_observations(prices: DataFrame) -> DataFrame:
    """``(store_code, itemcode, upload_date)`` keys uploaded more than once and their price spread.

    Identical prices of one key collapse first, so the distinct price count
    needs no second pass over the rows and a store that re-uploads its whole
    list many times adds little to the shuffle.
    """
    key = ["store_code", "itemcode", "upload_date"]
    keyed = prices.filter(
        F.col("store_code").isNotNull() & F.col("itemcode").isNotNull() & F.col("upload_date").isNotNull()
    )
    per_price = keyed.groupBy(*key, "itemprice").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_price.groupBy(*key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("itemprice").alias("distinct_prices"),
            F.min("itemprice").alias("min_price"),
            F.max("itemprice").alias("max_price"),
        )
        .filter(F.col("row_count") > 1)
    )


def late_arrivals(prices: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per snapshot date: rows, rows at least ``late_after_days`` late, and the longest delay in hours.

    Delays are measured from midnight UTC at the start of ``upload_date`` and
    computed from epoch microseconds, so the session time zone plays no part.
    """
    midnight_us = F.unix_date("upload_date").cast("long") * F.lit(86_400_000_000)
    delay_us = F.unix_micros("received_at") - midnight_us
    dated = prices.filter(F.col("upload_date").isNotNull())
    return dated.groupBy("upload_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(delay_us >= late_after_days * 86_400_000_000, 1)).alias("late_rows"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )
