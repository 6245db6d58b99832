"""Price history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.operators import history
from pricescope.session import output_root
from pricescope.sources import publish
from pricescope.sources.tables import read_prices

PERIODS = (
    "store_code string, itemcode bigint, itemprice decimal(12,2), valid_from date, last_seen date, "
    "date_count bigint, change_pct double, is_current boolean"
)
# What a run has seen: the time of the last row received in microseconds, the number of rows, and a sum of their hashes.
_SEEN = "received_until bigint, rows bigint, hash_sum bigint"
_HASHES = 1 << 24


def _seen(prices: DataFrame) -> DataFrame:
    hashed = F.pmod(F.xxhash64(*prices.columns), F.lit(_HASHES))
    return prices.agg(
        F.coalesce(F.max(F.unix_micros("received_at")), F.lit(0)).alias("received_until"),
        F.count("*").alias("rows"),
        F.coalesce(F.sum(hashed), F.lit(0)).alias("hash_sum"),
    )


def price_periods(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """For each product in each store, from when to when it kept the same price.

    The history is kept under ``<output>/price_periods``. A later run works on
    the products and stores that rows received since then belong to, and takes
    all other periods over. It does so only if the rows received before are
    still the same ones; otherwise the history is built anew. A run that finds
    nothing new writes nothing. Each version appears once it is complete.
    """
    prices = read_prices(spark, tables_dir)
    root = f"{output_dir or output_root(spark, tables_dir)}/price_periods"
    earlier = publish.latest_run(spark, root)
    touched = None
    if earlier is not None:
        folder = publish.run_path(root, earlier)
        seen = spark.read.schema(_SEEN).parquet(f"{folder}/seen").first()
        is_new = F.coalesce(F.col("received_at") > F.timestamp_micros(F.lit(seen["received_until"])), F.lit(False))
        if _seen(prices.where(~is_new)).first() == seen:
            kept = spark.read.schema(PERIODS).parquet(f"{folder}/periods")
            new = prices.where(is_new)
            if new.isEmpty():
                return kept
            touched = new.select(*history.PAIR).distinct()

    rows = prices if touched is None else prices.join(touched, history.PAIR, "left_semi")
    periods = history.price_periods(history.daily_prices(rows))
    if touched is not None:
        periods = kept.join(touched, history.PAIR, "left_anti").unionByName(periods)
    run, folder = publish.new_run(root)
    periods.write.mode("errorifexists").parquet(f"{folder}/periods")
    _seen(prices).write.mode("errorifexists").parquet(f"{folder}/seen")
    publish.commit(spark, root, run)
    return spark.read.schema(PERIODS).parquet(f"{folder}/periods")
