"""Price index jobs: store scores, market averages, gaps and their histories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricescope.operators import comparisons, index, inflation, outliers, price_levels
from pricescope.operators.index import POPULAR_MORE_THAN, IndexParts
from pricescope.session import output_root
from pricescope.sources import dated, publish
from pricescope.sources.tables import read_catalog, read_prices, read_stores

# The table that ``refresh_late_snapshots`` keeps.
DATED_SCORES = T.StructType(
    [
        T.StructField("upload_date", T.DateType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("average_price_diff", T.DoubleType()),
        T.StructField("popular_item_count", T.LongType()),
    ]
)


def index_parts(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
) -> IndexParts:
    """Intermediates of the index for one snapshot, read with declared schemas."""
    return IndexParts(
        read_prices(spark, tables_dir),
        read_stores(spark, tables_dir),
        read_catalog(spark, tables_dir),
        upload_date,
        more_than,
    )


def scores(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
) -> DataFrame:
    """The store score table of one snapshot, computed but not written."""
    return index_parts(spark, tables_dir, upload_date, more_than).store_index()


def _replace_snapshot(table: DataFrame, path: str, snapshot_date: date) -> DataFrame:
    """Replace one snapshot's rows under ``path``, even by none, and read them back.

    The earlier rows stay readable until the new ones are complete.
    """
    spark, column = table.sparkSession, "snapshot_date"
    dated_rows = table.withColumn(column, F.lit(snapshot_date))
    dated.replace_dates(dated_rows, path, [snapshot_date], column)
    return dated.read_dates(spark, path, dated_rows.schema, column).where(F.col(column) == F.lit(snapshot_date)).drop(column)


def _replace_history(table: DataFrame, path: str) -> DataFrame:
    """Replace a table of all snapshot dates once the new one is complete, and read it back."""
    spark = table.sparkSession
    rid, folder = publish.new_run(path)
    table.hint("rebalance", "upload_date").write.mode("errorifexists").partitionBy("upload_date").parquet(folder)
    publish.commit(spark, path, rid)
    return spark.read.schema(table.schema).parquet(folder).select(*table.columns)


def store_price_index(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each store by the mean percentage gap of its prices to the market averages.

    Writes the score table under ``<output>/store_price_index``, partitioned by
    ``snapshot_date`` so a rerun replaces the previous scores of that date, and
    returns the written rows read back (which also cuts the lineage).
    Raises ``NoSnapshotError`` when the price table has no dated row.
    """
    parts = index_parts(spark, tables_dir, upload_date, more_than)
    path = f"{output_dir or output_root(spark, tables_dir)}/store_price_index"
    return _replace_snapshot(parts.store_index(), path, parts.snapshot_date)


def popular_item_averages(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
    output_dir: str | None = None,
) -> DataFrame:
    """Market average and store count of every popular, catalogued product.

    Kept as a reusable table under ``<output>/popular_item_averages``,
    partitioned by ``snapshot_date``.
    """
    parts = index_parts(spark, tables_dir, upload_date, more_than)
    path = f"{output_dir or output_root(spark, tables_dir)}/popular_item_averages"
    averages = parts.averages.select("itemcode", "average_price", "store_count")
    return _replace_snapshot(averages, path, parts.snapshot_date)


def price_gaps(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
) -> DataFrame:
    """Every eligible row of a popular catalogued product with its average and gap."""
    parts = index_parts(spark, tables_dir, upload_date, more_than)
    return index.price_gaps(parts.eligible, parts.averages)


def popular_items(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
) -> DataFrame:
    """Products sold by more than ``more_than`` distinct eligible stores, catalog not consulted."""
    parts = index_parts(spark, tables_dir, upload_date, more_than)
    return parts.popular.select("itemcode", "store_count")


def eligible_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory stores that take part in the index after the exclusions."""
    return index.eligible_stores(read_stores(spark, tables_dir)).select(
        "store_code", "chainname", "subchainname"
    )


def store_price_index_history(
    spark: SparkSession,
    tables_dir: str,
    more_than: int = POPULAR_MORE_THAN,
    output_dir: str | None = None,
) -> DataFrame:
    """Store scores of every snapshot date, written partitioned by ``upload_date``."""
    table = index.store_index_by_date(
        read_prices(spark, tables_dir), read_stores(spark, tables_dir), read_catalog(spark, tables_dir), more_than
    ).select("upload_date", "store_code", "chainname", "average_price_diff", "popular_item_count")
    path = f"{output_dir or output_root(spark, tables_dir)}/store_price_index_history"
    return _replace_history(table, path)


def popular_item_averages_history(
    spark: SparkSession,
    tables_dir: str,
    more_than: int = POPULAR_MORE_THAN,
    output_dir: str | None = None,
) -> DataFrame:
    """Market averages of every snapshot date, written partitioned by ``upload_date``."""
    table = index.averages_by_date(
        read_prices(spark, tables_dir), read_stores(spark, tables_dir), read_catalog(spark, tables_dir), more_than
    )
    path = f"{output_dir or output_root(spark, tables_dir)}/popular_item_averages_history"
    return _replace_history(table, path)


def item_price_spread(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
) -> DataFrame:
    """How far the prices of each popular product spread across stores on the snapshot."""
    return index.item_price_spread(index_parts(spark, tables_dir, upload_date, more_than))


def chain_price_index_history(
    spark: SparkSession, tables_dir: str, more_than: int = POPULAR_MORE_THAN
) -> DataFrame:
    """Per snapshot date and chain: scored stores and their unweighted mean score."""
    history = index.store_index_by_date(
        read_prices(spark, tables_dir), read_stores(spark, tables_dir), read_catalog(spark, tables_dir), more_than
    )
    return history.groupBy("upload_date", "chainname").agg(
        F.count(F.lit(1)).alias("store_count"), F.avg("average_price_diff").alias("mean_diff")
    )


def basket_cost_by_store(
    spark: SparkSession, tables_dir: str, size: int = index.BASKET_SIZE, upload_date: date | str | None = None
) -> DataFrame:
    """What the same basket of widely sold products costs in each store that sells all of it."""
    return index.basket_cost_by_store(index_parts(spark, tables_dir, upload_date), size)


def refresh_late_snapshots(
    spark: SparkSession,
    tables_dir: str,
    since: datetime | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
    output_dir: str | None = None,
) -> DataFrame:
    """Rescore the snapshot dates that price rows received from ``since`` on belong to, and only those.

    ``since`` is a UTC time, by default midnight at the start of the latest
    snapshot date. Scores of all dates are kept under ``<output>/store_scores``;
    the rescored dates replace their rows there together, once they are
    complete. Dates that the table does not hold yet are scored with them, so
    that the first run fills it. Returns the scores of the dates with new rows
    beside the ones that their older rows alone give.
    """
    prices = read_prices(spark, tables_dir)
    stores, catalog = read_stores(spark, tables_dir), read_catalog(spark, tables_dir)
    if since is None:
        since = datetime.combine(index.latest_snapshot_date(prices), time())
    elif isinstance(since, str):
        since = datetime.fromisoformat(since)
    since = since.replace(tzinfo=since.tzinfo or timezone.utc)
    is_new = F.col("received_at") >= F.lit(since)
    dates = prices.where("upload_date is not null").groupBy("upload_date").agg(F.bool_or(is_new).alias("touched")).collect()
    touched = [r["upload_date"] for r in dates if r["touched"]]
    output_dir = output_dir or output_root(spark, tables_dir)
    path = f"{output_dir}/store_scores"
    held = set(dated.stored_dates(spark, path))
    rescored = touched + [r["upload_date"] for r in dates if not r["touched"] and r["upload_date"] not in held]

    def scored(rows: DataFrame) -> DataFrame:
        return index.store_index_by_date(rows, stores, catalog, more_than)

    current = scored(prices.where(F.col("upload_date").isin(rescored)))
    if rescored:
        dated.replace_dates(current.select(*DATED_SCORES.names), path, rescored)
    of_touched = F.col("upload_date").isin(touched)
    before = scored(prices.where(of_touched & ~is_new)).select("upload_date", "store_code", F.col("average_price_diff").alias("previous_diff"))
    now = kept_scores(spark, output_dir).where(of_touched)
    return now.join(before, ["upload_date", "store_code"], "left").select(
        "upload_date", "store_code", "previous_diff", F.col("average_price_diff").alias("current_diff")
    )


def kept_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """The scores of every snapshot date that ``refresh_late_snapshots`` keeps under ``output_dir``."""
    return dated.read_dates(spark, f"{output_dir}/store_scores", DATED_SCORES)


def exclusion_impact(
    spark: SparkSession, tables_dir: str, excluded_chains: Sequence[str] = (), excluded_subchains: Sequence[str] = ()
) -> DataFrame:
    """Each store's score under the standard exclusions and under other ones, NULL where it has none.

    An empty list excludes nothing, so by default every directory store takes part in the second run.
    """
    prices, stores, catalog = read_prices(spark, tables_dir), read_stores(spark, tables_dir), read_catalog(spark, tables_dir)
    standard = IndexParts(prices, stores, catalog)
    other = IndexParts(
        prices, stores, catalog, standard.snapshot_date, excluded_chains=excluded_chains, excluded_subchains=excluded_subchains
    )
    diffs = standard.scores.select("store_code", F.col("average_price_diff").alias("standard_diff")).join(
        other.scores.select("store_code", F.col("average_price_diff").alias("alternative_diff")), "store_code", "full"
    )
    return diffs.join(stores.select("store_code", "chainname"), "store_code").select(
        "store_code", "chainname", "standard_diff", "alternative_diff"
    )


def price_outliers(
    spark: SparkSession,
    tables_dir: str,
    factor: float = outliers.FACTOR,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
) -> DataFrame:
    """Prices behind the market averages that are far from their product's median, with the average without them."""
    parts = index_parts(spark, tables_dir, upload_date, more_than)
    return outliers.price_outliers(parts.eligible, parts.averages, factor)


def like_for_like_index(
    spark: SparkSession,
    tables_dir: str,
    factor: float = outliers.FACTOR,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
) -> DataFrame:
    """Store price levels on one snapshot, corrected for which products each store sells and without outliers."""
    parts = index_parts(spark, tables_dir, upload_date, more_than)
    return price_levels.like_for_like_index(outliers.usual_prices(parts.eligible, parts.averages, factor))


def price_inflation_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How shelf prices moved from one snapshot date to the next, as a chained index that starts at 100."""
    return inflation.price_inflation_index(index.pairs_by_date(read_prices(spark, tables_dir), read_stores(spark, tables_dir)))


def chain_head_to_head(spark: SparkSession, tables_dir: str, upload_date: date | str | None = None) -> DataFrame:
    """Every two chains compared on the products both sell: which is cheaper how often, and by how much."""
    parts = index_parts(spark, tables_dir, upload_date)
    return comparisons.chain_head_to_head(parts.eligible, parts.stores)
