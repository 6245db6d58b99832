"""Jobs behind the store map: bands, filters, facets, lookup, markers and clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.functions.bands import STORE_CUTS
from pricescope.operators import geo, nearest, outliers, savings, stores
from pricescope.operators.index import POPULAR_MORE_THAN, store_index_by_date
from pricescope.plans.exports import exportable
from pricescope.plans.price_index import index_parts, scores
from pricescope.session import materialize
from pricescope.sources.tables import read_catalog, read_chain_logos, read_prices, read_stores


def band_stores(spark: SparkSession, tables_dir: str, cuts: Sequence[float] = STORE_CUTS) -> DataFrame:
    """Each scored store's map band and color."""
    return stores.band_stores(scores(spark, tables_dir), cuts)


def band_cut_impact(spark: SparkSession, tables_dir: str, new_cuts: Sequence[float] = (-10, -5, 5, 10)) -> DataFrame:
    """Before the map's thresholds are changed: how many stores would move from which band to which."""
    return stores.band_cut_impact(scores(spark, tables_dir), new_cuts)


def store_details(spark: SparkSession, tables_dir: str, placeholder: str = stores.PLACEHOLDER) -> DataFrame:
    """Name, chain, address and zip code of each scored store as the detail view shows them."""
    return stores.store_details(scores(spark, tables_dir), placeholder)


def _placed(index: DataFrame) -> DataFrame:
    """The scored stores that have a place on the globe."""
    return exportable(index)[0].where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def two_store_savings(
    spark: SparkSession, tables_dir: str, radius_km: float = savings.RADIUS_KM, factor: float = outliers.FACTOR
) -> DataFrame:
    """For every store on the map, the nearby second store that saves most when each product is bought where it is cheaper.

    A store's price is the lowest of the snapshot; prices that look like typing errors are left out.
    """
    parts = index_parts(spark, tables_dir)
    prices = outliers.usual_prices(parts.eligible, parts.averages, factor).groupBy("store_code", "itemcode").agg(F.min("itemprice").alias("itemprice"))
    placed = materialize(_placed(parts.store_index()).select("store_code", "latitude", "longitude"), "savings-stores")
    return savings.two_store_savings(materialize(prices, "savings-prices"), placed, radius_km)


def search_stores(spark: SparkSession, tables_dir: str, term: str = "מרקט נוה") -> DataFrame:
    """The scored stores whose name, chain, address or city holds every word of ``term``."""
    return stores.search_stores(scores(spark, tables_dir), term).select(
        "store_code", "store_name", "chainname", "address", "city", "average_price_diff"
    )


def nearest_cheaper_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every store on the map, the nearest store that is cheaper, and how far away it is."""
    placed = _placed(scores(spark, tables_dir))
    # The search reads the stores once for each size of its grid.
    return nearest.nearest_cheaper_store(materialize(placed.select("store_code", "latitude", "longitude", "average_price_diff"), "placed-stores"))


def store_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored stores per map band."""
    return stores.store_band_counts(scores(spark, tables_dir))


def chain_band_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored stores per chain and band."""
    return stores.chain_band_matrix(scores(spark, tables_dir))


def chain_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chain: scored stores and their mean, lowest and highest score."""
    return stores.chain_price_index(scores(spark, tables_dir))


def city_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: scored stores, mean score and the cheapest store."""
    return stores.city_price_index(scores(spark, tables_dir))


def cheapest_stores(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cheapest stores of the snapshot."""
    return stores.cheapest_stores(scores(spark, tables_dir), k)


def store_score_change(spark: SparkSession, tables_dir: str, more_than: int = POPULAR_MORE_THAN) -> DataFrame:
    """How each store's score moved between the two latest snapshot dates.

    The two dates are the only values collected; the scores of both come
    from one pass over just those two dates.
    """
    prices = read_prices(spark, tables_dir)
    dates = [
        r["upload_date"]
        for r in prices.filter(F.col("upload_date").isNotNull())
        .select("upload_date")
        .distinct()
        .orderBy(F.col("upload_date").desc())
        .limit(2)
        .collect()
    ]
    if len(dates) < 2:
        dates = [None, None]
    current, previous = dates
    two = prices.filter(F.col("upload_date").isin([d for d in dates if d is not None]))
    history = store_index_by_date(two, read_stores(spark, tables_dir), read_catalog(spark, tables_dir), more_than)
    return stores.score_change(history, previous, current)


def filter_stores(
    spark: SparkSession,
    tables_dir: str,
    chain: str | None = None,
    city: str | None = None,
    max_diff: float | None = stores.DEFAULT_MAX_DIFF,
) -> DataFrame:
    """The stores the map shows for a chain, city and score cap."""
    return stores.filter_stores(scores(spark, tables_dir), chain, city, max_diff).select(
        "store_code", "chainname", "city", "average_price_diff"
    )


def find_store(spark: SparkSession, tables_dir: str, store_id: str = "1") -> DataFrame:
    """The scored store the map knows by ``store_id``."""
    return stores.find_store(scores(spark, tables_dir), store_id).select(
        "store_code", "storeid", "average_price_diff"
    )


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct chain and city values for the map's filter lists."""
    return stores.facet_values(scores(spark, tables_dir))


def store_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of the stores the map shows by default."""
    shown = stores.filter_stores(scores(spark, tables_dir))
    return stores.store_bounds(stores.valid_coordinates(shown, zero_is_missing=True))


def resolve_chains(spark: SparkSession, tables_dir: str, default: str = stores.DEFAULT_LOGO) -> DataFrame:
    """Each directory store's logo through the ordered chain lookup."""
    return stores.resolve_chains(read_stores(spark, tables_dir), read_chain_logos(spark, tables_dir), default)


def unmapped_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain names without a logo and their store counts."""
    return stores.unmapped_chains(resolve_chains(spark, tables_dir))


def valid_coordinates(spark: SparkSession, tables_dir: str, zero_is_missing: bool = False) -> DataFrame:
    """Directory stores whose coordinates are present and finite."""
    return stores.valid_coordinates(read_stores(spark, tables_dir), zero_is_missing).select(
        "store_code", "latitude", "longitude"
    )


def coordinate_rejects(spark: SparkSession, tables_dir: str, zero_is_missing: bool = False) -> DataFrame:
    """Directory stores the map cannot place, with the first problem found."""
    return stores.coordinate_rejects(read_stores(spark, tables_dir), zero_is_missing).select("store_code", "reason")


def store_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail view of each scored store: logo, score text and band.

    The scores are stored once and read for both the logos and the text.
    """
    index = materialize(scores(spark, tables_dir).select("store_code", "chainname", "average_price_diff"), "report-scores")
    return stores.store_report(index, stores.resolve_chains(index, read_chain_logos(spark, tables_dir)))


def cluster_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid clusters of the placeable scored stores at each map zoom."""
    located = stores.valid_coordinates(scores(spark, tables_dir), zero_is_missing=True)
    return geo.cluster_stores(located)
