"""The price index: popular products, market averages and store scores.

A product is *popular* on a snapshot when its eligible price rows span more
than ``more_than`` distinct stores. Its *market average* is the mean of all its
eligible prices (every uploaded row counts, the store's own price included) and
exists only for products the catalog lists. A store's *score* is the mean, over
its rows of popular products, of ``(price - average) / average * 100``.

Plan shape. The snapshot is scanned once and reduced to one row per
``(store_code, itemcode)`` holding the exact decimal price sum and the row
count. That first shuffle is keyed on both columns, so a store or a product
that holds a third of all rows is still spread over many tasks. Popularity,
averages and store scores are all derived from those pair totals, and every
later aggregation runs a map-side partial aggregate over them, so no group is
ever gathered into one task. Joins carry no broadcast hints: adaptive execution
broadcasts a side only when its measured size is under the threshold and uses a
shuffle join with skew splitting otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chains and sub-chains left out of the index (pharmacy and convenience
# chains, and online shops), matched exactly as written.
EXCLUDED_CHAINS = ("סופר פארם", "Yellow", "דור אלון")
EXCLUDED_SUBCHAINS = ("Be", "אונליין")

# A product is popular when more than this many distinct stores sell it.
POPULAR_MORE_THAN = 10


class NoSnapshotError(LookupError):
    """The price table holds no dated row, so there is no snapshot to score."""


def latest_snapshot_date(prices: DataFrame) -> date:
    """The newest non-null ``upload_date``; the one value collected to the driver."""
    row = prices.agg(F.max("upload_date").alias("d")).first()
    if row is None or row["d"] is None:
        raise NoSnapshotError("price table has no dated row; nothing to score")
    return row["d"]


def resolve_snapshot(prices: DataFrame, upload_date: date | str | None) -> date:
    if upload_date is None:
        return latest_snapshot_date(prices)
    if isinstance(upload_date, str):
        return date.fromisoformat(upload_date)
    return upload_date


def snapshot_prices(prices: DataFrame, upload_date: date) -> DataFrame:
    """Rows of one snapshot with a strictly positive price.

    The date comparison is a literal, so it reaches the Parquet scan as a
    pushed filter and prunes ``upload_date`` partitions of a partitioned table.
    """
    return prices.filter((F.col("upload_date") == F.lit(upload_date)) & (F.col("itemprice") > 0))


def eligible_stores(
    stores: DataFrame,
    excluded_chains: Sequence[str] = EXCLUDED_CHAINS,
    excluded_subchains: Sequence[str] = EXCLUDED_SUBCHAINS,
) -> DataFrame:
    """Stores that take part in the index.

    Matching is exact. A store whose chain is NULL is left out, as SQL's ``NOT
    IN`` would do, and so is one without a sub-chain; a list that is empty
    leaves out none.
    """
    keep = F.lit(True)
    for column, excluded in (("chainname", excluded_chains), ("subchainname", excluded_subchains)):
        if excluded:
            keep = keep & F.col(column).isNotNull() & ~F.col(column).isin(list(excluded))
    return stores.filter(keep)


def eligible_prices(snapshot: DataFrame, stores: DataFrame) -> DataFrame:
    """Snapshot rows of directory stores that are not excluded.

    A left semi join: prices of unknown or excluded stores drop out and no
    store column is carried along the large side.
    """
    return snapshot.join(eligible_stores(stores).select("store_code"), "store_code", "left_semi")


def pair_totals(eligible: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per ``(*keys, store_code, itemcode)``: exact price sum and row count.

    Rows with a NULL itemcode keep a pair of their own, so that the pair
    totals still add up to the eligible row count; they are not products and
    drop out of every product-level step.
    """
    group = [*keys, "store_code", "itemcode"]
    return eligible.groupBy(*group).agg(
        F.sum("itemprice").alias("price_sum"),
        F.count("itemprice").alias("price_rows"),
        F.min("itemprice").alias("price_min"),
        F.max("itemprice").alias("price_max"),
    )


def product_totals(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per product: distinct stores, price sum and row count over all its stores."""
    return pairs.filter(F.col("itemcode").isNotNull()).groupBy(*keys, "itemcode").agg(
        F.count(F.lit(1)).alias("store_count"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_rows").alias("price_rows"),
        F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"),
    )


def popular_products(totals: DataFrame, more_than: int = POPULAR_MORE_THAN) -> DataFrame:
    """Products sold by strictly more than ``more_than`` distinct stores."""
    return totals.filter(F.col("store_count") > more_than)


def catalogued(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products the catalog lists at least once (a barcode listed twice counts once)."""
    return products.join(catalog.select("itemcode"), "itemcode", "left_semi")


def average_price(price_sum: Column, price_rows: Column) -> Column:
    """Exact decimal sum divided by the row count, as a double."""
    return price_sum.cast("double") / price_rows


def market_averages(
    pairs: DataFrame, catalog: DataFrame, more_than: int = POPULAR_MORE_THAN, keys: Sequence[str] = ()
) -> DataFrame:
    """Market average of every popular, catalogued product: ``(*keys, itemcode, average_price, store_count)``."""
    popular = popular_products(product_totals(pairs, keys), more_than)
    return catalogued(popular, catalog).select(
        *keys,
        "itemcode",
        average_price(F.col("price_sum"), F.col("price_rows")).alias("average_price"),
        "store_count",
    )


def gap_percent(price: Column, average: Column) -> Column:
    """``(price - average) / average * 100``; NULL unless the average is positive."""
    return F.when(average > 0, (price - average) / average * 100)


def price_gaps(eligible: DataFrame, averages: DataFrame) -> DataFrame:
    """Every eligible row of a product with a market average, with its gap.

    Repeated input rows stay repeated. Averages are one row per product, so
    adaptive execution broadcasts them whenever their measured size allows.
    """
    return eligible.join(averages.select("itemcode", "average_price"), "itemcode", "inner").select(
        "store_code",
        "itemcode",
        F.col("itemprice").cast("double").alias("itemprice"),
        "average_price",
        gap_percent(F.col("itemprice").cast("double"), F.col("average_price")).alias(
            "price_diff_percent"
        ),
    )


def pair_gaps(pairs: DataFrame, averages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``(store, product)`` pair: the sum of its rows' gaps and their count.

    For the rows of one pair, sum((p - a) / a * 100) = (S - n * a) / a * 100,
    where S is their exact price sum and n their count, so the rows never
    need to be joined back one by one.
    """
    joined = pairs.join(averages.select(*keys, "itemcode", "average_price"), [*keys, "itemcode"], "inner")
    total = F.col("price_sum").cast("double")
    avg = F.col("average_price")
    return joined.filter(avg > 0).select(
        *keys,
        "store_code",
        "itemcode",
        ((total - F.col("price_rows") * avg) / avg * 100).alias("gap_sum"),
        F.col("price_rows").alias("gap_rows"),
    )


def store_scores(gaps: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per store: mean gap over its rows and its number of distinct popular products."""
    return gaps.groupBy(*keys, "store_code").agg(
        (F.sum("gap_sum") / F.sum("gap_rows")).alias("average_price_diff"),
        F.count(F.lit(1)).alias("popular_item_count"),
    )


def attach_store_fields(scores: DataFrame, stores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Directory fields of each scored store, ``storename`` published as ``store_name``."""
    fields = stores.select(
        "store_code",
        F.col("storename").alias("store_name"),
        "chainname",
        "subchainname",
        "storeid",
        "address",
        "city",
        "zipcode",
        "latitude",
        "longitude",
    )
    return scores.join(fields, "store_code", "inner").select(
        *keys,
        "store_code",
        "store_name",
        "chainname",
        "subchainname",
        "storeid",
        "address",
        "city",
        "zipcode",
        "latitude",
        "longitude",
        "average_price_diff",
        "popular_item_count",
    )


class IndexParts:
    """The shared intermediates of one price-index computation.

    Building them once lets the score, the averages, the funnel and the
    health check reuse the same plan fragments.
    """

    def __init__(
        self,
        prices: DataFrame,
        stores: DataFrame,
        catalog: DataFrame,
        upload_date: date | str | None = None,
        more_than: int = POPULAR_MORE_THAN,
        excluded_chains: Sequence[str] = EXCLUDED_CHAINS,
        excluded_subchains: Sequence[str] = EXCLUDED_SUBCHAINS,
    ) -> None:
        self.snapshot_date = resolve_snapshot(prices, upload_date)
        self.more_than = more_than
        self.stores = stores
        self.catalog = catalog
        snapshot = snapshot_prices(prices, self.snapshot_date).filter(F.col("store_code").isNotNull())
        self.eligible = snapshot.join(
            eligible_stores(stores, excluded_chains, excluded_subchains).select("store_code"),
            "store_code",
            "left_semi",
        )
        # Both uses of the pair totals (averages, and gaps against them) read
        # the same filtered rows, so the plan computes and shuffles the pairs
        # once and reuses that exchange for the second use.
        self._derive(pair_totals(self.eligible.filter(F.col("itemcode").isNotNull())))

    def _derive(self, pairs: DataFrame) -> None:
        self.pairs = pairs
        self.totals = product_totals(self.pairs)
        self.popular = popular_products(self.totals, self.more_than)
        self.catalogued = catalogued(self.popular, self.catalog)
        self.averages = self.catalogued.select(
            "itemcode",
            average_price(F.col("price_sum"), F.col("price_rows")).alias("average_price"),
            "store_count",
        )
        self.gaps = pair_gaps(self.pairs, self.averages)
        self.scores = store_scores(self.gaps)

    def stored(self) -> "IndexParts":
        """Store the pair totals once in the shared checkpoint folder and derive everything from them.

        Jobs that report many counts over the intermediates use this, so the
        snapshot is scanned and shuffled once however many counts follow.
        The stored table also keeps the NULL-itemcode rows' pair, so the
        eligible row count comes from it too.
        """
        from pricescope.session import materialize

        every = materialize(pair_totals(self.eligible), "index-pairs")
        self.eligible_rows = every.agg(F.coalesce(F.sum("price_rows"), F.lit(0)).alias("n"))
        self._derive(every.filter(F.col("itemcode").isNotNull()))
        return self

    def store_index(self) -> DataFrame:
        return attach_store_fields(self.scores, self.stores)


def scores_from_pairs(
    pairs: DataFrame, stores: DataFrame, catalog: DataFrame, more_than: int = POPULAR_MORE_THAN
) -> DataFrame:
    """The store score table from ``(store_code, itemcode, price_sum, price_rows)`` pair totals.

    Pair totals may arrive as several partial rows per pair (one per batch of
    a stream); they are summed first, which gives the same scores as the
    rows themselves.
    """
    # The averages and the gaps read the same filtered pairs, so the sums are computed and shuffled once.
    known = pairs.filter(F.col("store_code").isNotNull() & F.col("itemcode").isNotNull())
    merged = known.groupBy("store_code", "itemcode").agg(
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_rows").alias("price_rows"),
        F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"),
    )
    averages = market_averages(merged, catalog, more_than)
    return attach_store_fields(store_scores(pair_gaps(merged, averages)), stores)


def item_price_spread(parts: "IndexParts") -> DataFrame:
    """Per popular catalogued product: stores, lowest, highest and mean price, and the spread.

    ``spread_pct`` = (highest - lowest) / mean * 100: how much a shopper can
    save on the product by choosing the store.
    """
    spread = catalogued(parts.popular, parts.catalog)
    avg = average_price(F.col("price_sum"), F.col("price_rows"))
    return spread.select(
        "itemcode",
        "store_count",
        F.col("price_min").cast("double").alias("min_price"),
        F.col("price_max").cast("double").alias("max_price"),
        avg.alias("average_price"),
        ((F.col("price_max").cast("double") - F.col("price_min").cast("double")) / avg * 100).alias("spread_pct"),
    )


def store_price_comparisons(
    prices: DataFrame,
    stores: DataFrame,
    catalog: DataFrame,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
) -> DataFrame:
    """The store score table of one snapshot, one row per store with a gap."""
    return IndexParts(prices, stores, catalog, upload_date, more_than).store_index()


def pairs_by_date(prices: DataFrame, stores: DataFrame) -> DataFrame:
    """Pair totals of the eligible rows of every snapshot date."""
    dated = prices.filter(F.col("upload_date").isNotNull() & (F.col("itemprice") > 0))
    return pair_totals(eligible_prices(dated, stores), ["upload_date"])


def store_index_by_date(
    prices: DataFrame, stores: DataFrame, catalog: DataFrame, more_than: int = POPULAR_MORE_THAN
) -> DataFrame:
    """Store scores of every snapshot date, each date computed on its own rows.

    The date is simply one more grouping key, so all dates share one scan and
    one set of shuffles.
    """
    keys = ["upload_date"]
    pairs = pairs_by_date(prices, stores)
    averages = market_averages(pairs, catalog, more_than, keys)
    scores = store_scores(pair_gaps(pairs, averages, keys), keys)
    return attach_store_fields(scores, stores, keys)


def averages_by_date(
    prices: DataFrame, stores: DataFrame, catalog: DataFrame, more_than: int = POPULAR_MORE_THAN
) -> DataFrame:
    """Market averages of every snapshot date, each date on its own rows."""
    keys = ["upload_date"]
    return market_averages(pairs_by_date(prices, stores), catalog, more_than, keys)


# Products in the comparison basket: the most widely sold popular products.
BASKET_SIZE = 20


def basket_cost_by_store(parts: "IndexParts", size: int = BASKET_SIZE) -> DataFrame:
    """Cost of one fixed basket in every store that sells all of it.

    The basket is the ``size`` popular, catalogued products sold by the most
    stores (ties by the smaller barcode). A store's price of a product is the
    mean of its eligible rows; ``basket_cost`` sums them, and
    ``vs_cheapest_pct`` compares the cost with the cheapest full basket.
    Only two values reach the driver: the basket's size and that cheapest cost.
    """
    basket = (
        catalogued(parts.popular, parts.catalog)
        .orderBy(F.col("store_count").desc(), F.col("itemcode").asc())
        .limit(size)
        .select("itemcode")
    )
    items = basket.count()
    in_basket = parts.pairs.join(basket, "itemcode", "left_semi")
    per_store = in_basket.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("basket_items"),
        F.sum(F.col("price_sum").cast("double") / F.col("price_rows")).alias("basket_cost"),
    )
    full = per_store.filter((F.col("basket_items") == F.lit(items)) & (F.lit(items) > 0))
    cheapest = full.agg(F.min("basket_cost")).first()[0]
    return full.select(
        "store_code",
        "basket_items",
        "basket_cost",
        ((F.col("basket_cost") - F.lit(cheapest)) / F.lit(cheapest) * 100).alias("vs_cheapest_pct"),
    )
