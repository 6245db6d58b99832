"""How long each product kept its price in each store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["store_code", "itemcode"]


def _usable(prices: DataFrame) -> DataFrame:
    return prices.where("store_code is not null and itemcode is not null and upload_date is not null and itemprice > 0")


def latest_prices(prices: DataFrame) -> DataFrame:
    """The latest row of each store and product: by date, then by arrival, and of several such rows the lowest price.

    The same rows play no part as in ``daily_prices``. The columns are those of the price table.
    """
    latest = F.max(F.struct("upload_date", "received_at", (-F.col("itemprice")).alias("negative"))).alias("latest")
    return _usable(prices).groupBy(*PAIR).agg(latest).select(
        *PAIR, (-F.col("latest.negative")).cast("decimal(12,2)").alias("itemprice"), "latest.upload_date", "latest.received_at"
    )


def daily_prices(prices: DataFrame) -> DataFrame:
    """One price for each store, product and date: the row received last, and of several such rows the lowest price.

    Rows without a store, product or date, or without a price above 0, play no
    part. The rows of a store and product meet in one task at once, so that
    ``price_periods`` neither moves nor sorts them again.
    """
    latest = F.max(F.struct("received_at", (-F.col("itemprice")).alias("negative"))).alias("latest")
    return _usable(prices).repartition(*PAIR).groupBy(*PAIR, "upload_date").agg(latest).select(
        *PAIR, "upload_date", (-F.col("latest.negative")).cast("decimal(12,2)").alias("itemprice")
    )


def price_periods(daily: DataFrame) -> DataFrame:
    """Join the successive dates of ``daily`` on which a product kept its price in a store.

    Dates without a price neither end a period nor count in it. A store and
    product bring one row a date to their task, however often they were uploaded.
    Only the first date of each period is kept; the next period's first date
    tells where it ends.
    """
    pair = Window.partitionBy(*PAIR)
    by_date = pair.orderBy("upload_date")
    whole = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = daily.withColumns({
        "place": F.row_number().over(by_date),
        "price_before": F.lag("itemprice").over(by_date),
        "date_before": F.lag("upload_date").over(by_date),
        "last_date": F.last("upload_date").over(whole),
        "dates": F.count("*").over(whole),
    })
    first = placed.where("price_before is null or itemprice != price_before")
    next_place = F.lead("place").over(by_date)
    return first.select(
        *PAIR, "itemprice", F.col("upload_date").alias("valid_from"),
        F.coalesce(F.lead("date_before").over(by_date), "last_date").alias("last_seen"),
        (F.coalesce(next_place, F.col("dates") + 1) - F.col("place")).alias("date_count"),
        ((F.col("itemprice") - F.col("price_before")).cast("double") / F.col("price_before").cast("double") * 100).alias("change_pct"),
        next_place.isNull().alias("is_current"),
    )
