"""Prices of chains and stores compared directly, on the products both sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chain_head_to_head(eligible: DataFrame, stores: DataFrame) -> DataFrame:
    """Every two chains that share a product, with how often each is the cheaper one.

    A chain's price for a product is its lowest, so a product has one row for
    each chain before chains are paired, however many stores and rows it has.
    ``mean_gap_pct`` is the mean difference in percent of the two prices' mean.
    """
    priced = eligible.where("itemcode is not null").groupBy("store_code", "itemcode").agg(F.min("itemprice").alias("price"))
    by_chain = priced.join(stores.select("store_code", "chainname"), "store_code").where("chainname is not null")
    by_chain = by_chain.groupBy("chainname", "itemcode").agg(F.min("price").alias("price"))
    a = by_chain.select("itemcode", F.col("chainname").alias("chain_a"), F.col("price").alias("price_a"))
    b = by_chain.select("itemcode", F.col("chainname").alias("chain_b"), F.col("price").alias("price_b"))
    both = a.join(b, "itemcode").where("chain_a < chain_b")
    price_a, price_b = F.col("price_a").cast("double"), F.col("price_b").cast("double")
    return both.groupBy("chain_a", "chain_b").agg(
        F.count("*").alias("shared_items"),
        F.count_if(F.col("price_a") < F.col("price_b")).alias("a_cheaper"),
        F.count_if(F.col("price_a") > F.col("price_b")).alias("b_cheaper"),
        F.count_if(F.col("price_a") == F.col("price_b")).alias("same_price"),
        F.avg((price_a - price_b) / ((price_a + price_b) / 2) * 100).alias("mean_gap_pct"),
    )


def widest_ranges(listed: DataFrame, n: int = 2) -> list[str]:
    """Codes of the ``n`` stores with the most different products, the smaller code first among equals."""
    ranges = listed.select("store_code", "itemcode").distinct().groupBy("store_code").agg(F.count("*").alias("items"))
    return [r["store_code"] for r in ranges.orderBy(F.desc("items"), "store_code").limit(n).collect()]


def compare_stores(listed: DataFrame, names: DataFrame, store_a: str | None, store_b: str | None) -> DataFrame:
    """The products that both stores sell, each at its lowest price there.

    ``listed`` holds the priced rows ``(store_code, itemcode, itemprice)``, of
    which only the two stores' are read, and ``names`` one ``itemname`` for each
    itemcode.
    """

    def lowest(code: str | None) -> Column:
        return F.min(F.when(F.col("store_code") == F.lit(code), F.col("itemprice")))

    both = listed.where(F.col("store_code").isin(store_a, store_b)).groupBy("itemcode")
    both = both.agg(lowest(store_a).alias("a"), lowest(store_b).alias("b")).where("a is not null and b is not null")
    price_a, price_b = F.col("a").cast("double"), F.col("b").cast("double")
    return both.join(names.select("itemcode", "itemname"), "itemcode", "left").select(
        "itemcode",
        "itemname",
        price_a.alias("price_a"),
        price_b.alias("price_b"),
        ((price_b - price_a) / price_a * 100).alias("diff_pct"),
        F.when(F.col("a") < F.col("b"), "a").when(F.col("a") > F.col("b"), "b").otherwise("same").alias("cheaper"),
    )
