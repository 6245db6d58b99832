"""Store price levels, corrected for which products each store sells.

The logarithm of a price is explained by a level of its store and a level of its
product, fitted by least squares over all pairs of a store and a product. Given
the store levels, the best product levels are plain means, which leaves one
equation for each store. They are solved by conjugate gradients: each step adds
up the pairs by product and by store, and brings a single row of totals to the
driver. The pairs are kept in two copies, by store and by product, so that a step
shuffles partial sums only.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.session import materialize

# Bound on the error of a fitted store level, a logarithm.
TOLERANCE = 1e-7
# Share of the first error below which the rest is rounding.
PRECISION = 1e-13


class PlacedPairs(NamedTuple):
    """Two copies of ``pairs(store_code, itemcode, log_price)`` on the disks of the executors.

    In one the pairs of a store are together, in the other those of a product,
    so a join on either column leaves the pairs where they are.
    """

    by_store: DataFrame
    by_item: DataFrame

    @classmethod
    def of(cls, pairs: DataFrame) -> PlacedPairs:
        partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        by_store = pairs.repartition(partitions, "store_code").persist(StorageLevel.DISK_ONLY)
        by_item = by_store.select("store_code", "itemcode").repartition(partitions, "itemcode").persist(StorageLevel.DISK_ONLY)
        # Spark knows where the rows of a copy are once it is complete.
        by_item.count()
        return cls(by_store, by_item)

    def release(self) -> None:
        self.by_item.unpersist()
        self.by_store.unpersist()


def linked_stores(pairs: PlacedPairs) -> DataFrame:
    """The group of each store in ``pairs``: ``store_code, group_store``.

    Stores that share a product are in one group, and so are those linked through
    further stores. A group is named after its smallest store code. In each turn
    a store takes the smallest name around it, and then the name which that store
    has itself, so that long chains of stores take few turns.
    """
    named = materialize(pairs.by_store.select("store_code", F.col("store_code").alias("group_store")).distinct(), "store-groups")
    while True:
        near = pairs.by_store.join(named, "store_code").groupBy("itemcode").agg(F.min("group_store").alias("near"))
        nearest = pairs.by_item.join(near, "itemcode").groupBy("store_code").agg(F.min("near").alias("near"))
        names = named.select(F.col("store_code").alias("near"), F.col("group_store").alias("further"))
        turn = named.join(nearest, "store_code").join(names, "near")
        turn = materialize(
            turn.select("store_code", F.least("near", "further").alias("group_store"), (F.col("near") < F.col("group_store")).alias("moved")),
            "store-groups",
        )
        named = turn.drop("moved")
        if turn.where("moved").isEmpty():
            return named


def _spread(pairs: PlacedPairs, values: DataFrame, value: str) -> DataFrame:
    """Per store, the sum over its products of the mean ``value`` of all pairs of the product: ``store_code, around``.

    ``values`` holds the ``value`` of each pair.
    """
    means = values.groupBy("itemcode").agg(F.avg(value).alias("mean"))
    return pairs.by_item.join(means, "itemcode").groupBy("store_code").agg(F.sum("mean").alias("around"))


def _slowest_rate(steps: list[float], turns: list[float]) -> float:
    """Smallest eigenvalue of the equations, as far as the steps taken so far show it."""
    n = len(steps)
    found = np.diag([1 / steps[i] + (turns[i - 1] / steps[i - 1] if i else 0.0) for i in range(n)])
    for i in range(n - 1):
        found[i, i + 1] = found[i + 1, i] = math.sqrt(turns[i]) / steps[i]
    return float(np.linalg.eigvalsh(found)[0])


def store_levels(pairs: PlacedPairs, tolerance: float = TOLERANCE) -> DataFrame:
    """Fit ``log_price`` of ``pairs``: ``store_code, item_count, level``.

    The levels of linked stores are right up to one number that they share. The
    steps end once no level can be off by more than ``tolerance``, judged by the
    remaining error and by how slowly the worst linked stores converge.
    """
    own = pairs.by_store.groupBy("store_code").agg(F.count("*").alias("item_count"), F.sum("log_price").alias("total"))
    rest = F.col("total") - F.col("around")
    state = own.join(_spread(pairs, pairs.by_store, "log_price"), "store_code").select(
        "store_code", "item_count", F.lit(0.0).alias("level"), rest.alias("rest"), (rest / F.col("item_count")).alias("way")
    )
    state = materialize(state, "store-levels")
    steps: list[float] = []
    turns: list[float] = []
    first = 0.0
    while True:
        around = _spread(pairs, pairs.by_store.join(state.select("store_code", "way"), "store_code"), "way")
        pull = F.col("item_count") * F.col("way") - F.col("around")
        pulled = materialize(state.join(around, "store_code").withColumn("pull", pull).drop("around"), "store-levels")
        sums = pulled.agg(
            F.sum(F.col("rest") * F.col("rest") / F.col("item_count")).alias("error"),
            F.sum(F.col("way") * F.col("pull")).alias("curve"),
            F.sum(F.col("rest") * F.col("pull") / F.col("item_count")).alias("mixed"),
            F.sum(F.col("pull") * F.col("pull") / F.col("item_count")).alias("pulls"),
        ).first()
        left = math.sqrt(sums["error"] or 0.0)
        first = first or left
        if left <= PRECISION * first or (steps and left <= tolerance * _slowest_rate(steps, turns)):
            return state.select("store_code", "item_count", "level")
        step = sums["error"] / sums["curve"]
        error = max(sums["error"] - 2 * step * sums["mixed"] + step * step * sums["pulls"], 0.0)
        turn = error / sums["error"]
        rest = F.col("rest") - step * F.col("pull")
        state = pulled.select(
            "store_code",
            "item_count",
            (F.col("level") + step * F.col("way")).alias("level"),
            rest.alias("rest"),
            (rest / F.col("item_count") + turn * F.col("way")).alias("way"),
        )
        steps.append(step)
        turns.append(turn)


def like_for_like_index(prices: DataFrame) -> DataFrame:
    """Price level of each store in ``prices(store_code, itemcode, itemprice)``.

    A product that a store lists several times counts once, with its mean price.
    ``price_level`` is 100 for the typical store (geometric mean) of a group of
    linked stores and 90 for one that is a tenth cheaper on the same products.
    Levels of different groups (``group_store``) cannot be compared.
    """
    mean = F.sum("itemprice").cast("double") / F.count("itemprice")
    pairs = PlacedPairs.of(prices.groupBy("store_code", "itemcode").agg(F.log(mean).alias("log_price")))
    try:
        levels = materialize(store_levels(pairs).join(linked_stores(pairs), "store_code"), "linked-levels")
    finally:
        pairs.release()
    typical = levels.groupBy("group_store").agg(F.avg("level").alias("typical"))
    return levels.join(typical, "group_store").select(
        "store_code", "group_store", "item_count", (100 * F.exp(F.col("level") - F.col("typical"))).alias("price_level")
    )
