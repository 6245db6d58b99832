"""Products compared by price per kilogram, litre or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Units that end a pack size: gram, kilogram, millilitre, litre and pieces, with the unit they are compared in and its share.
PACK_UNITS = {
    "גרם": ("kg", 1000),
    'ק"ג': ("kg", 1),
    'מ"ל': ("l", 1000),
    "ליטר": ("l", 1),
    "יח'": ("piece", 1),
}
# Prices a unit that differ by no more than this part are equal.
SAME_PRICE = 1e-9


def pack_sizes(items: DataFrame) -> DataFrame:
    """Add ``kind``, ``unit`` and ``quantity`` to ``items(itemcode, itemname)``, read from the last pack size in the name.

    ``kind`` is the rest of the name. Products without a pack size, with size 0
    or without any other text are left out.
    """
    number, units = "[0-9]+(?:[.][0-9]+)?", "|".join(PACK_UNITS)
    sizes = F.regexp_extract_all("itemname", F.lit(f"{number} *(?:{units})"), F.lit(0))
    sized = items.withColumn("size", F.try_element_at(sizes, F.lit(-1))).where("size is not null")
    after = F.expr("substring_index(itemname, size, -1)")
    before = F.left("itemname", F.length("itemname") - F.length(after) - F.length("size"))
    kind = F.trim(F.regexp_replace(F.lower(F.concat(before, after)), " +", " "))
    unit, share = F.lit(None), F.lit(None)
    for ending, (name, parts) in PACK_UNITS.items():
        unit = F.when(F.endswith("size", F.lit(ending)), name).otherwise(unit)
        share = F.when(F.endswith("size", F.lit(ending)), parts).otherwise(share)
    quantity = F.regexp_extract("size", number, 0).cast("double") / share
    return sized.withColumns({"kind": kind, "unit": unit, "quantity": quantity}).drop("size").where("quantity > 0 and kind <> ''")


def cheaper_equivalents(prices: DataFrame, items: DataFrame) -> DataFrame:
    """For each product with a pack size, its price a unit beside the cheapest pack or make of the same kind.

    ``prices(itemcode, itemprice)`` may hold many rows for a product;
    ``items(itemcode, itemname)`` one. Packs are compared within a kind and unit.
    """
    means = prices.groupBy("itemcode").agg((F.sum("itemprice").cast("double") / F.count("*")).alias("price"))
    priced = means.join(pack_sizes(items.select("itemcode", "itemname")), "itemcode")
    priced = priced.select("itemcode", "kind", "unit", "quantity", (F.col("price") / F.col("quantity")).alias("unit_price"))
    kind = ["kind", "unit"]
    compared = priced.join(priced.groupBy(*kind).agg(F.min("unit_price").alias("lowest")), kind)
    compared = compared.withColumn("price_ratio", F.col("unit_price") / F.col("lowest"))
    cheapest = compared.where(F.col("price_ratio") <= 1 + SAME_PRICE).groupBy(*kind).agg(F.min("itemcode").alias("cheapest_item"))
    return compared.join(cheapest, kind).select("itemcode", *kind, "quantity", "unit_price", "price_ratio", "cheapest_item")
