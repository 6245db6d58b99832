"""Map-side aggregates: grid clusters of stores and point features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.functions.bands import store_band
from pricescope.functions.geo import CELL_PX, EARTH_RADIUS_KM, cell_x, cell_y, finite, ground_km

# Zoom levels the map clusters at; from CLUSTER_UNTIL_ZOOM up every store
# is drawn on its own.
ZOOMS = (6, 10, 14, 15)
CLUSTER_UNTIL_ZOOM = 15

# The heat layer has so many cells a degree, and a store warms those around it.
HEAT_CELLS = 100
HEAT_RADIUS_KM = 5.0


def cluster_stores(
    located: DataFrame,
    zooms: Sequence[int] = ZOOMS,
    cell_px: int = CELL_PX,
    until_zoom: int = CLUSTER_UNTIL_ZOOM,
) -> DataFrame:
    """Per zoom, stores grouped into square Web Mercator cells.

    Each cell gives its store count, the plain mean of its finite scores (0
    when it has none) and that mean's band. From ``until_zoom`` up the store
    code joins the key, so each store is its own cluster. Counts per zoom add
    up to the input rows. Cells of ``cell_px`` = 64 pixels nest between
    zoom levels.
    """
    z = F.col("zoom")
    per_zoom = located.select(
        "store_code", "latitude", "longitude", "average_price_diff",
        F.explode(F.array(*[F.lit(int(v)) for v in zooms])).alias("zoom"),
    )
    keyed = per_zoom.select(
        z,
        cell_x(F.col("longitude"), z, cell_px).alias("cell_x"),
        cell_y(F.col("latitude"), z, cell_px).alias("cell_y"),
        F.when(z >= until_zoom, F.col("store_code")).alias("cell_store"),
        F.when(finite(F.col("average_price_diff")), F.col("average_price_diff")).alias("_score"),
    )
    clusters = keyed.groupBy("zoom", "cell_x", "cell_y", "cell_store").agg(
        F.count(F.lit(1)).alias("store_count"),
        F.coalesce(F.avg("_score"), F.lit(0.0)).alias("mean_diff"),
    )
    return clusters.withColumn("zoom", F.col("zoom").cast("int")).withColumn(
        "band", store_band(F.col("mean_diff"))
    )


def price_heatmap(stores: DataFrame, radius_km: float = HEAT_RADIUS_KM, cells: int = HEAT_CELLS) -> DataFrame:
    """The mean score around each cell of a degree grid, from ``stores(latitude, longitude, average_price_diff)``.

    A store counts in every cell whose centre is less than ``radius_km`` away,
    and the more the nearer it is. Cells continue across the date line; cells
    without a store are absent. Each store lists the cells around it, so only
    stores and cells that are near each other ever meet.
    """
    angle = radius_km / EARTH_RADIUS_KM
    up = math.degrees(angle)
    lat, lon = F.col("latitude"), F.col("longitude")
    # A circle around a pole touches every longitude.
    sideways = F.when(F.abs(lat) + up < 90, F.degrees(F.asin(F.least(F.lit(math.sin(angle)) / F.cos(F.radians(lat)), F.lit(1.0))))).otherwise(180.0)

    def number(degrees: F.Column) -> F.Column:
        return F.floor(degrees * cells).cast("long")

    rows = F.sequence(F.greatest(number(lat - up), F.lit(-90 * cells)), F.least(number(lat + up), F.lit(90 * cells - 1)))
    first = number(lon - sideways)
    columns = F.sequence(first, F.least(number(lon + sideways), first + 360 * cells - 1))
    scored = stores.where("average_price_diff is not null").select(lat, lon, F.col("average_price_diff").alias("score"), columns.alias("columns"), F.explode(rows).alias("cell_y"))
    around = scored.select("latitude", "longitude", "score", "cell_y", F.explode("columns").alias("column"))
    around = around.withColumn("cell_x", F.pmod(F.col("column") + 180 * cells, F.lit(360 * cells)) - 180 * cells)
    centre = {a: (F.col(f"cell_{a}") + 0.5) / cells for a in ("x", "y")}
    near = around.withColumn("km", ground_km(lat, lon, centre["y"], centre["x"])).where(F.col("km") < radius_km)
    weight = (radius_km - F.col("km")) / radius_km
    heat = near.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("store_count"), (F.sum(weight * F.col("score")) / F.sum(weight)).alias("mean"),
        F.min("score").alias("lowest"), F.max("score").alias("highest"),
    )
    return heat.select(
        "cell_x", "cell_y", centre["x"].alias("longitude"), centre["y"].alias("latitude"), "store_count",
        F.greatest("lowest", F.least("highest", "mean")).alias("heat"),
    )
