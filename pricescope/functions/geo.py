"""Distances, Web Mercator grid cells and coordinate checks."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator stops at this latitude; points beyond are clamped to it.
MAX_LATITUDE = 85.05
# Map tiles are 256 pixels wide; clusters are square cells of this many pixels.
TILE_PX = 256
CELL_PX = 64
EARTH_RADIUS_KM = 6371.0


def finite(x: Column) -> Column:
    """True when ``x`` is non-null, not NaN and not infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def cells_per_side(zoom: Column, cell_px: int = CELL_PX) -> Column:
    return F.pow(F.lit(2.0), zoom) * F.lit(TILE_PX / cell_px)


def cell_x(lon: Column, zoom: Column, cell_px: int = CELL_PX) -> Column:
    n = cells_per_side(zoom, cell_px)
    return F.floor(n * (lon + 180.0) / 360.0).cast("long")


def cell_y(lat: Column, zoom: Column, cell_px: int = CELL_PX) -> Column:
    n = cells_per_side(zoom, cell_px)
    clamped = F.least(F.greatest(lat, F.lit(-MAX_LATITUDE)), F.lit(MAX_LATITUDE))
    merc = F.asinh(F.tan(F.radians(clamped)))
    return F.floor(n * (1.0 - merc / F.lit(math.pi)) / 2.0).cast("long")


def ground_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Great-circle distance in kilometres by the haversine formula."""
    half_lat, half_lon = F.sin(F.radians(to_lat - lat) / 2), F.sin(F.radians(to_lon - lon) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half_lon * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
