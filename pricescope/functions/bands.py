"""Price bands of stores, clusters and items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map bands of a store score, cheapest first, with their display colors.
# Each cut is an inclusive upper bound; a score above the last cut is red.
STORE_CUTS = (-8.0, -3.0, 3.0, 8.0)
STORE_BANDS = ("dark_green", "light_green", "yellow", "orange", "red")
STORE_COLORS = ("#006400", "#32CD32", "#FFFF00", "#FF8C00", "#FF0000")

# Bands of the store detail view, which works on the score rounded to one decimal.
DETAIL_BANDS = ("dark_green", "light_green", "neutral", "orange", "higher")

# An item is lower or higher than the market when its gap is beyond this many percent.
ITEM_TOLERANCE = 3.0


def _banded(x: Column, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(x <= cut, label) if expr is None else expr.when(x <= cut, label)
    return expr.when(x.isNotNull(), labels[len(cuts)])


def store_band(x: Column, cuts: Sequence[float] = STORE_CUTS, labels: Sequence[str] = STORE_BANDS) -> Column:
    """Band name of a raw score; NULL stays NULL."""
    return _banded(x, cuts, labels)


def store_color(x: Column, cuts: Sequence[float] = STORE_CUTS, colors: Sequence[str] = STORE_COLORS) -> Column:
    """Display color of a raw score; NULL stays NULL."""
    return _banded(x, cuts, colors)


def detail_band(rounded: Column, cuts: Sequence[float] = STORE_CUTS, labels: Sequence[str] = DETAIL_BANDS) -> Column:
    """Band of the detail view for a score already rounded, NULL read as 0."""
    return _banded(F.coalesce(rounded, F.lit(0.0)), cuts, labels)


def item_band(gap: Column, tolerance: float = ITEM_TOLERANCE) -> Column:
    """``lower`` below -tolerance, ``higher`` above it, else ``neutral`` (NULL included)."""
    return F.when(gap < -tolerance, "lower").when(gap > tolerance, "higher").otherwise("neutral")
