"""How prices move between snapshot dates, from products that the same store sells on both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Prices that rise or fall by more than this factor between two dates are taken for typing errors.
LARGEST_MOVE = 10


def matched_moves(pairs: DataFrame, largest_move: int = LARGEST_MOVE) -> DataFrame:
    """Price ratio of each store and product between a date and the one before it: ``upload_date, ratio``.

    The date before is the closest earlier one that ``pairs`` holds at all; a
    pair that skips it is not compared. A pair has one row for each date, so
    the rows that have to meet are few however large a store is.
    """
    days = Window.orderBy("upload_date")
    before = pairs.select("upload_date").distinct().withColumn("date_before", F.lag("upload_date").over(days))
    own = Window.partitionBy("store_code", "itemcode").orderBy("upload_date")
    moved = pairs.select(
        "upload_date",
        F.col("price_sum").cast("decimal(20,2)").alias("total"),
        F.col("price_rows").cast("decimal(12,0)").alias("rows"),
        F.lag("upload_date").over(own).alias("date_seen"),
        F.lag(F.col("price_sum").cast("decimal(20,2)")).over(own).alias("total_before"),
        F.lag(F.col("price_rows").cast("decimal(12,0)")).over(own).alias("rows_before"),
    )
    moved = moved.join(before, "upload_date").where(F.col("date_seen") == F.col("date_before"))
    # Mean prices compared without dividing, so that an exactly tenfold move still counts.
    now, then = F.col("total") * F.col("rows_before"), F.col("total_before") * F.col("rows")
    kept = moved.where((now <= largest_move * then) & (then <= largest_move * now))
    mean, mean_before = (F.col(f"total{x}").cast("double") / F.col(f"rows{x}") for x in ("", "_before"))
    return kept.select("upload_date", (mean / mean_before).alias("ratio"))


def price_inflation_index(pairs: DataFrame) -> DataFrame:
    """One row for each date of ``pairs``, the pair totals by date.

    ``change_pct`` is the geometric mean of the price ratios since the date
    before, less 100 percent, and NULL without pairs to compare.
    ``index_level`` links the changes, from 100 on the first date.
    """
    pairs = pairs.where("itemcode is not null")
    moves = matched_moves(pairs).groupBy("upload_date").agg(F.count("*").alias("matched_pairs"), F.avg(F.log("ratio")).alias("mean_log"))
    days = Window.orderBy("upload_date")
    by_date = pairs.select("upload_date").distinct().join(moves, "upload_date", "left")
    return by_date.select(
        "upload_date",
        F.lag("upload_date").over(days).alias("previous_date"),
        F.coalesce("matched_pairs", F.lit(0)).cast("long").alias("matched_pairs"),
        (F.expm1("mean_log") * 100).alias("change_pct"),
        (100 * F.exp(F.sum(F.coalesce("mean_log", F.lit(0.0))).over(days))).alias("index_level"),
    )
