"""Numbers that tell the rows of a table apart, whether or not the table has a key of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.session import ROW_KEY, materialize, with_row_keys

# With more files than this their numbers are not broadcast (about 200 bytes each).
MAX_FILES = 200_000
# A file's number stands above the place of the row in it.
PLACE_BITS = 40


def _is_parquet_read(rows: DataFrame) -> bool:
    """Whether ``rows`` are files as they are, so that every row has a place in a file of its own."""
    plan = rows._jdf.queryExecution().analyzed()
    return plan.nodeName().startswith("LogicalRelation") and "parquet" in plan.toString().split("\n")[0]


def keyed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number in ``ROW_KEY`` that no two of them share, equal rows included.

    A table that is read straight from Parquet files is not stored again: a
    row's number comes from its file and its place there, and is the same
    however often and in whatever parts the files are read. Anything else is
    stored once with its numbers.
    """
    if not _is_parquet_read(rows):
        return with_row_keys(rows, name)
    names = rows.select(F.col("_metadata.file_path").alias("stored_row_file")).distinct()
    numbers = materialize(names.withColumn("stored_row_file_number", F.row_number().over(Window.orderBy("stored_row_file")).cast("long")), f"{name}-files")
    if numbers.count() > MAX_FILES:
        return with_row_keys(rows, name)
    placed = rows.select("*", F.col("_metadata.file_path").alias("stored_row_file"), F.col("_metadata.row_index").alias("stored_row_place"))
    key = F.shiftleft("stored_row_file_number", PLACE_BITS) + F.col("stored_row_place")
    return placed.join(F.broadcast(numbers), "stored_row_file").select(*[F.col(f"`{c}`") for c in rows.columns], key.alias(ROW_KEY))
