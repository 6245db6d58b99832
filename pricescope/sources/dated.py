"""Tables kept by date, whose dates are replaced as a whole.

New rows go to a folder of their own. Only when all of them are written does a
small record make them the rows of their dates, so a failed run leaves every
date as it was, and readers never see a date in parts. A rerun writes the same
dates again under a newer record. Earlier versions stay until the folder's
expiry rule removes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricescope.session import run_id
from pricescope.sources.publish import is_missing

_RECORD = "day date, version string"


def _records(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every date."""
    try:
        written = spark.read.schema(_RECORD).json(f"{root}/_versions/*")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        written = spark.createDataFrame([], _RECORD)
    return written.groupBy("day").agg(F.max("version").alias("version"))


def stored_dates(spark: SparkSession, root: str) -> list[date]:
    """The dates that the table holds, those without rows included."""
    return [r["day"] for r in _records(spark, root.rstrip("/")).orderBy("day").collect()]


def replace_dates(table: DataFrame, root: str, dates: Sequence[date], date_column: str = "upload_date") -> None:
    """Make the rows of ``table`` the only ones of ``dates``; a date without rows becomes empty.

    Rows of other dates must not be in ``table``.
    """
    root, version = root.rstrip("/"), run_id()
    spark = table.sparkSession
    table.hint("rebalance", date_column).write.mode("errorifexists").partitionBy(date_column).parquet(f"{root}/version={version}")
    record = spark.createDataFrame([(day, version) for day in dates], _RECORD)
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/_versions/version={version}")


def read_dates(spark: SparkSession, root: str, schema: T.StructType, date_column: str = "upload_date") -> DataFrame:
    """The current rows of every date, with the columns of ``schema``."""
    root = root.rstrip("/")
    newest = _records(spark, root)
    if newest.isEmpty():
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
    rows = spark.read.schema(stored).option("basePath", root).parquet(f"{root}/version=*")
    return rows.join(newest.withColumnRenamed("day", date_column), [date_column, "version"], "left_semi").select(*schema.names)
