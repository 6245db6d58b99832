"""Versioned publishing: all outputs of a run appear together, or not at all.

A run writes every output into a fresh folder ``<root>/run=<id>/`` and, only
after all writes succeeded, a commit marker ``<root>/_commits/run=<id>/``.
Readers take the newest committed run. A failed or interrupted run leaves an
uncommitted folder that no reader sees, and a rerun starts in a new folder,
so no half-written file is ever served and nothing is deleted.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricescope.session import run_id

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("run", T.StringType()), T.StructField("committed_at", T.TimestampType())]
)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been published yet, and not for another reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def new_run(root: str) -> tuple[str, str]:
    """A new run id and its folder under ``root``."""
    rid = run_id()
    return rid, f"{root.rstrip('/')}/run={rid}"


def commit(spark: SparkSession, root: str, rid: str) -> None:
    """Mark run ``rid`` complete; written last, after every output of the run."""
    marker = spark.createDataFrame([(rid, datetime.now(timezone.utc).replace(tzinfo=None))], _COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_commits/run={rid}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run under ``root``, or None when none is committed."""
    try:
        runs = spark.read.schema(_COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits/*")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    row = runs.agg(F.max("run").alias("run")).first()
    return None if row is None else row["run"]


def run_path(root: str, rid: str) -> str:
    return f"{root.rstrip('/')}/run={rid}"


def read_latest(spark: SparkSession, root: str, name: str, reader=None) -> DataFrame:
    """Read output ``name`` of the newest committed run (Parquet unless ``reader`` is given)."""
    rid = latest_run(spark, root)
    if rid is None:
        raise FileNotFoundError(f"no committed run under {root}")
    path = f"{run_path(root, rid)}/{name}"
    return reader(path) if reader else spark.read.parquet(path)


def write_attempt(df: DataFrame, root: str, key: str, attempt: str, partition_by: str | None = None) -> None:
    """Write ``df`` as attempt ``attempt`` of unit ``key`` (e.g. a stream batch), never over another."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{root.rstrip('/')}/unit={key}/attempt={attempt}")


def commit_attempt(spark: SparkSession, root: str, key: str, attempt: str) -> None:
    marker = spark.createDataFrame([(key, attempt)], "unit string, attempt string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_commits/unit={key}/attempt={attempt}")


def read_committed(spark: SparkSession, root: str, schema: T.StructType, key: str = "*") -> DataFrame:
    """Rows of the newest committed attempt of every unit under ``root``, or of unit ``key``; uncommitted attempts are ignored."""
    base = root.rstrip("/")
    try:
        commits = spark.read.schema("unit string, attempt string").json(f"{base}/_commits/unit={key}/*")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    chosen = commits.groupBy("unit").agg(F.max("attempt").alias("attempt"))
    if chosen.isEmpty():
        return spark.createDataFrame([], schema)
    with_keys = T.StructType([*schema.fields, T.StructField("unit", T.StringType()), T.StructField("attempt", T.StringType())])
    data = spark.read.schema(with_keys).option("basePath", base).parquet(f"{base}/unit={key}/attempt=*")
    return data.join(chosen, ["unit", "attempt"], "left_semi").select(*[f.name for f in schema.fields])
