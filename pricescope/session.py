"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for. Adaptive execution re-plans joins by
# measured size (broadcast only below the threshold, skew splitting above it)
# and coalesces small shuffle partitions; dynamic overwrite replaces only the
# snapshot dates a run writes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

OUTPUT_ROOT_CONF = "pricescope.output.dir"

# Column that tells the rows of a stored table apart.
ROW_KEY = "stored_row_key"


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "pricescope", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh folder of its own;
    a cluster session without it is an error, because a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="pricescope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Where jobs called without an explicit output folder publish their results.

    The folder is ``pricescope.output.dir`` when set, else a folder under the
    shared checkpoint folder; either way one subfolder per input folder, so
    outputs of different inputs never mix and reruns on the same input
    replace their own earlier results.
    """
    explicit = spark.conf.get(OUTPUT_ROOT_CONF, None)
    base = explicit.rstrip("/") if explicit else f"{checkpoint_root(spark)}/pricescope-output"
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/input-{key}"


def run_id() -> str:
    """A sortable, unique name for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but stores columnar Parquet,
    which is much cheaper to write and to read than checkpointed row
    objects. Each call writes a new folder, so concurrent runs never collide.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{name}-{run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` with a number in ``ROW_KEY`` that no two rows share, equal rows included.

    Spark numbers rows anew on every evaluation; stored, the numbers stay.
    """
    return materialize(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), name)
