"""Batch ingest of raw price uploads into the curated, date-partitioned price table."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricescope.operators.quality import split_uploads
from pricescope.schemas import PRICE_SNAPSHOTS
from pricescope.session import output_root, run_id
from pricescope.sources import publish
from pricescope.sources.tables import check_schema, table_path

log = logging.getLogger(__name__)

CURATED_COLUMNS = [f.name for f in PRICE_SNAPSHOTS.fields]
QUARANTINED = T.StructType([*PRICE_SNAPSHOTS.fields, T.StructField("reason", T.StringType())])


def _upload_key(source: str) -> str:
    return hashlib.sha1(source.encode("utf-8")).hexdigest()


def load_uploads(spark: SparkSession, source: str, curated_path: str, quarantine_path: str) -> dict[str, int]:
    """Validate raw uploads at ``source`` and add them to the curated and quarantine tables.

    The stored schema must equal the declared one. Rows with a complete
    ``(store_code, itemcode, upload_date)`` key go to the curated table as
    uploaded, partitioned by ``upload_date``; the others go to the quarantine
    table with their reason. Both tables hold each source apart: loading it again
    replaces its own earlier rows once the new ones are complete, and late
    rows of another source join the rows that their dates have already. Returns the
    counts of rows read, kept and quarantined by this load, taken from what was
    written.
    """
    check_schema(spark.read.parquet(source).schema, PRICE_SNAPSHOTS, source)
    raw = spark.read.schema(PRICE_SNAPSHOTS).parquet(source)
    kept, rejected = split_uploads(raw)
    key, attempt = _upload_key(source), run_id()
    kept = kept.select(*CURATED_COLUMNS).hint("rebalance", "upload_date")
    publish.write_attempt(kept, curated_path, key, attempt, partition_by="upload_date")
    publish.write_attempt(rejected.select(*CURATED_COLUMNS, "reason"), quarantine_path, key, attempt)
    for path in (quarantine_path, curated_path):
        publish.commit_attempt(spark, path, key, attempt)
    counts = {
        "kept": loaded_rows(spark, source, curated_path).count(),
        "quarantined": publish.read_committed(spark, quarantine_path, QUARANTINED, key).count(),
    }
    counts["read"] = counts["kept"] + counts["quarantined"]
    log.info(
        "price upload %s: read %d, kept %d, quarantined %d",
        source, counts["read"], counts["kept"], counts["quarantined"],
    )
    return counts


def loaded_rows(spark: SparkSession, source: str, curated_path: str) -> DataFrame:
    """The curated rows that ``source`` holds."""
    return publish.read_committed(spark, curated_path, PRICE_SNAPSHOTS, _upload_key(source))


def curated_prices(spark: SparkSession, path: str) -> DataFrame:
    """The curated rows of all sources."""
    return publish.read_committed(spark, path, PRICE_SNAPSHOTS)


def load_price_snapshots(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the raw price table and return the curated rows as written."""
    root = output_dir or output_root(spark, tables_dir)
    curated = f"{root}/curated/price_snapshots"
    source = table_path(tables_dir, "price_snapshots")
    load_uploads(spark, source, curated, f"{root}/quarantine/price_snapshots")
    return loaded_rows(spark, source, curated)


def quarantined_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a quarantine table back, reason included."""
    return publish.read_committed(spark, path, QUARANTINED)
