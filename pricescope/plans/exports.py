"""Publishing jobs: GeoJSON store maps, per-store documents and the whole-snapshot refresh."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.functions.cleaning import sanitize_for_json
from pricescope.functions.geo import finite
from pricescope.operators import items as item_ops
from pricescope.operators import geo, stores
from pricescope.operators.index import POPULAR_MORE_THAN, attach_store_fields, market_averages, pair_gaps, store_scores
from pricescope.plans.price_index import index_parts
from pricescope.schemas import SCORE_COLUMNS, STORE_DIRECTORY
from pricescope.session import materialize, output_root
from pricescope.sources import documents, geojson, publish
from pricescope.sources.tables import read_catalog, read_chain_logos, read_prices, read_stores

log = logging.getLogger(__name__)

FEATURE_COLUMNS = [
    "store_code",
    "longitude",
    "latitude",
    "store_name",
    "chainname",
    "subchainname",
    "storeid",
    "address",
    "city",
    "zipcode",
    "average_price_diff",
    "popular_item_count",
]
PROPERTIES = [c for c in SCORE_COLUMNS if c not in ("latitude", "longitude")]


def exportable(index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stores with usable coordinates, and the others with the reason they are skipped.

    Coordinates must be present, finite and non-zero; ranges are not checked.
    """
    def problem(c: str) -> F.Column:
        x = F.col(c)
        return F.when(x.isNull(), f"missing_{c}").when(~finite(x), f"non_finite_{c}").when(x == 0, f"zero_{c}")

    reason = F.coalesce(problem("latitude"), problem("longitude"))
    flagged = index.withColumn("reason", reason)
    kept = flagged.filter(F.col("reason").isNull()).drop("reason")
    dropped = flagged.filter(F.col("reason").isNotNull()).select("store_code", "reason")
    return kept, dropped


def store_features(index: DataFrame) -> DataFrame:
    """The feature rows of the score export: sanitized values in feature column order."""
    kept, _ = exportable(index)
    return sanitize_for_json(kept.select(*FEATURE_COLUMNS))


def write_store_geojson(features: DataFrame, path: str, shards: int = 1) -> None:
    rows = geojson.prepare_features(features, PROPERTIES)
    geojson.write_collections(rows, path, shards=shards)


def report_rejects(rejects: DataFrame, folder: str, key: str, what: str) -> None:
    """Write skipped rows with their reasons to ``<folder>/rejects`` and log them.

    The table is the complete list, ordered by ``key``; the job's own log
    gives the total and where the list is.
    """
    rejects.orderBy(key).write.mode("errorifexists").parquet(f"{folder}/rejects")
    stored = rejects.sparkSession.read.parquet(f"{folder}/rejects")
    total = stored.count()
    log.info("skipped %d %s rows in total; all are listed in %s/rejects", total, what, folder)


def _stored_scores(spark: SparkSession, parts, folder: str) -> DataFrame:
    """Write the run's score table once and read it back for every output built on it."""
    parts.store_index().write.mode("errorifexists").parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def scores_to_geojson(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    output_dir: str | None = None,
    report_dropped: bool = True,
) -> DataFrame:
    """Publish the store scores as one strict GeoJSON point collection.

    The scores are stored once in a new run folder; the collection is written
    from them and the run is committed only after the write succeeded, so the
    previous file stays served until then. Each dropped store is logged with
    its reason. Returns the feature rows, built from the stored scores.
    """
    parts = index_parts(spark, tables_dir, upload_date)
    root = f"{output_dir or output_root(spark, tables_dir)}/scores_geojson"
    rid, folder = publish.new_run(root)
    index = _stored_scores(spark, parts, folder)
    features = store_features(index)
    write_store_geojson(features, f"{folder}/geojson", shards=1)
    if report_dropped:
        report_rejects(exportable(index)[1], folder, "store_code", "store")
    publish.commit(spark, root, rid)
    return features


def sharded_store_geojson(
    spark: SparkSession,
    tables_dir: str,
    shards: int = 8,
    upload_date: date | str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the store features as ``shards`` GeoJSON collections, each valid on its own.

    A store's shard is a hash of its code, so no feature is written twice.
    """
    parts = index_parts(spark, tables_dir, upload_date)
    root = f"{output_dir or output_root(spark, tables_dir)}/sharded_geojson"
    rid, folder = publish.new_run(root)
    features = store_features(_stored_scores(spark, parts, folder))
    with_shard = features.withColumn("shard", F.pmod(F.xxhash64("store_code"), F.lit(shards)).cast("int"))
    rows = geojson.prepare_features(with_shard, PROPERTIES)
    geojson.write_collections(rows, f"{folder}/geojson", shards=shards, shard_col="shard")
    publish.commit(spark, root, rid)
    return with_shard.select("shard", *FEATURE_COLUMNS)


def price_heatmap(
    spark: SparkSession,
    tables_dir: str,
    radius_km: float = geo.HEAT_RADIUS_KM,
    upload_date: date | str | None = None,
    output_dir: str | None = None,
    shards: int = 1,
) -> DataFrame:
    """Publish how cheap or dear each neighbourhood is, as a point collection of grid cells for the map's heat layer.

    Stores beyond 85 degrees north or south, where the map ends, are left out.
    """
    parts = index_parts(spark, tables_dir, upload_date)
    root = f"{output_dir or output_root(spark, tables_dir)}/price_heatmap"
    rid, folder = publish.new_run(root)
    placed = exportable(parts.store_index())[0].where(F.col("latitude").between(-85, 85) & F.col("longitude").between(-180, 180))
    geo.price_heatmap(placed, radius_km).write.mode("errorifexists").parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    ordered = cells.withColumn("cell", F.format_string("%d/%d", "cell_y", "cell_x"))
    features = geojson.prepare_features(ordered, ["cell_x", "cell_y", "store_count", "heat"])
    geojson.write_collections(features, f"{folder}/geojson", shards=shards, order_by="cell")
    publish.commit(spark, root, rid)
    return cells


def read_geojson_stores(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the score collection, then load it back into store rows."""
    scores_to_geojson(spark, tables_dir, output_dir=output_dir, report_dropped=False)
    root = f"{output_dir or output_root(spark, tables_dir)}/scores_geojson"
    rid = publish.latest_run(spark, root)
    path = f"{publish.run_path(root, rid)}/geojson"
    properties = spark.createDataFrame([], STORE_DIRECTORY).select(
        "store_code",
        F.col("storename").alias("store_name"),
        "chainname",
        "subchainname",
        "storeid",
        "address",
        "city",
        "zipcode",
        F.lit(None).cast("double").alias("average_price_diff"),
        F.lit(None).cast("long").alias("popular_item_count"),
    ).schema
    return geojson.read_collections(spark, path, properties).select(*FEATURE_COLUMNS)


def sanitize_store_directory(spark: SparkSession, tables_dir: str, decimals_as_text: bool = False) -> DataFrame:
    """The store directory made safe for strict JSON: non-finite coordinates become NULL."""
    return sanitize_for_json(read_stores(spark, tables_dir), decimals_as_text)


def price_list_parts(
    spark: SparkSession, tables_dir: str, upload_date: date | str | None = None, with_name_places: bool = False
):
    parts = index_parts(spark, tables_dir, upload_date)
    price_list = item_ops.store_price_list(
        read_prices(spark, tables_dir),
        read_stores(spark, tables_dir),
        read_catalog(spark, tables_dir),
        parts.averages,
        parts.snapshot_date,
        with_name_places,
    )
    return parts, price_list


def _stored_price_list(spark: SparkSession, tables_dir: str, parts, averages: DataFrame, folder: str) -> DataFrame:
    """Write the run's price list once; headers and documents are both built from it."""
    item_ops.store_price_list(
        read_prices(spark, tables_dir),
        read_stores(spark, tables_dir),
        read_catalog(spark, tables_dir),
        averages,
        parts.snapshot_date,
    ).write.mode("errorifexists").parquet(f"{folder}/price_list")
    return spark.read.parquet(f"{folder}/price_list")


def _write_documents(spark: SparkSession, tables_dir: str, price_list: DataFrame, folder: str) -> DataFrame:
    item_ops.document_headers(price_list, read_stores(spark, tables_dir)).write.mode("errorifexists").parquet(
        f"{folder}/document_headers"
    )
    headers = spark.read.parquet(f"{folder}/document_headers")
    documents.write_documents(headers, price_list, f"{folder}/documents")
    return headers


def publish_store_documents(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one JSON price document per store and return the document headers.

    Documents go to ``<output>/store_documents/snapshot_date=<D>/run=<id>/``;
    a rerun for the same date writes a new run and commits it, replacing
    what readers see for that date. The price list is stored once in the run
    and both the headers and the documents are built from it.
    """
    parts = index_parts(spark, tables_dir, upload_date)
    root = f"{output_dir or output_root(spark, tables_dir)}/store_documents/snapshot_date={parts.snapshot_date}"
    rid, folder = publish.new_run(root)
    price_list = _stored_price_list(spark, tables_dir, parts, parts.averages, folder)
    headers = _write_documents(spark, tables_dir, price_list, folder)
    publish.commit(spark, root, rid)
    return headers


def publish_snapshot(
    spark: SparkSession,
    tables_dir: str,
    upload_date: date | str | None = None,
    more_than: int = POPULAR_MORE_THAN,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh everything the site serves for one snapshot, all or nothing.

    Scores and market averages (Parquet), the store map collection and the
    store documents are written into one new run folder; the run is
    committed only after all of them succeeded, so a failure leaves the
    previous run served and a rerun starts from scratch in a fresh folder.
    Each intermediate is stored once and read by every output built on it.
    Returns one summary row.
    """
    parts = index_parts(spark, tables_dir, upload_date, more_than)
    root = f"{output_dir or output_root(spark, tables_dir)}/site/snapshot_date={parts.snapshot_date}"
    rid, folder = publish.new_run(root)

    # The snapshot is scanned once: its pair totals are stored, and the
    # averages and the scores are both derived from the stored pairs.
    parts.pairs.write.mode("errorifexists").parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    market_averages(pairs, parts.catalog, more_than).write.mode("errorifexists").parquet(f"{folder}/averages")
    averages = spark.read.parquet(f"{folder}/averages")
    attach_store_fields(store_scores(pair_gaps(pairs, averages)), parts.stores).write.mode("errorifexists").parquet(
        f"{folder}/scores"
    )
    index = spark.read.parquet(f"{folder}/scores")
    features = store_features(index)
    write_store_geojson(features, f"{folder}/geojson")
    report_rejects(exportable(index)[1], folder, "store_code", "store")
    price_list = _stored_price_list(spark, tables_dir, parts, averages, folder)
    headers = _write_documents(spark, tables_dir, price_list, folder)
    publish.commit(spark, root, rid)

    scored = index.count()
    written = features.count()
    docs = headers.count()
    summary = [(parts.snapshot_date, scored, written, scored - written, docs)]
    return spark.createDataFrame(
        summary,
        "snapshot_date date, stores_scored long, features_written long, stores_rejected long, documents_written long",
    )


def map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marker layer of the store map: every exportable store the default filter shows.

    The scores are stored once and read for features, filter and logos.
    """
    index = materialize(index_parts(spark, tables_dir).store_index(), "marker-scores")
    logos = stores.resolve_chains(index, read_chain_logos(spark, tables_dir))
    return stores.map_markers(store_features(index), stores.filter_stores(index), logos)
