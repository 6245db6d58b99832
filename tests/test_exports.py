"""Published files: strict JSON, one feature per store, all-or-nothing runs and idempotent loads."""

import glob
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from pricescope.plans import exports, ingest, price_index
from pricescope.schemas import PRICE_SNAPSHOTS
from pricescope.sources import publish
from pricescope.sources.tables import SchemaMismatch
from tests.conftest import normalized, scale_dir


def strict_load(path):
    def reject(value):
        raise ValueError(f"non-finite number {value} in {path}")

    with open(path, encoding="utf-8") as f:
        return json.load(f, parse_constant=reject)


def collection_files(folder):
    return sorted(glob.glob(f"{folder}/shard=*/part-*"))


def latest(root):
    runs = sorted(glob.glob(f"{root}/_commits/run=*"))
    return f"{root}/{os.path.basename(runs[-1])}"


def test_scores_geojson_is_strict_ordered_and_complete(spark, scratch):
    tables = scale_dir("odd")
    features = exports.scores_to_geojson(spark, tables, output_dir=scratch)
    (path,) = collection_files(f"{latest(scratch + '/scores_geojson')}/geojson")
    doc = strict_load(path)
    codes = [f["properties"]["store_code"] for f in doc["features"]]
    assert codes == sorted(codes) == sorted(r["store_code"] for r in features.collect())
    index = {r["store_code"]: r for r in price_index.scores(spark, tables).collect()}
    for feature in doc["features"]:
        lon, lat = feature["geometry"]["coordinates"]
        src = index[feature["properties"]["store_code"]]
        assert (lon, lat) == (src["longitude"], src["latitude"]) and lon != 0 and lat != 0
        assert "average_price_diff" in feature["properties"]
    dropped = [r for r in index.values() if r["latitude"] in (None, 0) or r["longitude"] in (None, 0)
               or math.isnan(r["latitude"] or 0) or math.isnan(r["longitude"] or 0)]
    assert len(doc["features"]) + len(dropped) == len(index)


def test_sharded_geojson_partitions_the_features(spark, scratch):
    tables = scale_dir("sf0.01")
    rows = exports.sharded_store_geojson(spark, tables, shards=8, output_dir=scratch).collect()
    files = collection_files(f"{latest(scratch + '/sharded_geojson')}/geojson")
    assert len(files) == 8
    seen = []
    for path in files:
        shard = int(path.split("shard=")[1].split("/")[0])
        for feature in strict_load(path)["features"]:
            seen.append((shard, feature["properties"]["store_code"]))
    assert sorted(seen) == sorted((r["shard"], r["store_code"]) for r in rows)
    assert len({code for _, code in seen}) == len(seen)
    single = exports.scores_to_geojson(spark, tables, output_dir=scratch, report_dropped=False)
    assert normalized([tuple(r)[1:] for r in rows]) == normalized(single.collect())


def test_geojson_round_trip_loses_nothing(spark, scratch):
    tables = scale_dir("odd")
    back = exports.read_geojson_stores(spark, tables, output_dir=scratch)
    written = exports.scores_to_geojson(spark, tables, output_dir=scratch, report_dropped=False)
    assert normalized(back.collect()) == normalized(written.collect())


def test_store_documents_are_strict_and_complete(spark, scratch):
    tables = scale_dir("odd")
    headers = {r["store_code"]: r for r in exports.publish_store_documents(spark, tables, output_dir=scratch).collect()}
    roots = glob.glob(f"{scratch}/store_documents/snapshot_date=*")
    (root,) = roots
    folder = f"{latest(root)}/documents"
    docs = {}
    for path in glob.glob(f"{folder}/store_code=*/part-*"):
        doc = strict_load(path)
        docs[doc["store_code"]] = doc
    assert docs.keys() == headers.keys()
    for code, doc in docs.items():
        assert len(doc["prices"]) == doc["item_count"] == headers[code]["item_count"]
        keys = [(i["itemcode"], i["price"]) for i in doc["prices"]]
        assert keys == sorted(keys)
        assert all(len(i) == 8 for i in doc["prices"])
        gaps = [i["price_diff_pct"] for i in doc["prices"] if i["price_diff_pct"] is not None]
        if gaps:
            assert abs(sum(gaps) / len(gaps) - doc["average_price_diff"]) < 1e-9 * max(1, abs(doc["average_price_diff"]))
        else:
            assert doc["average_price_diff"] is None


def test_publish_snapshot_commits_all_outputs(spark, scratch):
    tables = scale_dir("sf0.001")
    (row,) = exports.publish_snapshot(spark, tables, output_dir=scratch).collect()
    (root,) = glob.glob(f"{scratch}/site/snapshot_date=*")
    run = latest(root)
    assert row["stores_scored"] == spark.read.parquet(f"{run}/scores").count()
    assert row["features_written"] == len(strict_load(collection_files(f"{run}/geojson")[0])["features"])
    assert row["documents_written"] == len(glob.glob(f"{run}/documents/store_code=*"))
    assert row["stores_rejected"] == row["stores_scored"] - row["features_written"]
    again = exports.publish_snapshot(spark, tables, output_dir=scratch).collect()
    assert again == [row]
    assert len(glob.glob(f"{root}/_commits/run=*")) == 2


def test_uncommitted_run_is_never_read(spark, scratch):
    root = f"{scratch}/site"
    rid, folder = publish.new_run(root)
    spark.range(3).write.parquet(f"{folder}/scores")
    publish.commit(spark, root, rid)
    _, half_written = publish.new_run(root)
    spark.range(10).write.parquet(f"{half_written}/scores")
    assert publish.read_latest(spark, root, "scores").count() == 3


def test_load_rejects_schema_change(spark, scratch):
    bad = spark.createDataFrame([("a", "1")], "store_code string, itemcode string")
    bad.write.parquet(f"{scratch}/bad.parquet")
    with pytest.raises(SchemaMismatch):
        ingest.load_uploads(spark, f"{scratch}/bad.parquet", f"{scratch}/c", f"{scratch}/q")


def test_load_is_idempotent_and_quarantines_missing_keys(spark, scratch):
    tables = scale_dir("odd")
    source = f"{tables}/price_snapshots.parquet"
    first = ingest.load_uploads(spark, source, f"{scratch}/c", f"{scratch}/q")
    second = ingest.load_uploads(spark, source, f"{scratch}/c", f"{scratch}/q")
    assert first == second
    raw = spark.read.schema(PRICE_SNAPSHOTS).parquet(source)
    assert first["read"] == raw.count()
    missing = raw.filter(F.col("store_code").isNull() | F.col("itemcode").isNull() | F.col("upload_date").isNull())
    assert first["quarantined"] == missing.count()
    reasons = {r["reason"] for r in ingest.quarantined_uploads(spark, f"{scratch}/q").collect()}
    assert reasons <= {"missing_store", "missing_item", "missing_date"}
