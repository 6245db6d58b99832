"""Shards of rows that lack an id. All rows are made up for the test."""

from pyspark.sql import functions as F

from pricescope.llm.sharding import shuffled_shards


def test_rows_without_an_id_spread_over_buckets(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "x" * 99)] * 400 + [(i, "y" * 99) for i in range(400)], "doc_id long, text string")
    collect_list = F.collect_list

    def bounded(column):
        small = F.when(F.count("*") < 60, True).otherwise(F.raise_error(F.lit("crowded bucket")).cast("boolean"))
        return F.when(small, collect_list(column))

    monkeypatch.setattr(F, "collect_list", bounded)
    rows = shuffled_shards(docs, 4, bucket_bytes=2000).collect()
    assert len(rows) == 800 and len({r.shard for r in rows if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in rows}) == 800
