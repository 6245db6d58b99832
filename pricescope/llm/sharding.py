"""Shuffled shards by a two-pass external shuffle.

The first pass scatters records over buckets that fit into memory, by seeded
hashes. The second pass loads one bucket at a time, shuffles it in memory
(Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it out. Every record
is moved once, and no task ever holds more than a few buckets.

The shard of a record depends on its key and the number of shards only: the
highest of one hash for each shard wins. One shard more therefore takes records
into itself and moves none between the others. The bucket depends on the row, so
that rows that share or lack a key do not meet in one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricescope.llm.row_keys import keyed
from pricescope.session import ROW_KEY

SHARDS = 8
SEED = 20240607
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard, from 0 on, whose hash with ``key`` is the highest."""
    ranked = [F.struct(F.xxhash64(F.lit(seed), F.lit(shard), key).alias("rank"), F.lit(shard).alias("shard")) for shard in range(shards)]
    return (F.greatest(*ranked) if shards > 1 else ranked[0])["shard"]


def text_bytes(text: str = "text") -> Column:
    """Size of a record: the UTF-8 bytes of its text, and one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _bucket(rows: DataFrame, shards: int, seed: int, bucket_bytes: int) -> Column:
    """A bucket for each of ``rows(shard, text)``; every shard has as many buckets as its texts fill."""
    sizes = dict(rows.groupBy("shard").agg(F.sum(text_bytes())).collect())
    buckets = F.array(*[F.lit(max(1, -(-sizes.get(shard, 0) // bucket_bytes))).cast("long") for shard in range(shards)])
    return F.pmod(F.xxhash64(F.lit(seed + 1), ROW_KEY), buckets[F.col("shard")])


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal ``docs(doc_id, text, ...)`` into shards, each in random order.

    Returns all columns of ``docs`` with ``shard`` and ``slot``, the record's
    place in its shard: 0, 1, 2 and so on without gaps. Every input row is
    returned once, rows with a null text or doc_id and repeated rows included.
    Columns of ``docs`` named ``shard`` or ``slot`` are replaced. A table
    without rows gives none.
    """
    rows = keyed(docs, "shard-rows").drop("shard", "slot").withColumn("shard", shard_of(F.col("doc_id"), shards, seed))
    bucket = _bucket(rows, shards, seed, bucket_bytes).alias("bucket")
    placed = rows.select(F.struct(F.xxhash64(F.lit(seed + 2), ROW_KEY).alias("rank"), F.struct("*").alias("row")).alias("record"), "shard", bucket)
    counts = rows.select("shard", bucket).groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    filled = placed.repartition("shard", "bucket").groupBy("shard", "bucket").agg(F.collect_list("record").alias("records"))
    # Sorted first, so that a task that runs again shuffles the same list.
    shuffled = filled.withColumn("records", F.shuffle(F.sort_array("records"), seed))
    dealt = shuffled.join(offsets, ["shard", "bucket"]).select("shard", "offset", F.posexplode("records").alias("at", "record"))
    return dealt.select("record.row.*", (F.col("offset") + F.col("at")).cast("long").alias("slot")).drop(ROW_KEY)


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write shuffled shards as Parquet folders ``shard=0``, ``shard=1`` and so on, with ``slot`` as a column."""
    shuffled_shards(docs, shards, seed).write.mode("errorifexists").partitionBy("shard").parquet(path)
