"""Streaming jobs over price rows arriving as files in a landing folder.

All of them keep their progress in a checkpoint folder, so a stopped job
resumes where it left off: Spark replays a batch whose output was not
committed, and every output is written so that a replay adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricescope.operators.history import latest_prices
from pricescope.operators.index import POPULAR_MORE_THAN, eligible_stores, pair_totals, scores_from_pairs
from pricescope.operators.quality import split_uploads
from pricescope.schemas import PRICE_SNAPSHOTS
from pricescope.session import run_id
from pricescope.sources import publish

CURATED_COLUMNS = [f.name for f in PRICE_SNAPSHOTS.fields]

PAIR_STATS = T.StructType(
    [
        T.StructField("upload_date", T.DateType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("itemcode", T.LongType()),
        T.StructField("price_sum", T.DecimalType(32, 2)),
        T.StructField("price_rows", T.LongType()),
        T.StructField("price_min", T.DecimalType(12, 2)),
        T.StructField("price_max", T.DecimalType(12, 2)),
    ]
)
DATES_SEEN = T.StructType([T.StructField("upload_date", T.DateType())])


def price_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Price rows arriving as Parquet files, read with the declared schema."""
    reader = spark.readStream.schema(PRICE_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _with_trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_price_ingest(
    spark: SparkSession,
    source_dir: str,
    curated_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Append arriving rows to the curated table, rows without a full key to the quarantine.

    Both outputs use Spark's file sink, which records each batch's files in
    a log inside the output folder: readers only see committed batches and a
    replayed batch is not written twice. Rows are applied to their own
    ``upload_date`` however late they arrive; there is no lateness cut-off.
    """
    stream = price_stream(spark, source_dir, max_files_per_trigger)
    kept, rejected = split_uploads(stream)
    outputs = [
        (kept.select(*CURATED_COLUMNS), curated_dir, "curated"),
        (rejected.select(*CURATED_COLUMNS, "reason"), quarantine_dir, "quarantine"),
    ]
    queries = []
    for df, path, name in outputs:
        writer = (
            df.writeStream.format("parquet")
            .partitionBy("upload_date")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
            .outputMode("append")
        )
        queries.append(_with_trigger(writer, available_now).start())
    return queries


def start_snapshot_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep per-``upload_date`` row counts and the latest arrival time current.

    The counts live in Spark's state store (one small row per date, NULL
    date included). After each batch the whole table is published as a new
    committed run, so readers always see one complete version.
    """
    counts = price_stream(spark, source_dir, max_files_per_trigger).groupBy("upload_date").agg(
        F.count(F.lit(1)).alias("record_count"), F.max("received_at").alias("last_received")
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        rid = f"{batch_id:012d}-{run_id()}"
        batch.write.mode("errorifexists").parquet(f"{publish.run_path(output_dir, rid)}/counts")
        publish.commit(batch.sparkSession, output_dir, rid)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _with_trigger(writer, available_now).start()


def read_snapshot_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest published snapshot counts."""
    return publish.read_latest(spark, output_dir, "counts")


def store_index_updater(
    stores: DataFrame,
    catalog: DataFrame,
    state_dir: str,
    publish_dir: str,
    more_than: int = POPULAR_MORE_THAN,
) -> Callable[[DataFrame, int], None]:
    """The per-batch step of the live store index.

    A batch is reduced to pair totals per ``(upload_date, store_code,
    itemcode)`` of its eligible rows and to the dates it holds; both are
    appended under ``state_dir`` as one committed attempt of that batch. The
    scores of the latest date are then recomputed from the pair totals of
    that date alone and published as a new committed run.
    """
    eligible = eligible_stores(stores).select("store_code")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = run_id()
        key = f"{batch_id:012d}"
        rows = batch.filter(F.col("upload_date").isNotNull())
        positive = rows.filter(F.col("itemprice") > 0).join(eligible, "store_code", "left_semi")
        pairs = pair_totals(positive, ["upload_date"]).select(
            "upload_date",
            "store_code",
            "itemcode",
            F.col("price_sum").cast("decimal(32,2)").alias("price_sum"),
            "price_rows",
            "price_min",
            "price_max",
        )
        publish.write_attempt(pairs, f"{state_dir}/pairs", key, attempt, partition_by="upload_date")
        publish.write_attempt(rows.select("upload_date").distinct(), f"{state_dir}/dates", key, attempt)
        publish.commit_attempt(spark, f"{state_dir}/pairs", key, attempt)
        publish.commit_attempt(spark, f"{state_dir}/dates", key, attempt)

        latest = publish.read_committed(spark, f"{state_dir}/dates", DATES_SEEN).agg(F.max("upload_date")).first()[0]
        if latest is None:
            return
        stats = publish.read_committed(spark, f"{state_dir}/pairs", PAIR_STATS)
        current = stats.filter(F.col("upload_date") == F.lit(latest)).drop("upload_date")
        scores = scores_from_pairs(current, stores, catalog, more_than)
        rid = f"{batch_id:012d}-{attempt}"
        scores.withColumn("snapshot_date", F.lit(latest)).write.mode("errorifexists").parquet(
            f"{publish.run_path(publish_dir, rid)}/scores"
        )
        publish.commit(spark, publish_dir, rid)

    return update


def start_store_index(
    spark: SparkSession,
    source_dir: str,
    stores: DataFrame,
    catalog: DataFrame,
    state_dir: str,
    publish_dir: str,
    checkpoint_dir: str,
    more_than: int = POPULAR_MORE_THAN,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the store price index of the latest snapshot current while rows stream in."""
    update = store_index_updater(stores, catalog, state_dir, publish_dir, more_than)
    writer = (
        price_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _with_trigger(writer, available_now).start()


def read_store_index(spark: SparkSession, publish_dir: str) -> DataFrame:
    """The newest published live store index, without its snapshot date."""
    return publish.read_latest(spark, publish_dir, "scores").drop("snapshot_date")


def _current_parts(spark: SparkSession, publish_dir: str) -> list[str]:
    """The runs whose rows together make up the newest published prices."""
    if publish.latest_run(spark, publish_dir) is None:
        return []
    return sorted(r["part"] for r in publish.read_latest(spark, publish_dir, "parts").collect())


def _read_parts(spark: SparkSession, publish_dir: str, parts: list[str]) -> DataFrame:
    paths = [f"{publish.run_path(publish_dir, part)}/prices" for part in parts]
    return spark.read.schema(PRICE_SNAPSHOTS).parquet(*paths)


def current_prices_updater(publish_dir: str, merge_after: int = 8) -> Callable[[DataFrame, int], None]:
    """The per-batch step of the current prices.

    A batch is reduced to its own latest prices and published beside those of
    the batches before, so it costs what it holds and not what the table holds.
    Once ``merge_after`` such parts stand side by side, they are merged into one.
    Taking the latest row twice changes nothing, so a replayed batch does no harm.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = publish.latest_run(spark, publish_dir)
        parts = _current_parts(spark, publish_dir)
        rows = batch.select(*CURATED_COLUMNS)
        if len(parts) >= merge_after:
            rows = rows.unionByName(_read_parts(spark, publish_dir, parts))
            parts = []
        # Versions are counted, so that the newest is found whatever a restarted job's clock or batch number says.
        version = 0 if newest is None else int(newest.split("-")[0]) + 1
        rid = f"{version:012d}-{run_id()}"
        folder = publish.run_path(publish_dir, rid)
        latest_prices(rows).write.mode("errorifexists").parquet(f"{folder}/prices")
        listed = spark.createDataFrame([(part,) for part in [*parts, rid]], "part string")
        listed.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/parts")
        publish.commit(spark, publish_dir, rid)

    return update


def start_current_prices(
    spark: SparkSession,
    source_dir: str,
    publish_dir: str,
    checkpoint_dir: str,
    merge_after: int = 8,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the latest known price of every product in every store current while rows stream in.

    A late row for an older date never replaces a newer price, and no row is too
    late. The last complete table stays readable while a batch is applied.
    """
    writer = (
        price_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(current_prices_updater(publish_dir, merge_after))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _with_trigger(writer, available_now).start()


def read_current_prices(spark: SparkSession, publish_dir: str) -> DataFrame:
    """The newest published current prices, one row for each store and product."""
    parts = _current_parts(spark, publish_dir)
    if not parts:
        return spark.createDataFrame([], PRICE_SNAPSHOTS)
    rows = _read_parts(spark, publish_dir, parts)
    return rows if len(parts) == 1 else latest_prices(rows)
