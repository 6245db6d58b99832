"""Streaming jobs over made-up landing files: restarts neither lose nor repeat rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricescope.operators import index
from pricescope.schemas import PRICE_SNAPSHOTS, PRODUCT_CATALOG, STORE_DIRECTORY
from pricescope.streaming import jobs
from tests.conftest import normalized

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def _batches(spark):
    """Three landing files of made-up uploads; the last one holds late rows of the first date."""
    def row(store, item, price, day, hour):
        return (store, item, None if price is None else Decimal(str(price)), day, dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour))

    first = [row(f"s{i}", 1, 10 + i, D1, i) for i in range(12)] + [row(None, 1, 5, D1, 1), row("s1", None, 5, D1, 2)]
    second = [row(f"s{i}", 2, 20 - i, D2, 40 + i) for i in range(12)] + [row("s3", 2, 7, None, 41)]
    third = [row(f"s{i}", 1, 11, D1, 900 + i) for i in range(3)] + [row("s0", 1, 10, D1, 950)]
    return [spark.createDataFrame(rows, PRICE_SNAPSHOTS) for rows in (first, second, third)]


def _dims(spark):
    stores = spark.createDataFrame(
        [(f"s{i}", f"store {i}", "Chain", "sub", i, "addr", "city", "1", 31.0, 34.8) for i in range(12)], STORE_DIRECTORY
    )
    catalog = spark.createDataFrame([(1, "one", None, None, None), (2, "two", None, None, None)], PRODUCT_CATALOG)
    return stores, catalog


def _land(batch, folder, i):
    batch.coalesce(1).write.parquet(f"{folder}/slice={i:03d}")


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    batches = _batches(spark)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i, batch in enumerate(batches):
        _land(batch, landing, i)
        for q in jobs.start_price_ingest(spark, f"{landing}/*", f"{out}/curated", f"{out}/quarantine", f"{out}/ckpt", 1, True):
            q.awaitTermination()
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    kept = everything.filter("store_code IS NOT NULL AND itemcode IS NOT NULL AND upload_date IS NOT NULL")
    curated = spark.read.parquet(f"{out}/curated").select(*jobs.CURATED_COLUMNS)
    assert normalized(curated.collect()) == normalized(kept.collect())
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["missing_date", "missing_item", "missing_store"]


def test_snapshot_counts_resume_from_checkpoint(spark, scratch):
    batches = _batches(spark)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i, batch in enumerate(batches):
        _land(batch, landing, i)
        jobs.start_snapshot_counts(spark, f"{landing}/*", f"{out}/counts", f"{out}/ckpt", 1, True).awaitTermination()
    got = {r["upload_date"]: (r["record_count"], r["last_received"]) for r in jobs.read_snapshot_counts(spark, f"{out}/counts").collect()}
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = {r[0]: (r[1], r[2]) for r in everything.groupBy("upload_date").agg(F.count("*"), F.max("received_at")).collect()}
    assert got == want


def test_live_index_equals_batch_index(spark, scratch):
    batches = _batches(spark)
    stores, catalog = _dims(spark)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i, batch in enumerate(batches):
        _land(batch, landing, i)
        jobs.start_store_index(
            spark, f"{landing}/*", stores, catalog, f"{out}/state", f"{out}/published", f"{out}/ckpt", 10, 1, True
        ).awaitTermination()
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    expected = index.store_price_comparisons(everything, stores, catalog, more_than=10)
    got = jobs.read_store_index(spark, f"{out}/published")
    assert normalized(got.collect()) == normalized(expected.collect())
    assert got.count() == 12


def test_replayed_or_interrupted_batches_count_once(spark, scratch):
    from pricescope.session import run_id
    from pricescope.sources import publish

    stores, catalog = _dims(spark)
    first, second, _ = _batches(spark)
    state, published = f"{scratch}/state", f"{scratch}/published"
    update = jobs.store_index_updater(stores, catalog, state, published, more_than=10)
    update(first, 0)
    update(first, 0)  # the same batch replayed after a restart
    # An attempt of batch 1 that stopped before its commit marker was written.
    publish.write_attempt(second.select("upload_date").distinct(), f"{state}/dates", f"{1:012d}", run_id())
    update(second, 1)
    expected = index.store_price_comparisons(first.unionByName(second), stores, catalog, more_than=10)
    got = jobs.read_store_index(spark, published)
    assert normalized(got.collect()) == normalized(expected.collect())
    pairs = publish.read_committed(spark, f"{state}/pairs", jobs.PAIR_STATS)
    rows = pairs.agg(F.sum("price_rows")).first()[0]
    dated = first.unionByName(second).filter("upload_date IS NOT NULL AND itemprice > 0")
    eligible = dated.join(stores.select("store_code"), "store_code", "left_semi")
    assert rows == eligible.count() == 24 + 1


def test_current_prices_whatever_the_order(spark, scratch):
    """The newest date wins over the latest arrival; replays, restarts and merged parts change nothing."""
    batches = _batches(spark)
    everything = [tuple(r) for batch in batches for r in batch.collect()]
    expected = {}
    for store, item, price, day, received in everything:
        if None not in (store, item, price, day) and price > 0:
            rank = (day, received, -price)
            expected[store, item] = max(expected.get((store, item), rank), rank)
    expected = [(*pair, -negative, day, received) for pair, (day, received, negative) in expected.items()]
    for name, order in (("forward", (0, 1, 1, 2)), ("backward", (2, 1, 0, 2))):
        update = jobs.current_prices_updater(f"{scratch}/{name}", merge_after=2)
        for i, part in enumerate(order):
            update(batches[part], i)
        assert normalized(jobs.read_current_prices(spark, f"{scratch}/{name}").collect()) == normalized(expected)


def test_current_prices_resume_and_stay_readable(spark, scratch):
    first, second, third = _batches(spark)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    assert jobs.read_current_prices(spark, f"{out}/prices").count() == 0
    for i, batch in enumerate((first, second)):
        _land(batch, landing, i)
        jobs.start_current_prices(spark, f"{landing}/*", f"{out}/prices", f"{out}/ckpt", available_now=True).awaitTermination()
    before = normalized(jobs.read_current_prices(spark, f"{out}/prices").collect())
    assert len(before) == 24
    # A run that stopped before its commit marker was written.
    third.write.parquet(f"{out}/prices/run=000000000009-stopped/prices")
    assert normalized(jobs.read_current_prices(spark, f"{out}/prices").collect()) == before


def test_scores_sum_the_pair_totals_once(spark, scratch):
    stores, catalog = _dims(spark)
    index.pair_totals(_batches(spark)[0]).write.parquet(f"{scratch}/pairs")
    scores = index.scores_from_pairs(spark.read.parquet(f"{scratch}/pairs"), stores, catalog)
    assert len(scores.collect()) == 12
    final_plan = scores._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final_plan
