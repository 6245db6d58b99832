"""Clean, empty and repeated input, and unusual CSV records and documents. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricescope.plans.ingest import curated_prices, load_uploads, quarantined_uploads
from pricescope.plans.price_index import _replace_history, _replace_snapshot
from pricescope.schemas import PRICE_SNAPSHOTS
from pricescope.sources import dated
from pricescope.sources.csv import parse_records
from pricescope.sources.publish import latest_run, run_path

DAY, SEEN = dt.date(2025, 3, 1), dt.datetime(2025, 3, 1, 12)


def upload(spark, path, rows):
    data = [(store, code, Decimal("2.50"), day, SEEN) for store, code, day in rows]
    spark.createDataFrame(data, PRICE_SNAPSHOTS).write.parquet(path)
    return path


def test_loads_count_their_own_rows(spark, scratch):
    curated, quarantine = f"{scratch}/curated", f"{scratch}/quarantine"
    clean = upload(spark, f"{scratch}/a", [("s1", 1, DAY), ("s2", 1, DAY)])
    assert load_uploads(spark, clean, curated, quarantine) == {"kept": 2, "quarantined": 0, "read": 2}
    late = upload(spark, f"{scratch}/b", [("s1", 1, DAY), ("s1", 2, None)])
    for _ in range(2):
        assert load_uploads(spark, late, curated, quarantine) == {"kept": 1, "quarantined": 1, "read": 2}
    assert quarantined_uploads(spark, quarantine).count() == 1
    assert curated_prices(spark, curated).count() == 3


def failing(table):
    """The table with a row more at which every job fails."""
    broken = table.limit(1).withColumn("score", F.raise_error(F.lit("stopped")).cast("double"))
    return table.unionByName(broken)


def test_a_failing_rerun_leaves_the_earlier_table(spark, scratch):
    table = spark.createDataFrame([("s1", 1.0), ("s2", 2.0)], "store_code string, score double")
    dated_table = table.withColumn("upload_date", F.lit(DAY))
    _replace_snapshot(table, f"{scratch}/one", DAY)
    _replace_history(dated_table, f"{scratch}/all")
    with pytest.raises(Exception, match="stopped"):
        _replace_snapshot(failing(table), f"{scratch}/one", DAY)
    with pytest.raises(Exception, match="stopped"):
        _replace_history(failing(dated_table), f"{scratch}/all")
    assert dated.read_dates(spark, f"{scratch}/one", T.StructType([*table.schema.fields, T.StructField("snapshot_date", T.DateType())]), "snapshot_date").count() == 2
    assert spark.read.parquet(run_path(f"{scratch}/all", latest_run(spark, f"{scratch}/all"))).count() == 2


def test_a_snapshot_is_replaced_by_no_rows(spark, scratch):
    table = spark.createDataFrame([("s1", 1.0)], "store_code string, score double")
    assert _replace_snapshot(table, scratch, DAY).count() == 1
    assert _replace_snapshot(table.limit(0), scratch, DAY).count() == 0


def test_csv_cells(spark):
    long = "x, " * 70_000
    lines = spark.createDataFrame([(1, ",x,y"), (2, f'"{long}",b,c'), (3, '"a ""b""",,')], "line_no long, line string")
    got = {r.line_no: tuple(r)[1:] for r in parse_records(lines, ["a", "b", "c"]).collect()}
    assert got == {1: ("", "x", "y"), 2: (long, "b", "c"), 3: ('a "b"', "", "")}


def test_unreadable_storage_is_an_error(spark, scratch):
    assert latest_run(spark, scratch) is None
    with pytest.raises(Py4JJavaError):
        latest_run(spark, "nosuchstore://folder")
