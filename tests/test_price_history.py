"""Price periods on made-up rows: late, repeated and unusable ones, and updates of a kept history."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from pricescope.operators import history
from pricescope.plans.price_history import price_periods
from pricescope.sources import publish
from pricescope.sources.tables import read_prices
from tests.conftest import scale_dir

SCHEMA = "store_code string, itemcode bigint, itemprice decimal(12,2), upload_date date, received_at timestamp"


def row(month, price, store="a", item=1, late=0):
    day = date(2025, month, 1)
    price = None if price is None else Decimal(price)
    return store, item, price, day, datetime(2025, month, 1, 8) + timedelta(days=late)


FIRST = [
    row(1, "5.00"), row(2, "5.00"), row(4, "5.00"), row(5, "6.00"), row(6, "5.00"), row(6, "5.00"),
    row(3, None), row(3, "0.00"), row(3, "-1.00"), row(1, "2.00", store="b"), row(2, "3.00", store="b"), row(2, "2.50", store="b"),
    row(1, "1.00", store=None), row(1, "1.00", item=None),
]


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/price_snapshots.parquet")


def periods(spark, folder, output):
    found = price_periods(spark, folder, output_dir=output).collect()
    return sorted((r.store_code, r.itemcode, r.valid_from.month, r.last_seen.month, str(r.itemprice), r.date_count, r.change_pct, r.is_current) for r in found)


def test_periods(spark, scratch):
    write(spark, scratch, FIRST)
    assert periods(spark, scratch, f"{scratch}/out") == [
        ("a", 1, 1, 4, "5.00", 3, None, False),
        ("a", 1, 5, 5, "6.00", 1, 20.0, False),
        ("a", 1, 6, 6, "5.00", 1, pytest.approx(-100 / 6), True),
        ("b", 1, 1, 1, "2.00", 1, None, False),
        ("b", 1, 2, 2, "2.50", 1, 25.0, True),
    ]


@pytest.mark.parametrize(
    "second",
    [
        [*FIRST, row(3, "9.00", late=200), row(5, "5.00", late=200), row(7, "1.00", store="c")],  # Late rows split and join periods.
        [*FIRST, row(2, "2.00", store="b")],  # A row received before the last one.
        FIRST[1:],  # A row taken back.
    ],
)
def test_update_equals_a_full_rebuild(spark, scratch, second):
    write(spark, f"{scratch}/tables", FIRST)
    periods(spark, f"{scratch}/tables", f"{scratch}/kept")
    write(spark, f"{scratch}/tables", second)
    updated = periods(spark, f"{scratch}/tables", f"{scratch}/kept")
    assert updated == periods(spark, f"{scratch}/tables", f"{scratch}/anew")
    run = publish.latest_run(spark, f"{scratch}/kept/price_periods")
    assert periods(spark, f"{scratch}/tables", f"{scratch}/kept") == updated
    assert publish.latest_run(spark, f"{scratch}/kept/price_periods") == run


def test_no_rows(spark, scratch):
    write(spark, scratch, [])
    assert periods(spark, scratch, f"{scratch}/out") == periods(spark, scratch, f"{scratch}/out") == []


def test_periods_move_and_sort_the_prices_once(spark):
    periods = history.price_periods(history.daily_prices(read_prices(spark, scale_dir("sf0.001"))))
    plan = periods._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
