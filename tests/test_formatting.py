import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pricescope.functions.formatting import fixed, gap_text, money_text, rounded, signed_percent


def exact_fixed(x: float, n: int) -> str:
    """Brute force: round the exact binary value half away from zero."""
    q = Decimal(x).copy_abs().quantize(Decimal(1).scaleb(-n), rounding=ROUND_HALF_UP)
    text = f"{q:.{n}f}"
    return "-" + text if x < 0 else text


def test_fixed_matches_exact_decimal_rounding(spark):
    rng = random.Random(7)
    values = [3.05, 0.25, -0.25, -0.04, 0.04, 99.995, 3.15, 3.25, 3.35, 0.125, 1.005, 2.675, 0.0, 1e13 + 0.25, -4.5e13 - 0.05]
    values += [round(rng.uniform(-500, 500), rng.choice([1, 2, 3, 4])) for _ in range(4000)]
    values += [rng.uniform(-100, 100) for _ in range(2000)]
    values += [k / 8 for k in range(-200, 200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", fixed(F.col("x"), 1).alias("f1"), fixed(F.col("x"), 2).alias("f2")).collect()
    for r in rows:
        assert r["f1"] == exact_fixed(r["x"], 1), r
        assert r["f2"] == exact_fixed(r["x"], 2), r


def test_rounded_and_labels(spark):
    df = spark.createDataFrame([(3.05,), (3.04,), (-2.96,), (-0.04,), (12.04,), (0.25,), (None,)], "x double")
    out = df.select(
        rounded(F.col("x"), 1).alias("r"), signed_percent(rounded(F.col("x"), 1)).alias("label")
    ).collect()
    assert [(r["r"], r["label"]) for r in out] == [
        (3.0, "+3%"), (3.0, "+3%"), (-3.0, "-3%"), (-0.0, "0%"), (12.0, "+12%"), (0.3, "+0.3%"), (None, None)
    ]


def test_gap_and_money_text(spark):
    df = spark.createDataFrame([(5.0,), (-0.04,), (0.0,), (None,), (3.05,)], "x double")
    out = df.select(gap_text(F.col("x")).alias("g"), money_text(F.col("x")).alias("m")).collect()
    assert [r["g"] for r in out] == ["+5.0", "-0.0", "0.0", "-", "+3.0"]
    assert [r["m"] for r in out] == ["5.00", "-0.04", "-", "-", "3.05"]
