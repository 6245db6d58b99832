"""Quality scores on held-out texts. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from pricescope.llm.quality_scores import UNKNOWN, learn_quality, quality_scores, text_statistics

SCHEMA = "doc_id long, text string, label int, score string"


def text(rng, good):
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" | ".join(words), " ".join(w + "&&" for w in words), " ".join(words[:3] * 20), " ".join(words).upper() + "!!!"])


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, i % 3 > 0), int(i % 3 > 0), "x") for i in range(900)]
    rows += [(1000, None, 0, "x"), (1001, "", None, "x"), (None, "no id here", 1, "x"), (1002, "long " * 100_000, 0, "x"), (1002, "twice", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    statistics = text_statistics(docs)
    known = statistics.join(docs.select("doc_id", "label"), "doc_id")
    model = learn_quality(known.where("doc_id % 4 > 0"))
    return [(r.doc_id, r.score) for r in quality_scores(statistics, model).collect()]


def test_held_out_texts(scored):
    held_out = {key: score for key, score in scored if key is not None and key < 900 and key % 4 == 0}
    right = sum((score >= 0.5) == (key % 3 > 0) for key, score in held_out.items())
    assert right / len(held_out) > 0.97


def test_every_row_has_a_score(scored):
    assert len(scored) == 905 and all(0 <= score <= 1 for _, score in scored)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string")
    statistics = text_statistics(docs)
    none = learn_quality(statistics.withColumn("label", F.lit(None).cast("int")))
    assert [r.score for r in quality_scores(statistics, none).collect()] == [UNKNOWN] * 2
    assert quality_scores(text_statistics(docs.limit(0)), none).count() == 0
    good = learn_quality(statistics.withColumn("label", F.lit(1)))
    assert [r.score for r in quality_scores(statistics, good).collect()] == [1.0] * 2
