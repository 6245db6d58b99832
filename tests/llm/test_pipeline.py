"""Stages on rows that repeat or lack a doc_id, and runs that stop. All texts are made up for the test."""

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import deal_into_shards, drop_benchmark_text, keep_good_quality, keep_one_of_each_group, mix_sources


def prose(name):
    return " ".join(f"{name}{i}" for i in range(60))


ONE, TWO, THREE, LEAKED = (prose(name) for name in ("red", "blue", "green", "leak"))
ROWS = [(1, ONE), (1, ONE), (2, TWO), (2, "too short"), (None, "too short"), (3, THREE), (3, LEAKED), (None, LEAKED), (None, ONE), (None, TWO)]
COLUMNS = "doc_id long, text string, source string"


@pytest.fixture
def tables(spark, scratch):
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(key, text, "s") for key, text in ROWS], COLUMNS)
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return scratch


@pytest.mark.parametrize("stored", [True, False])
def test_stages_judge_every_row_by_itself(spark, tables, stored):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs = docs if stored else docs.withColumn("text", docs.text)

    def left(stage):
        result = stage(spark, docs, tables)
        assert result.columns[:3] == docs.columns
        return Counter((r.doc_id, r.text) for r in result.collect())

    assert left(keep_good_quality) == Counter(row for row in ROWS if row[1] != "too short")
    assert left(drop_benchmark_text) == Counter(row for row in ROWS if row[1] != LEAKED)
    assert left(keep_one_of_each_group) == Counter([(1, ONE), (2, TWO), (2, "too short"), (3, THREE), (3, LEAKED)])
    assert left(mix_sources) == left(deal_into_shards) == Counter(ROWS)


def test_a_stopped_run_goes_on_after_its_last_stage(spark, tables, monkeypatch):
    begun = []

    def watched(name, stage, fails):
        def run(*given):
            begun.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*given)

        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(name, stage, i == 3) for i, (name, stage) in enumerate(stages)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, f"{tables}/work")
    assert begun == [name for name, _ in stages[:4]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(name, stage, False) for name, stage in stages])
    begun.clear()
    result = corpus_pipeline.run(spark, tables, f"{tables}/work")
    assert begun == [name for name, _ in stages[3:]]
    assert Counter((r.doc_id, r.text) for r in result.collect()) == Counter([(1, ONE), (2, TWO), (3, THREE)])


def test_an_empty_table_goes_through(spark, tables, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/none/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
