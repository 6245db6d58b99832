"""Prepares the documents table for language-model training, stage by stage.

Documents of poor quality go, one document of each near-duplicate group stays,
documents that hold benchmark passages go, the sources are mixed to their target
weights, and the result is dealt into shuffled shards. Each stage's output is a
Parquet table that the next one reads, so a stopped run can go on after its last
finished stage. Every row is judged by itself, whether or not other rows
share its doc_id or it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.llm.decontamination import benchmark_hits, contaminated
from pricescope.llm.mixing import mixed_sources
from pricescope.llm.near_duplicates import near_duplicates
from pricescope.llm.quality import quality_verdicts
from pricescope.llm.row_keys import keyed
from pricescope.llm.sharding import shuffled_shards
from pricescope.session import ROW_KEY, checkpoint_root, materialize, run_id
from pricescope.sources import publish
from pricescope.sources.tables import table_path


def _by_row(rows: DataFrame) -> DataFrame:
    """``rows`` with their row key in the place of ``doc_id``."""
    return rows.drop("doc_id").withColumnRenamed(ROW_KEY, "doc_id")


def _without(rows: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The rows whose row key is not a ``doc_id`` of ``rejected``."""
    rejected = materialize(rejected.select(F.col("doc_id").alias(ROW_KEY)), name)
    return rows.join(rejected, ROW_KEY, "left_anti").drop(ROW_KEY)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rows = keyed(docs, "quality-rows")
    return _without(rows, quality_verdicts(_by_row(rows)).where("not kept"), "rejected-quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one row: one with the smallest doc_id, if any has one.

    Texts without words are duplicates of nothing.
    """
    rows = keyed(docs, "near-rows")
    groups = near_duplicates(_by_row(rows)).select("doc_id", "component_id")
    named = rows.select(F.col(ROW_KEY).alias("doc_id"), F.col("doc_id").alias("name"))
    groups = materialize(groups.join(named, "doc_id"), "near-rows-grouped")
    first = F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", "doc_id"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.doc_id")
    return _without(rows, groups.join(kept, "doc_id", "left_anti"), "rejected-duplicates")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark text to a twentieth or more."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    rows = keyed(docs, "benchmark-rows")
    return _without(rows, benchmark_hits(_by_row(rows), benchmark).where(contaminated()), "rejected-benchmark")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that the sources get their target weights."""
    return mixed_sources(docs).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents into shuffled shards; adds ``shard`` and ``slot``."""
    return shuffled_shards(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixture", mix_sources),
    ("shuffled shards", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage's rows are committed under ``work_dir`` once they are complete.
    A run that is given the folder of a stopped one goes on after its last
    committed stage; without ``work_dir`` every run starts in a new folder.
    """
    work_dir = work_dir or f"{checkpoint_root(spark)}/corpus-{run_id()}"
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        root = f"{work_dir}/{number}-{name.replace(' ', '-')}"
        done = publish.latest_run(spark, root)
        if done is None:
            done, folder = publish.new_run(root)
            stage(spark, docs, tables_dir).write.mode("errorifexists").parquet(folder)
            publish.commit(spark, root, done)
        docs = spark.read.parquet(publish.run_path(root, done))
    return docs
