"""Jobs of the corpus operators: functions of ``(spark, tables_dir)`` over the whole tables.

Each job applies one operator with its standard settings and reduces its output
to the columns that are kept as a record of the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.llm.decontamination import benchmark_hits, contaminated
from pricescope.llm.hard_negatives import hard_negatives
from pricescope.llm.language import learn_languages, predict_languages
from pricescope.llm.mixing import mixed_sources
from pricescope.llm.near_duplicates import near_duplicates
from pricescope.llm.personal_data import KINDS, personal_data
from pricescope.llm.quality import MEASURES, quality_verdicts
from pricescope.llm.quality_scores import learn_quality, quality_scores, text_statistics
from pricescope.llm.repeated_lines import without_repeated_lines
from pricescope.llm.repeated_passages import without_repeated_passages
from pricescope.llm.sharding import SHARDS, shard_of, shuffled_shards, text_bytes
from pricescope.llm.source_divergence import source_divergences
from pricescope.llm.url_filters import Rule, url_verdicts
from pricescope.session import materialize
from pricescope.sources.tables import table_path

URL_RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and which document of each group stays."""
    return near_duplicates(_read(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document: counts by kind, and positions as ``kind:start:end``."""
    found = personal_data(_read(spark, tables_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind.name) for kind in KINDS if kind.base]
    base = joined(F.filter("spans", lambda s: s["base"]))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    hits = benchmark_hits(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    items = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of its own and its source's rules."""
    return quality_verdicts(_read(spark, tables_dir, "documents")).select("doc_id", *MEASURES, "base_failed", "kept", "host_failure_rate", "host_slack")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard if there were one more."""
    dealt = shuffled_shards(_read(spark, tables_dir, "documents"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    grown = shard_of(F.col("doc_id"), SHARDS + 1)
    return dealt.select(
        "doc_id", text_bytes().alias("size"), crc.alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture of all sources: every appearance of every document, with its block."""
    return mixed_sources(_read(spark, tables_dir, "documents")).select("doc_id", "source", "tokens", "repeat", "block")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    model = learn_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, by the rules or through its aliases."""
    return url_verdicts(_read(spark, tables_dir, "pages"), URL_RULES)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    left = without_repeated_passages(_read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that several documents share."""
    left = without_repeated_lines(_read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones; 0.3 or more counts as good."""

    def held_out(doc_id: str = "doc_id") -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))

    statistics = materialize(text_statistics(_read(spark, tables_dir, "documents")), "document-statistics")
    # A document that is labelled twice counts as poor if one of its labels says so.
    labels = _read(spark, tables_dir, "labels").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("label"))
    scores = quality_scores(statistics, learn_quality(statistics.join(labels, "doc_id")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their vocabulary, and the terms by which each stands out."""
    return source_divergences(_read(spark, tables_dir, "documents"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh label is moved on by one, so that labels disagree with the vectors."""
    vec_id, label = F.col("vec_id"), F.col("label")
    moved = F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    vectors = _read(spark, tables_dir, "embeddings").withColumns({"label": moved, "is_anchor": vec_id % 50 == 0})
    return hard_negatives(vectors)
