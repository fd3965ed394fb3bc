"""Corpus pipeline from raw documents to training batches: quality filtering, deduplication, mixing and packing.

Each stage takes the SparkSession, the output of the previous stage, and the corpus directory, from which
it may read ``labels``. Every stage except the last returns rows from its input and preserves the input
schema, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelreach.llm import mixing, quality_rules, queries
from reelreach.llm.frames import unique_column_name, checkpoint_and_release, word_count
from reelreach.llm.quality_model import with_quality
from reelreach.llm.shingle_join import deduplicate_by_similarity
from reelreach.sources.scratch import release_materialized


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality classifier score. Null and blank texts are dropped; duplicate rows get the same result."""
    score_col = unique_column_name(docs, "score")
    scored_df = with_quality(
        docs, queries.fit_quality_classifier(spark, docs, sf_dir), score_col
    )
    return scored_df.filter(col(score_col) >= queries.MIN_QUALITY).drop(score_col)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules for each language (including null). Duplicate rows get the same result."""
    return quality_rules.filter_by_quality_rules(
        docs, queries.read_table(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Texts with no words are all kept."""
    return deduplicate_by_similarity(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source (including null) approaches its target word count."""
    num_words = word_count(col("text"))
    return mixing.mix_corpus(
        docs, num_words, queries.compute_mix_targets(docs, num_words)
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its batch and slot. Long texts are split; empty texts get no batch."""
    return queries.build_training_batches(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared checkpoint directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_and_release(stage(spark, docs, sf_dir), name)
        release_materialized(previous_docs)
    return docs
