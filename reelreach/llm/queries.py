"""The corpus operators with their production settings, applied to a folder of Parquet tables.

The folder holds ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, quality, toxic``),
``pages`` (``page_id, url, html``) and ``embeddings`` (``vec_id, embedding, label``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
)

from reelreach.llm import mixing, packing, quality_rules
from reelreach.llm.frames import checkpoint_and_release, word_count
from reelreach.llm.html_text import with_main_text
from reelreach.llm.language import train_language_model, with_language
from reelreach.llm.quality_model import QualityModel, train_quality_model, with_quality
from reelreach.llm.sharding import assign_shard, with_shards
from reelreach.llm.shingle_join import cluster_near_duplicates
from reelreach.llm.toxicity import train_toxicity_model, with_toxicity
from reelreach.llm.vector_join import cluster_vectors

MIN_TOXICITY = 0.5
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
N_SHARDS = 16
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id as text; one without an id is not."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % folds == fold, lit(False)
    ).alias("held_out")


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, source: str
) -> QualityModel:
    """The quality classifier, learned from the labelled documents that are not held out."""
    return train_quality_model(
        docs.filter(~held_out()), read_table(spark, source, "labels")
    )


def compute_mix_targets(docs: DataFrame, size: Column) -> DataFrame:
    """Each source's target: 150% of the corpus by the weights 3, 1, 2 in turn, and two epochs at most."""
    return mixing.source_targets(
        docs, size, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def build_training_batches(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """`packing.pack` by the multilingual vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack_sequences(docs, packing.token_count(col("text"), vocabulary))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity; a fifth is held out of training to measure the model on."""
    docs = read_table(spark, source, "documents")
    model = train_toxicity_model(
        docs.filter(~held_out()), read_table(spark, source, "labels")
    )
    return _to_predictions(with_toxicity(docs, model, "score"), MIN_TOXICITY)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the article of every web page."""
    pages = with_main_text(read_table(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Name the language of every document; a quarter is held out of training to measure the model on."""
    docs = read_table(spark, source, "documents")
    unseen = held_out(folds=4, fold=2)
    named = with_language(docs, train_language_model(docs.filter(~unseen)))
    return named.select("doc_id", unseen, "lang_pred", col("lang_score").alias("score"))


def length_batches(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Put every token of every document into a batch of sequences that are padded to one length."""
    return build_training_batches(read_table(spark, source, "documents"), tokenizer_dir)


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Measure every document and check it against rules whose cutoffs are certified per language."""
    docs = read_table(spark, source, "documents").select("doc_id", "lang", "text")
    measured = checkpoint_and_release(
        quality_rules.with_text_metrics(docs).drop("text"), "measures"
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        measured, read_table(spark, source, "labels")
    )
    judged = quality_rules.with_rule_results(measured, cutoffs)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id",
        *measures,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("reasons"),
    )


def vector_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group the embeddings of each label that are linked by a cosine of 0.98 or more."""
    return cluster_vectors(read_table(spark, source, "embeddings"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality; a fifth is held out of training to measure the model on."""
    docs = read_table(spark, source, "documents")
    return _to_predictions(
        with_quality(docs, fit_quality_classifier(spark, docs, source), "score"),
        MIN_QUALITY,
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Show how many words the mix takes from every document, beside the size and target of its source."""
    docs = read_table(spark, source, "documents")
    size = col("size")
    sized = checkpoint_and_release(
        docs.select("doc_id", "source", word_count(col("text")).alias("size")), "sizes"
    )
    targets = compute_mix_targets(sized, size)
    mixed = mixing.with_copy_count(sized, size, targets)
    report = mixed.join(
        targets.withColumnRenamed("source", "of"), col("source").eqNullSafe(col("of"))
    )
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (size * col("copies")).alias("taken"),
        "copies",
    )


def shingle_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group the documents that are linked by sharing 80% or more of their five-word shingles."""
    return cluster_near_duplicates(read_table(spark, source, "documents"))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Deal the documents to 16 equal shards by their ids, and show where each would go among 17."""
    content = coalesce("text", lit("")).cast("binary")
    digests = [
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    ]
    docs = checkpoint_and_release(
        read_table(spark, source, "documents").select("doc_id", *digests), "digests"
    )
    grown = assign_shard(col("doc_id"), [1] * (N_SHARDS + 1)).alias("grown_shard")
    dealt = with_shards(docs, [1] * N_SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", lit("key").alias("law"), "shard", "slot", grown
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
