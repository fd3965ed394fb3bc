"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

Moderators confirm toxic documents but rarely label non-toxic ones, and the rest of a corpus contains both.
Non-negative positive-unlabelled (PU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) estimates the loss
on the negative class as the loss on the corpus minus the contribution of the positive class. It keeps that
estimate from going below zero, where the model would start to overfit.

The model is linear in binary word and word-stem features, so a few insults count as much in a long
document as in a short one.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count_if, explode_outer, lit, log

from reelreach.llm.arrays import (
    WHITE_SPACE,
    build_translation_table,
    to_list_array,
    map_chunks,
    run_indices,
    sorted_unique_per_text,
    split_words,
    hash_words,
)
from reelreach.llm.frames import checkpoint_and_release
from reelreach.llm.learning import (
    Weights,
    sampling_key,
    take_lowest_keys,
    get_labelled_keys,
    minimise_with_adam,
    join_sampled_texts,
    sigmoid,
)

_TRANSLATION_TABLE = build_translation_table(
    WHITE_SPACE + string.punctuation.encode(), lower_case=True
)
_STEM_BYTES = (4, 5, 6)
# A term is a candidate if it is this many times as frequent in toxic documents as in the corpus.
_MIN_ENRICHMENT = 1.5
# L1 penalty, as a fraction of the loss from misclassifying one confirmed document, divided by the square of the
# term's evidence. Without it, weights on incidental words would add up in long texts.
_WEIGHT_PENALTY = 0.3
# Extra penalty on negative weights, as a fraction of the loss from misclassifying all confirmed documents. Without
# it, a slightly high prior would make the correction score a few of them as non-toxic based on incidental words.
_NEGATIVE_WEIGHT_PENALTY = 3e-4


class ToxicityModel(NamedTuple):
    """Term hashes in ascending order, their weights, and the log odds of a text without any of them."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 15_000,
    max_terms: int = 2_048,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents marked 1 in ``labels`` (``doc_id, toxic``), with all of ``docs`` as unlabelled data.

    ``prior`` is the toxic fraction of the corpus. It defaults to the fraction among all labelled documents,
    which is the only use of the label 0. Training uses seeded samples of at most ``max_confirmed``
    and ``max_unlabelled`` whole documents, each encoded as up to ``max_terms`` binary term features.

    Null labels are ignored, and a document with several labels is toxic if any of them is 1.
    Without a confirmed example every text scores close to 0.
    """
    labelled_keys = get_labelled_keys(docs, labels, F.max("toxic"), seed)
    confirmed = take_lowest_keys(
        labelled_keys.filter(col("label") == 1), max_confirmed
    ).select("draw", lit(True))
    all_keys = checkpoint_and_release(
        docs.select(sampling_key(seed)).distinct(), "draws"
    )
    unlabelled = take_lowest_keys(all_keys, max_unlabelled).select("draw", lit(False))
    sample = checkpoint_and_release(
        join_sampled_texts(
            docs,
            sampling_key(seed),
            confirmed.union(unlabelled).toDF("draw", "confirmed"),
        ),
        "sample",
    )
    n_confirmed, n_unlabelled = sample.agg(
        count_if("confirmed"), count_if(~col("confirmed"))
    ).first()
    if not n_confirmed:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -20.0)
    if prior is None:
        prior = labelled_keys.agg(avg("label")).first()[0]
    terms, evidence = _select_discriminative_terms(
        sample, n_confirmed / n_unlabelled, max_terms
    )

    @arrow_udf("array<int>")
    def match_terms_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(
            texts, lambda chunk: to_list_array(*_match_terms(chunk, terms))
        )

    examples = sample.select(
        "draw", "confirmed", match_terms_udf("text").alias("terms")
    ).toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("confirmed", "ascending")])
    term_lists = examples["terms"].combine_chunks()
    doc_indices = run_indices(term_lists.value_lengths().to_numpy())
    term_indices = term_lists.flatten().to_numpy()
    is_confirmed = examples["confirmed"].to_numpy()
    l1_penalty = _WEIGHT_PENALTY * prior / n_confirmed / evidence**2

    def compute_gradients(weights: Weights) -> Weights:
        logits = (
            np.bincount(doc_indices, weights["terms"][term_indices], len(examples))
            + weights["bias"]
        )
        logit_grads = risk_gradients(logits, is_confirmed, prior)
        penalty_grads = l1_penalty * np.sign(
            weights["terms"]
        ) - _NEGATIVE_WEIGHT_PENALTY * prior * (weights["terms"] < 0)
        return {
            "terms": np.bincount(term_indices, logit_grads[doc_indices], len(terms))
            + penalty_grads,
            "bias": logit_grads.sum(),
        }

    weights = minimise_with_adam(
        {"terms": np.zeros(len(terms)), "bias": np.full(1, -2.0)},
        compute_gradients,
        steps,
        rate=0.1,
    )
    return ToxicityModel(terms, weights["terms"], float(weights["bias"][0]))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each document's full text, without a shuffle.

    Null and empty texts score like any text without a known term, and identical texts get the same score.
    """

    def score_chunk(texts: list[bytes]) -> pa.Array:
        term_indices, counts = _match_terms(texts, model.terms)
        return pa.array(
            sigmoid(
                np.bincount(
                    run_indices(counts), model.weights[term_indices], len(texts)
                )
                + model.bias
            )
        )

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, score_chunk)

    return docs.withColumn(output_col, score_udf("text"))


def risk_gradients(
    logits: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under the sigmoid loss with respect to each logit.

    If the estimated negative-class risk is below zero, the gradient is chosen so that the step raises it instead.
    """
    positive_weight = prior * is_confirmed / is_confirmed.sum()
    negative_weight = ~is_confirmed / (~is_confirmed).sum() - positive_weight
    probs = sigmoid(logits)
    prob_grads = (
        -negative_weight
        if negative_weight @ probs < 0
        else negative_weight - positive_weight
    )
    return prob_grads * probs * (1 - probs)


def _select_discriminative_terms(
    sample: DataFrame, confirmed_per_unlabelled: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most overrepresented in confirmed documents and their evidence (log-likelihood ratio)."""

    def extract_distinct_terms(texts: list[bytes]) -> pa.Array:
        return to_list_array(*sorted_unique_per_text(*_hash_terms(texts)))

    @arrow_udf("array<long>")
    def extract_terms_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, extract_distinct_terms)

    doc_terms = sample.select(
        "confirmed", explode_outer(extract_terms_udf("text")).alias("term")
    ).dropna()
    observed = col("seen")
    expected = col("expected")
    counts = doc_terms.groupBy("term").agg(
        count_if("confirmed").alias("seen"),
        ((count_if(~col("confirmed")) + 1) * confirmed_per_unlabelled).alias(
            "expected"
        ),
    )
    evidence = observed * log(observed / expected) - observed + expected
    ranked_terms = counts.filter(
        (observed > 1) & (observed > _MIN_ENRICHMENT * expected)
    ).orderBy(evidence.desc(), "term")
    top_terms = (
        ranked_terms.limit(max_terms)
        .select("term", evidence.alias("evidence"))
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of every word and its stems, and the hash count per text."""
    words = split_words(texts, _TRANSLATION_TABLE)
    stem_hashes = [
        hash_words(words._replace(lengths=np.minimum(words.lengths, n))) + np.uint64(1)
        for n in _STEM_BYTES
    ]
    return np.column_stack([hash_words(words), *stem_hashes]).ravel().view(
        np.int64
    ), words.counts * (len(stem_hashes) + 1)


def _match_terms(
    texts: list[bytes], terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the distinct ``terms`` found in each text, and the match count per text."""
    hashes, counts = _hash_terms(texts)
    # Most hashes are ruled out by their low bits, which is much cheaper than a binary search.
    prefilter = np.zeros(2**18, bool)
    prefilter[terms & (len(prefilter) - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (len(prefilter) - 1)])
    term_indices = np.minimum(
        np.searchsorted(terms, hashes[candidates]), len(terms) - 1
    )
    is_match = terms[term_indices] == hashes[candidates]
    match_counts = np.diff(
        np.searchsorted(candidates[is_match], np.cumsum(counts)), prepend=0
    )
    return sorted_unique_per_text(term_indices[is_match].astype(np.int32), match_counts)
