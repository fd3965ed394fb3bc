"""Shared training utilities for the classifiers: bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from reelreach.llm.frames import may_rank_in_lowest, checkpoint_and_release
from reelreach.session import get_shuffle_partitions

Weights = dict[str, np.ndarray]


def sampling_key(seed: int, *columns: str) -> Column:
    """Return ``draw``, a seeded hash that orders documents for reproducible sampling. It is never a model input."""
    return xxhash64(lit(seed), "doc_id", *columns).alias("draw")


def get_labelled_keys(
    docs: DataFrame, labels: DataFrame, label_agg: Column, seed: int
) -> DataFrame:
    """Return ``draw, label`` for each labelled document, resolving duplicate labels with the aggregate ``label_agg``."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(label_agg.alias("label"))
        .filter(col("label").isNotNull())
    )
    return checkpoint_and_release(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id").select(
            sampling_key(seed), "label"
        ),
        "labels",
    )


def take_lowest_keys(keys: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``draw`` from a materialised DataFrame."""
    return (
        keys.filter(may_rank_in_lowest(col("draw"), lit(keys.count()), lit(limit)))
        .orderBy("draw")
        .limit(limit)
    )


def join_sampled_texts(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Join ``text`` onto ``selected_keys`` where ``draw`` matches ``key``, keeping the maximum text per key.

    ``selected_keys`` is broadcast, so its plan must end in a limit. Only the sampled texts are shuffled.
    """
    matched = docs.select(key, "text").join(broadcast(selected_keys), "draw")
    texts = matched.groupBy(*selected_keys.columns).agg(F.max("text").alias("text"))
    return texts.repartition(get_shuffle_partitions(docs.sparkSession), "draw")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise_with_adam(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Run Adam (Kingma and Ba, 2015) from ``weights``, decaying the learning rate linearly to zero."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
