"""Language identification with a small byte-level convolutional network.

Each text is lowercased and split into fixed-length windows. Filters of several widths are convolved over a
window's byte embeddings and max-pooled, and a softmax layer predicts the window's language (Kim, 2014).
The prediction for a text is the mean over all its windows, weighted by their unpadded length in bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc, col, lit, make_valid_utf8, when

from reelreach.llm.arrays import map_chunks, run_offsets
from reelreach.llm.frames import (
    may_rank_in_lowest,
    unique_column_name,
    checkpoint_and_release,
)
from reelreach.llm.learning import (
    Weights,
    sampling_key,
    minimise_with_adam,
    join_sampled_texts,
)
from reelreach.operators.ranking import top_k_per_group

UNDETERMINED = "und"
WINDOW_BYTES = 128
_FILTER_WIDTHS = (1, 2, 3, 5)
_EMBEDDING_SIZE = 8
# This byte never occurs in UTF-8.
_PADDING = 0xFF
_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 64


class LanguageModel(NamedTuple):
    """A trained classifier: its language labels in ascending order and its network weights."""

    languages: list[str]
    weights: Weights


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 1_000,
    max_documents: int = 100_000,
    windows_per_document: int = 4,
    filters_per_width: int = 12,
    steps: int = 1_200,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of ``docs``, skipping rows with a null language or no letters.

    Training uses a seeded sample of at most ``documents_per_language`` documents per language and
    ``max_documents`` in total. Each document contributes at most ``windows_per_document`` evenly spaced windows.
    """
    key = sampling_key(seed, "lang")
    sample_keys = checkpoint_and_release(
        docs.filter(col("lang").isNotNull()).select(key, "lang").distinct(), "draws"
    )
    keys_with_counts = sample_keys.join(
        checkpoint_and_release(sample_keys.groupBy("lang").count(), "languages"), "lang"
    )
    candidates = keys_with_counts.filter(
        may_rank_in_lowest(col("draw"), col("count"), lit(documents_per_language))
    )
    ranked = top_k_per_group(
        checkpoint_and_release(candidates, "draws"),
        ["lang"],
        {"draw": asc},
        documents_per_language,
    )
    selected_keys = (
        ranked.orderBy("position", "lang").limit(max_documents).select("draw", "lang")
    )

    def sample_windows(texts: list[bytes]) -> pa.Array:
        windows, counts = _split_into_windows(texts)
        indices = [
            np.unique(np.linspace(0, count - 1, windows_per_document).astype(int))
            for count in counts
        ]
        return pa.array(
            [
                windows[offset + idx].tobytes()
                for offset, idx in zip(run_offsets(counts), indices, strict=True)
            ]
        )

    @arrow_udf("binary")
    def sample_windows_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(pc.utf8_lower(texts), sample_windows)

    sample = join_sampled_texts(docs, key, selected_keys).filter(
        col("text").rlike(_LETTER)
    )
    rows = (
        sample.select(
            "draw", "lang", sample_windows_udf(make_valid_utf8("text")).alias("windows")
        )
        .toArrow()
        .sort_by("draw")
    )
    if not len(rows):
        return LanguageModel([], {})
    languages, labels = np.unique(
        np.array(rows["lang"].to_pylist(), object), return_inverse=True
    )
    windows, counts = _split_into_windows(rows["windows"].to_pylist())
    labels, rng = np.repeat(labels, counts), np.random.default_rng(seed)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch = rng.integers(len(windows), size=_WINDOWS_PER_BATCH)
        # Randomly truncate about half of the windows so the network also learns to classify very short texts.
        ends = rng.integers(2, 2 * WINDOW_BYTES, size=(len(batch), 1))
        return compute_gradients(
            weights,
            np.where(np.arange(WINDOW_BYTES) < ends, windows[batch], _PADDING),
            labels[batch],
        )

    initial_weights = init_weights(len(languages), filters_per_width, rng)
    return LanguageModel(
        languages.tolist(),
        minimise_with_adam(initial_weights, compute_batch_gradients, steps, rate=0.02),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``lang_score``, without a shuffle.

    Predictions use the full text. Null texts and texts with no letters get ``und`` and 0, as do all texts
    if the model has no languages. Ties resolve to the first language in ascending order.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "lang_score": lit(0.0)}
        )

    def classify_chunk(texts: list[bytes]) -> pa.Array:
        windows, counts = _split_into_windows(texts)
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        probabilities = np.concatenate(
            [predict_window_probabilities(model.weights, batch) for batch in batches]
        )
        window_lengths = np.maximum((windows != _PADDING).sum(axis=1, keepdims=True), 1)
        scores = np.add.reduceat(probabilities * window_lengths, run_offsets(counts))
        predicted = pa.array(model.languages, pa.string()).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted, pa.array(scores.max(axis=1) / scores.sum(axis=1))],
            ["lang", "score"],
        )

    @arrow_udf("struct<lang: string, score: double>")
    def classify_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(pc.utf8_lower(texts), classify_chunk)

    prediction_col = unique_column_name(docs, "best")
    has_letter = col("text").rlike(_LETTER)
    output_columns = {
        "lang_pred": when(has_letter, col(prediction_col)["lang"]).otherwise(
            UNDETERMINED
        ),
        "lang_score": when(has_letter, col(prediction_col)["score"]).otherwise(0.0),
    }
    return (
        docs.withColumn(prediction_col, classify_udf(make_valid_utf8("text")))
        .withColumns(output_columns)
        .drop(prediction_col)
    )


def init_weights(
    n_languages: int, filters_per_width: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialise the network. All filters share one matrix, with the narrower ones zero-padded."""
    mask = _width_mask(filters_per_width * len(_FILTER_WIDTHS))
    weights = {
        "embedding": rng.normal(0, 0.3, (256, _EMBEDDING_SIZE)),
        "filters": rng.normal(0, 0.3, mask.shape) * mask,
        "filter_bias": np.zeros(mask.shape[1]),
        "output": rng.normal(0, 0.1, (mask.shape[1], n_languages)),
        "output_bias": np.zeros(n_languages),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict_window_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return the probability of each language for each window."""
    return _classify(weights, _convolve(weights, windows)[1].max(axis=0))[1]


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy; max pooling backpropagates only to each filter's argmax."""
    spans, feature_maps = _convolve(weights, windows)
    pooled, grad_logits = _classify(weights, feature_maps.max(axis=0))
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits /= len(labels)
    grad_pooled = (grad_logits @ weights["output"].T) * (pooled > 0)
    argmax_spans = spans[feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]]
    grad_filters = np.einsum(
        "bf,bfwe->wef", grad_pooled, weights["embedding"][argmax_spans]
    ).reshape(weights["filters"].shape)
    grad_embedded = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
        -1, _EMBEDDING_SIZE
    )
    return {
        "embedding": np.column_stack(
            [
                np.bincount(argmax_spans.ravel(), column, 256)
                for column in grad_embedded.T
            ]
        ),
        "filters": grad_filters * _width_mask(grad_filters.shape[1]),
        "filter_bias": grad_pooled.sum(axis=0),
        "output": pooled.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per window and the window count per text. Each text's last window is padded."""
    counts = [max(1, -(-len(text) // WINDOW_BYTES)) for text in texts]
    padded = [
        text.ljust(count * WINDOW_BYTES, bytes([_PADDING]))
        for text, count in zip(texts, counts, strict=True)
    ]
    return np.frombuffer(b"".join(padded), np.uint8).reshape(
        -1, WINDOW_BYTES
    ), np.array(counts)


def _width_mask(n_filters: int) -> np.ndarray:
    widths = np.repeat(_FILTER_WIDTHS, n_filters // len(_FILTER_WIDTHS))
    return (
        np.arange(max(_FILTER_WIDTHS) * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input byte spans and the filters' feature maps, both indexed by position and window."""
    padded = np.pad(
        windows.T, ((0, max(_FILTER_WIDTHS) - 1), (0, 0)), constant_values=_PADDING
    )
    spans = sliding_window_view(padded, max(_FILTER_WIDTHS), axis=0)
    embedded = weights["embedding"].take(spans, axis=0).reshape(windows.size, -1)
    return spans, (embedded @ weights["filters"]).reshape(*spans.shape[:2], -1)


def _classify(
    weights: Weights, max_responses: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ReLU activations and language probabilities for each window's max-pooled filter responses."""
    pooled = np.maximum(max_responses + weights["filter_bias"], 0)
    logits = pooled @ weights["output"] + weights["output_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)
