"""A quality classifier that learns from labels on whole documents which of their passages matter.

A document is a bag of passages. Each passage is described by its mix of characters, word lengths, words
and repetitions and encoded by one hidden layer. Gated attention (Ilse, Tomczak and Welling, 2018) weighs
the passages, and a logistic output scores their weighted mean, so a damaged part is not averaged away by
a long clean one.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from reelreach.llm.arrays import (
    WHITE_SPACE,
    byte_table,
    map_chunks,
    mix,
    offsets,
    owners,
    ramps,
    split_words,
    window_hashes,
    word_hashes,
)
from reelreach.llm.frames import stored
from reelreach.llm.learning import (
    Weights,
    draw,
    first_drawn,
    labelled_draws,
    minimise,
    sampled_texts,
    sigmoid,
)

PASSAGE_WORDS = 64
_TABLE = byte_table(WHITE_SPACE, lower_case=False)
# Bytes are counted by kind; control characters are kind 0, and every punctuation mark is a kind of its own.
_KINDS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    bytes(range(128, 256)).decode("latin-1"),
]
_KINDS += string.punctuation
_KIND_OF_BYTE = np.array(
    [
        sum(n for n, kind in enumerate(_KINDS, 1) if chr(byte) in kind)
        for byte in range(256)
    ]
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 32
_PHRASE_WORDS = 4
N_FEATURES = len(_KINDS) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + 3
_HIDDEN, _ATTENTION = 32, 16
_DOCUMENTS_PER_BATCH = 64
_WEIGHT_DECAY = 1e-3


class QualityModel(NamedTuple):
    """The mean and spread of the passage features, and the network's weights."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights


class Activations(NamedTuple):
    """What the network computes: four values per passage, then two per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    summary: np.ndarray
    score: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    steps: int = 1_500,
    seed: int = 0,
) -> QualityModel:
    """Learn from the documents that have a row in ``labels`` (``doc_id, quality``; 1 is good, 0 is bad).

    The fit sees a seeded sample of at most ``max_documents`` whole documents with at most ``max_passages``
    passages together. Null labels and texts without words are ignored, and a document labelled several
    times is bad if any label says so. Without any example, every text with a word scores 0.5.
    """

    def describe_chunk(texts: list[bytes]) -> pa.Array:
        features, counts = passage_features(texts)
        return pa.array(
            [bag.tobytes() for bag in np.split(features, np.cumsum(counts)[:-1])],
            pa.binary(),
        )

    @arrow_udf("binary")
    def describe(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, describe_chunk)

    chosen = first_drawn(
        labelled_draws(docs, labels, F.min("quality"), seed), max_documents
    )
    bags = sampled_texts(docs, draw(seed), chosen).select(
        "draw", "label", describe("text").alias("features")
    )
    bags = stored(
        bags.withColumn(
            "passages", (octet_length("features") / (4 * N_FEATURES)).cast("long")
        ),
        "bags",
    )
    rows = _within_budget(bags, max_passages).toArrow().sort_by("draw")

    random = np.random.default_rng(seed)
    start = initial_weights(random)
    if not len(rows):
        return QualityModel(
            np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32), start
        )
    features = np.frombuffer(
        b"".join(rows["features"].to_pylist()), np.float32
    ).reshape(-1, N_FEATURES)
    counts = rows["passages"].to_numpy()
    targets = rows["label"].to_numpy().astype(np.float32)
    firsts = offsets(counts)
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 0.05, start)

    def batch_gradients(weights: Weights) -> Weights:
        batch = random.integers(len(counts), size=_DOCUMENTS_PER_BATCH)
        passages = features[
            np.repeat(firsts[batch], counts[batch]) + ramps(counts[batch])
        ]
        slopes = gradients(
            weights,
            (passages - model.centre) / model.spread,
            counts[batch],
            targets[batch],
        )
        return {
            name: slope + _WEIGHT_DECAY * weights[name]
            for name, slope in slopes.items()
        }

    return model._replace(weights=minimise(start, batch_gradients, steps, rate=0.005))


def with_quality(
    docs: DataFrame, model: QualityModel, name: str = "quality_score"
) -> DataFrame:
    """Add a score from 0 (bad) to 1 (good) over all passages of each text, without a shuffle.

    A text that is null or has no word scores 0. A score depends on nothing but its own text.
    """

    def score_chunk(texts: list[bytes]) -> pa.Array:
        features, counts = passage_features(texts)
        passages = (features.astype(np.float64) - model.centre) / model.spread
        scores = np.zeros(len(texts))
        scores[counts > 0] = activations(
            model.weights, passages, counts[counts > 0]
        ).score
        return pa.array(scores)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, score_chunk)

    return docs.withColumn(name, score("text"))


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row for every passage, and the passages per text; a text is cut evenly into as few as will do."""
    words = split_words(texts, _TABLE)
    counts = -(-words.counts // PASSAGE_WORDS)
    text = owners(words.counts)
    passage = (
        offsets(counts)[text] + ramps(words.counts) * counts[text] // words.counts[text]
    )
    n_passages = counts.sum()
    sizes = np.bincount(passage, minlength=n_passages)

    def histogram(row: np.ndarray, column: np.ndarray, columns: int) -> np.ndarray:
        table = np.bincount(
            row * columns + column, minlength=n_passages * columns
        ).reshape(n_passages, columns)
        return table / table.sum(axis=1, keepdims=True)

    def repeats(hashes: np.ndarray, scope: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Per word of each passage, how many hashes were seen before in their scope."""
        low = np.uint64(2 ** int(n_passages).bit_length() - 1)
        keys = np.sort(((hashes ^ mix(scope)) & ~low) | place.astype(np.uint64))
        again = keys[1:][(keys[1:] ^ keys[:-1]) <= low]
        return np.bincount((again & low).astype(np.int64), minlength=n_passages) / sizes

    hashes = word_hashes(words)
    phrases, n_phrases = window_hashes(hashes, words.counts, _PHRASE_WORDS)
    phrase_starts = np.repeat(offsets(words.counts), n_phrases) + ramps(n_phrases)
    kinds = _KIND_OF_BYTE[words.data[words.data != ord(" ")]]
    shares = [
        histogram(np.repeat(passage, words.lengths), kinds, len(_KINDS) + 1),
        histogram(passage, np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS),
        histogram(
            passage, (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64), _WORD_BUCKETS
        ),
        repeats(hashes, passage, passage),
        repeats(phrases, text[phrase_starts], passage[phrase_starts]),
        sizes / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(shares)).astype(np.float32), counts


def initial_weights(random: np.random.Generator) -> Weights:
    """A random network whose output layer is still zero."""
    layers = {
        "encoder": (N_FEATURES, _HIDDEN),
        "content": (_HIDDEN, _ATTENTION),
        "gate": (_HIDDEN, _ATTENTION),
    }
    weights = {
        name: random.normal(0, shape[0] ** -0.5, shape)
        for name, shape in layers.items()
    }
    weights["attention"] = random.normal(0, 0.1, _ATTENTION)
    weights |= {
        "encoder_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def activations(
    weights: Weights, passages: np.ndarray, counts: np.ndarray
) -> Activations:
    """Run the network over consecutive documents that have ``counts`` passages, at least one each."""
    firsts, document = offsets(counts), owners(counts)
    encoded = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    relevance = (content * gate) @ weights["attention"]
    odds = np.exp(relevance - np.maximum.reduceat(relevance, firsts)[document])
    attention = odds / np.add.reduceat(odds, firsts)[document]
    summary = np.add.reduceat(attention[:, None] * encoded, firsts)
    score = sigmoid(summary @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, summary, score)


def gradients(
    weights: Weights, passages: np.ndarray, counts: np.ndarray, targets: np.ndarray
) -> Weights:
    """The gradient of the documents' mean cross-entropy."""
    encoded, content, gate, attention, summary, score = activations(
        weights, passages, counts
    )
    document = owners(counts)
    errors = (score - targets) / len(targets)
    by_relevance = (
        attention
        * errors[document]
        * ((encoded - summary[document]) @ weights["output"])
    )
    by_product = np.outer(by_relevance, weights["attention"])
    by_content = by_product * gate * (1 - content**2)
    by_gate = by_product * content * gate * (1 - gate)
    by_encoded = np.outer(attention * errors[document], weights["output"])
    by_encoded += by_content @ weights["content"].T + by_gate @ weights["gate"].T
    by_input = by_encoded * (1 - encoded**2)
    return {
        "encoder": passages.T @ by_input,
        "encoder_bias": by_input.sum(axis=0),
        "content": encoded.T @ by_content,
        "gate": encoded.T @ by_gate,
        "attention": by_relevance @ (content * gate),
        "output": errors @ summary,
        "output_bias": errors.sum(keepdims=True),
    }


def _within_budget(bags: DataFrame, max_passages: int) -> DataFrame:
    """The first documents by ``draw`` whose passages fit; no single one may take over a tenth of the budget."""
    usable = bags.filter(col("passages").between(1, max(1, max_passages // 10)))
    sizes = usable.select("draw", "passages").toArrow().sort_by("draw")
    fitting = sizes["draw"].to_numpy()[
        np.cumsum(sizes["passages"].to_numpy()) <= max_passages
    ]
    return (
        usable.filter(col("draw") <= int(fitting[-1]))
        if len(fitting)
        else usable.limit(0)
    )
