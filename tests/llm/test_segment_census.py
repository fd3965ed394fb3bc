"""Test that shared segment counts are exact and yield one row per text regardless of the bucket count."""

from __future__ import annotations

import random

import numpy as np

from reelreach.llm import segment_index
from reelreach.llm.segments import SimilarityConfig, partition_shingles
from tests.llm.corpora import prose
from tests.volumes import sum_plan_metric


def test_counts_shared_segments_without_per_bucket_fan_out(spark):
    # Generate synthetic texts, each with one near-duplicate.
    rng = random.Random(0)
    texts = [
        text + suffix
        for text in [prose(rng, 200) for _ in range(200)]
        for suffix in ("", " again")
    ]
    docs_df = spark.createDataFrame([(text,) for text in texts], "text string")
    counts_df = segment_index.count_shared_segments(
        docs_df, SimilarityConfig(), 30 * segment_index._SHINGLES_PER_BUCKET
    )
    assert (
        len(texts)
        <= sum_plan_metric(counts_df, "FlatMapGroupsInArrow", "pythonNumRowsReceived")
        < 2 * len(texts)
    )

    segments = partition_shingles([text.encode() for text in texts], SimilarityConfig())
    _, signature_indices, signature_counts = np.unique(
        segments.signatures, return_inverse=True, return_counts=True
    )
    shared_placements = segments.placement[
        (signature_counts[signature_indices] > 1) & (segments.sizes > 0)
    ]
    expected = np.zeros((len(texts), 2), int)
    np.add.at(
        expected,
        (segments.text[shared_placements], segments.visiting[shared_placements]),
        1,
    )
    assert sorted(list(row[1:]) for row in counts_df.collect()) == sorted(
        expected.tolist()
    )
