"""Test the shingle similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelreach.llm import segment_index, shingle_join
from reelreach.llm.segments import SimilarityConfig, partition_shingles
from reelreach.llm.shingle_join import (
    find_similar_pairs,
    cluster_near_duplicates,
    deduplicate_by_similarity,
)
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_similar_pairs(texts, similarity):
    sets = [shingles(text, similarity.words) for text in texts]
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and 100 * pair[2] >= similarity.percent * pair[3]
    ]


def make_edge_case_texts():
    """Generate duplicates, overlapping chains, loose clusters and shared passages, with many pairs near any threshold."""
    rng = random.Random(0)
    base_words = prose(rng, 340).split()
    texts = [
        " ".join(base_words[:length])
        for length in (
            1,
            2,
            4,
            5,
            6,
            8,
            9,
            12,
            14,
            20,
            24,
            36,
            44,
            68,
            84,
            85,
            260,
            324,
        )
    ]
    base_words = prose(rng, 400).split()
    texts += [" ".join(base_words[start : start + 94]) for start in range(0, 300, 10)]
    for length in (12, 35, 70, 135, 300):
        original = prose(rng, length).split()
        for _ in range(25):
            words = original[: length - rng.randrange(length // 6)]
            for _ in range(rng.randrange(2 + length // 30)):
                words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(words))
    passage = prose(rng, 60)
    texts += [f"{prose(rng, rng.randrange(25))} {passage}" for _ in range(50)]
    texts += [prose(rng, rng.randrange(1, 200)) for _ in range(60)]
    texts += [
        "Two Words",
        "two\n\twords ",
        "ÉTÉ",
        "été",
        "la " * 50,
        "la " * 5,
        None,
        "",
        "",
        *texts[:30:3],
    ]
    return rng.sample(texts, len(texts))


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the size limits to split candidate groups into many tiles and segment counting into many buckets."""
    monkeypatch.setattr(shingle_join, "_PART_SHINGLES", 800)
    monkeypatch.setattr(segment_index, "_SHINGLES_PER_BUCKET", 1000)
    monkeypatch.setattr(segment_index, "_CENSUS_CHUNK_BYTES", 5000)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 300), st.floats(0, 1), st.integers(50, 100), st.integers())
def test_segment_filter_never_prunes_similar_pairs(overlap, split_ratio, percent, salt):
    max_differences = overlap * 100 // percent - overlap
    split = int(max_differences * split_ratio)
    words = [f"{salt}-{n}".encode() for n in range(overlap + max_differences)]
    a, b = (
        partition_shingles([b" ".join(part)], SimilarityConfig(1, percent))
        for part in (words[: overlap + split], words[split:])
    )
    small, large = sorted([a, b], key=lambda segments: segments.set_sizes[0])
    size_bands = [
        int(segments.set_sizes[0] - 1).bit_length() for segments in (small, large)
    ]
    (placement,) = np.flatnonzero(large.visiting == size_bands[1] - size_bands[0])
    mismatches = (
        small.signatures[small.placement == 0]
        != large.signatures[large.placement == placement]
    ).sum()
    assert mismatches <= max_differences < min(small.needed[0], large.needed[placement])


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=55)], ids=str
)
def test_similar_pairs_of_distinct_texts_match_brute_force(spark, similarity):
    texts = make_edge_case_texts()
    pairs_df, membership_df = find_similar_pairs(
        make_documents_df(spark, list(enumerate(texts))), similarity
    )
    canonical_ids = [texts.index(text) if text else n for n, text in enumerate(texts)]
    expected = [
        pair
        for pair in brute_force_similar_pairs(texts, similarity)
        if pair[:2] == (canonical_ids[pair[0]], canonical_ids[pair[1]])
    ]
    assert sorted_rows(membership_df) == list(enumerate(canonical_ids))
    assert sorted_rows(pairs_df) == expected


@pytest.mark.usefixtures("tiny_tasks")
def test_clusters_match_connected_components(spark):
    texts = make_edge_case_texts()
    component_ids = list(range(len(texts)))
    for a, b, _, _ in brute_force_similar_pairs(texts, SimilarityConfig()):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    expected = [
        (n, len(shingles(text, 5)), component_ids[n]) for n, text in enumerate(texts)
    ]
    assert (
        sorted_rows(
            cluster_near_duplicates(make_documents_df(spark, list(enumerate(texts))))
        )
        == expected
    )


def test_handles_edge_cases_and_cluster_too_large_to_enumerate_pairs(spark):
    original = prose(random.Random(1), 24)
    rows = [
        (n, f"{original} {n % 12_000}") for n in range(1, 20_000)
    ] + make_edge_case_rows()
    actual = sorted_rows(
        cluster_near_duplicates(
            add_conflicting_columns(
                make_documents_df(spark, rows), "n_shingles", "component_id"
            )
        )
    )
    expected_edge_cases = [
        (n, len(shingles(text, 5)), -8 if n is None and text else n)
        for n, text, _, _ in make_edge_case_rows()
    ]
    assert Counter(actual) == Counter(
        [(n, 21, 1) for n in range(1, 20_000)] + expected_edge_cases
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    edge_case_rows = make_edge_case_rows()
    null_id_row = (None, "the only text that has no id", None, None)
    rows = [
        *edge_case_rows,
        (5, edge_case_rows[7][1].upper() + " more", "north", "web"),
        null_id_row,
        null_id_row,
    ]
    deduplicated = check_and_drop_conflicting_columns(
        deduplicate_by_similarity(
            add_conflicting_columns(make_documents_df(spark, rows))
        )
    )
    assert Counter(sorted_rows(deduplicated)) == Counter(
        {*edge_case_rows, null_id_row} - {edge_case_rows[10]}
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
