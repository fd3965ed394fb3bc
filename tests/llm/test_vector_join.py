"""Test the vector range join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelreach.llm.vector_join import assign_to_cells, cluster_vectors
from tests.comparing import sorted_rows
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("cell_size", "max_pivots"), [(16, 1000), (24, 3)], ids=["many cells", "many tiles"]
)
def test_neighbour_counts_and_components_match_brute_force(
    spark, cell_size, max_pivots
):
    rng = np.random.default_rng(0)
    dense_cluster = 1 + rng.normal(scale=0.1, size=(300, 4))
    vectors = rng.permutation(
        np.concatenate([rng.normal(size=(600, 4)), dense_cluster, np.ones((60, 4))])
    )
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = np.arange(len(vectors))
    while not np.array_equal(
        min_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1),
        component_ids,
    ):
        component_ids = min_ids

    vectors_df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)),
        SCHEMA,
    )
    expected = [
        (n, match_count - 1, component_ids[n], component_ids[n] == n)
        for n, match_count in enumerate(adjacency.sum(axis=1))
    ]
    assert (
        sorted_rows(
            cluster_vectors(vectors_df, cell_size=cell_size, max_pivots=max_pivots)
        )
        == expected
    )


def test_replicates_only_points_near_cell_boundaries():
    points = normalize_vectors(np.random.default_rng(1).normal(size=(2000, 3)))
    primary_cells, replica_mask = assign_to_cells(points, points[:20], radius=0.05)
    assert (
        primary_cells.tolist()
        == np.linalg.norm(points[:, None] - points[:20], axis=2).argmin(axis=1).tolist()
    )
    assert 0 < replica_mask.sum() < 400


@pytest.mark.parametrize("radius", [0, 0.05, 0.2, 1])
@pytest.mark.parametrize("n_pivots", [2, 30, 400])
def test_all_pairs_within_radius_share_a_cell(radius, n_pivots):
    points = normalize_vectors(
        np.random.default_rng(2).integers(-9, 10, size=(1500, 3)) + 0.5
    )
    primary_cells, replica_mask = assign_to_cells(points, points[:n_pivots], radius)
    colocated = (
        (primary_cells[:, None] == primary_cells)
        | replica_mask[:, primary_cells]
        | replica_mask[:, primary_cells].T
    )
    assert colocated[np.linalg.norm(points[:, None] - points, axis=2) <= radius].all()


def test_replication_is_bounded_for_scattered_and_clustered_vectors():
    noise = np.random.default_rng(3).normal(size=(3000, 64))
    scattered = normalize_vectors(noise)
    clustered = normalize_vectors(1 + noise / 20)
    assert (
        assign_to_cells(scattered[1000:], scattered[:1000], radius=0.2)[1].mean() < 0.03
    )
    assert (
        assign_to_cells(clustered[1000:], clustered[:1000], radius=0.2)[1].mean() < 0.51
    )


def test_handles_edge_cases_and_cosine_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 0),
        (33, [1.0, 1.0], 1),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (None, [1e-300, 1e-300], 0),
    ]
    rows += [(3, [3.0, 4.0, 5.0], 2), (4, [4.0, 3.0, 5.0], 2)]
    actual = sorted_rows(
        cluster_vectors(
            add_conflicting_columns(
                spark.createDataFrame(rows, SCHEMA), "point", "kept"
            )
        )
    )
    expected_clustered = [
        (None, 3, 1, False),
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert actual == expected_clustered + expected_singletons


def test_handles_empty_input(spark):
    assert (
        cluster_vectors(spark.createDataFrame([], SCHEMA), scope=None).collect() == []
    )
