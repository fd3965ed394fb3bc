"""Near-duplicate vector detection using an exact metric range join.

On the unit sphere a cosine threshold is equivalent to a radius. A vector's home is the Voronoi cell of its
nearest pivot. By the triangle inequality, the distances of two neighbours in different cells to the hyperplane
bisecting their pivots sum to at most the radius. The radius is therefore split into a margin on each side, a
vector within its cell's margin is replicated to the other cell, and cells are joined independently (after Das
Sarma, He and Chaudhuri, 2014). Two vectors replicated to each other's cells are counted in the lower-numbered
one. Poorly clustered vectors need more replicas; the result is exact either way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from reelreach.llm.arrays import to_list_array, run_indices
from reelreach.llm.frames import may_rank_in_lowest, checkpoint_and_release
from reelreach.llm.tiles import (
    min_per_component,
    find_local_roots,
    map_tiles,
    get_tile_sides,
)
from reelreach.operators.ranking import top_k_per_group

# Added to the replication bound, so that rounding errors can only produce extra replicas.
_ROUNDING_MARGIN = 1e-6
_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "region": pa.int64(),
        "home": pa.int32(),
        "visits": pa.list_(pa.int32()),
    }
)


def cluster_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    scope: str | None = "label",
    cell_size: int = 1_024,
    max_pivots: int = 1_000,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Two rows are linked if they have the same ``scope`` value and dimension and their cosine similarity, in double
    precision, is at least ``min_cosine``. ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest id in the connected component, and ``kept`` marks the rows with that id. Each scope gets one pivot
    per ``cell_size`` distinct vectors, up to ``max_pivots``; both settings affect only the partitioning.

    A row has no links if its scope is null, or if its vector is null, empty or zero or has a null or
    non-finite element. Duplicate rows are linked to each other. A row with a null id is linked as usual, but never
    supplies a component id and is not kept. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    label = col(scope) if scope else lit(0)
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    space = struct(label.alias("label"), size(vector).alias("length"))
    rows = vectors.select(
        "vec_id", when(is_valid, struct(space.alias("space"), vector)).alias("point")
    )

    # Deduplicate identical vectors into one point, weighted by its row count.
    valid_rows = rows.filter(col("point").isNotNull())
    points = valid_rows.groupBy("point").agg(
        count("*").alias("copies"), F.min("vec_id").alias("value")
    )
    points = checkpoint_and_release(
        points.withColumn("node", monotonically_increasing_id()), "points"
    )
    assignments = _build_cell_assignments(
        points.select("node", "point.*"),
        math.sqrt(2 - 2 * min_cosine),
        cell_size,
        max_pivots,
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        matrix = _embedding_matrix(tile)
        nodes = tile["node"].to_numpy()
        row_counts = tile["copies"].to_numpy()
        left, right, pair_mask = get_tile_sides(tile)
        squared_norms = np.einsum("ij,ij->i", matrix, matrix)
        cosines = matrix[left] @ matrix[right].T
        cosines /= np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        left_matches, right_matches = np.nonzero((cosines >= min_cosine) & pair_mask)
        is_new = ~_compared_in_lower_cell(
            tile, left[left_matches], right[right_matches]
        )
        left = left[left_matches[is_new]]
        right = right[right_matches[is_new]]
        link_counts = np.bincount(left, row_counts[right], len(nodes)) + np.bincount(
            right, row_counts[left], len(nodes)
        )
        tile_links = pa.table(
            {
                "node": nodes,
                "root": find_local_roots(nodes, left, right),
                "links": link_counts.astype(np.int64),
            }
        )
        return tile_links.filter(link_counts > 0)

    payload = points.select("node", "point.embedding", "copies").join(
        assignments.drop("region"), "node"
    )
    links = map_tiles(
        _cell_members(assignments),
        payload,
        cell_size * 3 // 2,
        find_tile_links,
        "node long, root long, links long",
    )
    links = checkpoint_and_release(links, "links")
    point_components = (
        points.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(min_per_component(links, points.select("node", "value")), "node", "left")
        .select(
            "point",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            least("value", "smallest").alias("component_id"),
        )
    )
    clustered_rows = valid_rows.join(point_components, "point").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_rows = rows.filter(col("point").isNull()).select("vec_id", lit(0), "vec_id")
    return clustered_rows.union(invalid_rows).withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )


def _build_cell_assignments(
    points: DataFrame, radius: float, cell_size: int, max_pivots: int
) -> DataFrame:
    """Return ``node, region, home, visits``: the ids of each point's space, home cell and replica cells.

    The number of spaces is unbounded, so pivots are replicated to each batch of their space rather than broadcast.
    """
    space_sizes = points.groupBy("space").agg(
        count("*").alias("size"), ceil(count("*") / cell_size).alias("batches")
    )
    hashed_points = points.join(
        checkpoint_and_release(space_sizes, "spaces"), "space"
    ).withColumn("draw", xxhash64("embedding"))
    is_candidate = may_rank_in_lowest(
        col("draw"), col("size"), least("batches", lit(max_pivots))
    )
    candidates = top_k_per_group(
        checkpoint_and_release(hashed_points.filter(is_candidate), "draws"),
        ["space"],
        {"draw": asc, "node": asc},
        max_pivots,
    )
    pivots = checkpoint_and_release(
        candidates.filter(col("position") <= col("batches")), "pivots"
    ).select(
        "space",
        explode(sequence(lit(0), col("batches") - 1)).alias("batch"),
        "node",
        "embedding",
    )
    batches = hashed_points.select(
        "space", pmod("draw", "batches").alias("batch"), "node", "embedding"
    )

    def assign_batch(batch: pa.Table, pivots: pa.Table) -> pa.Table:
        if not len(batch):
            return _ASSIGNMENT_SCHEMA.empty_table()
        pivots = pivots.sort_by("node")
        home, replica_mask = assign_to_cells(
            _normalize_embeddings(batch), _normalize_embeddings(pivots), radius
        )
        region = pa.repeat(pivots["node"][0], len(batch))
        replica_cells = to_list_array(
            replica_mask.nonzero()[1], replica_mask.sum(axis=1)
        )
        return pa.table(
            [batch["node"], region, home, replica_cells], _ASSIGNMENT_SCHEMA.names
        ).cast(_ASSIGNMENT_SCHEMA)

    cogrouped = batches.groupBy("space", "batch").cogroup(
        pivots.groupBy("space", "batch")
    )
    return checkpoint_and_release(
        cogrouped.applyInArrow(
            assign_batch, "node long, region long, home int, visits array<int>"
        ),
        "places",
    )


def _cell_members(assignments: DataFrame) -> DataFrame:
    """Explode each point into a row for its home cell and a row, flagged ``guest``, for each replica cell."""
    return assignments.withColumn(
        "number", explode(array_append("visits", col("home")))
    ).select(
        struct("region", "number").alias("cell"),
        "node",
        (col("number") != col("home")).alias("guest"),
        lit(1).alias("weight"),
        lit(True).alias("among_hosts"),
    )


def assign_to_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each unit vector's nearest pivot and a mask of the other cells it is replicated to."""
    cosines = points @ pivots.T
    home = cosines.argmax(axis=1)[:, None]
    other = np.arange(len(pivots))
    pivot_distance = np.sqrt(np.maximum(2 - 2 * pivots[home[:, 0]] @ pivots.T, 0))
    # In high dimensions, half the radius on each side covers far fewer points than the full radius on one. But
    # nearby pivots lie in a dense cluster that would be replicated in both directions, so there one cell gets the
    # full radius, alternating by index parity.
    margin_shift = np.clip(2 * radius - pivot_distance, 0, radius)
    margin = (
        radius
        + np.where(
            (home < other) == ((home + other) % 2 == 0), margin_shift, -margin_shift
        )
    ) / 2
    near_boundary = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= margin * pivot_distance + _ROUNDING_MARGIN
    )
    return home[:, 0], near_boundary & (home != other)


def _compared_in_lower_cell(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag the row pairs where the right row's home cell precedes the left row's and holds a replica of the left row."""
    home = tile["home"].to_numpy()
    replica_cells = tile["visits"].combine_chunks()
    cells = replica_cells.flatten().to_numpy()
    replica_mask = np.zeros((len(tile), cells.max(initial=home.max()) + 1), bool)
    replica_mask[run_indices(replica_cells.value_lengths().to_numpy()), cells] = True
    return (home[right] < home[left]) & replica_mask[left, home[right]]


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    """Return the embeddings as doubles, each scaled by a power of two to avoid overflow and underflow when squared."""
    matrix = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_embeddings(table: pa.Table) -> np.ndarray:
    matrix = _embedding_matrix(table)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
