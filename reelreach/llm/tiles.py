"""Tiled pairwise comparison in tasks of bounded size, and connected components over the matches.

A similarity join first groups its items into cells, each with a build side (``hosts``) and a probe side
(``guests``). Cells can be heavily skewed, with one holding a third of the data, so each is split into blocks.
Every pair of blocks to compare forms a tile, processed by one task. A tile returns a few rows per member
rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelreach.llm.frames import checkpoint_and_release
from reelreach.operators.graphs import connected_components
from reelreach.operators.joins import allow_skew_split
from reelreach.session import get_shuffle_partitions


def map_tiles(
    members: DataFrame,
    payload: DataFrame,
    block_weight: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``compare`` on tiles that pair each probe-side row with each build-side row of its cell exactly once.

    ``members`` has columns ``cell, node, guest, weight, among_hosts``. ``guest`` marks the probe side; where
    ``among_hosts`` is true, the cell's build-side rows are also compared with each other. Each block has a total
    weight of about ``block_weight``. ``compare`` receives the ``payload`` of the tile's nodes and a ``side``
    column, which `get_tile_sides` reads.
    """
    is_probe = col("guest")
    n_build_blocks = col("hosts")
    n_probe_blocks = col("guests")
    block_counts = [
        ceil(F.sum(when(side, col("weight")).otherwise(0)) / block_weight)
        for side in (~is_probe, is_probe)
    ]
    cells = members.groupBy("cell").agg(*block_counts).toDF("cell", "hosts", "guests")

    # A cell's build-side blocks are numbered first. Each block is paired with `first_block` through `last_block`.
    block_id = when(is_probe, n_build_blocks).otherwise(0) + pmod(
        xxhash64("node"), when(is_probe, n_probe_blocks).otherwise(n_build_blocks)
    )
    first_block = when(is_probe | col("among_hosts"), 0).otherwise(n_build_blocks)
    last_block = (
        when(is_probe, n_build_blocks).otherwise(n_build_blocks + n_probe_blocks) - 1
    )
    members_to_compare = members.join(allow_skew_split(cells), "cell").filter(
        first_block <= last_block
    )
    replicated = members_to_compare.select(
        "cell",
        "node",
        block_id.alias("part"),
        explode(sequence(first_block, last_block)).alias("other"),
    )
    tile_key = struct("cell", least("part", "other"), greatest("part", "other"))
    tile_members = replicated.select(
        tile_key.alias("tile"), "node", (col("part") - col("other")).alias("side")
    )
    # Tiles are far more compute-intensive than their byte size suggests, so AQE must not coalesce their partitions.
    tile_rows = tile_members.join(payload, "node").repartition(
        get_shuffle_partitions(members.sparkSession), "tile"
    )
    return tile_rows.groupBy("tile").applyInArrow(compare, schema)


def get_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two sides and a mask of the pairs to compare. A single block is self-joined."""
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    return left, right, (left[:, None] < right) | side.any()


def find_local_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node of a tile to the smallest node in its component, given edges between rows ``left`` and ``right``."""
    sorted_nodes, rank = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(sorted_nodes))
    left = rank[left]
    right = rank[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return sorted_nodes[parent[rank]]


def min_per_component(roots: DataFrame, values: DataFrame) -> DataFrame:
    """Return ``node, smallest``: the minimum ``value`` in the connected component of each node that has an edge.

    ``roots`` contains the ``node, root`` rows of all tiles, and ``values`` has columns ``node, value``.
    """
    edges = roots.filter(col("node") != col("root"))
    membership = edges.select(
        col("root").alias("group"), explode(array("node", "root")).alias("item")
    )
    components = checkpoint_and_release(
        connected_components(membership).toDF("node", "component").join(values, "node"),
        "components",
    )
    min_values = components.groupBy("component").agg(F.min("value").alias("smallest"))
    return components.join(allow_skew_split(min_values), "component").select(
        "node", "smallest"
    )
