"""Graph algorithms implemented as joins and aggregations.

When the graph is given as distinct ``group, item`` rows, two items are adjacent if they share a group.
The algorithms join through the groups instead of enumerating edges, so a group of n members costs n rows
rather than n squared. Every loop materializes its intermediate results in the shared checkpoint directory.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from reelreach.operators.joins import allow_skew_split
from reelreach.operators.ranking import top_k_per_group
from reelreach.sources.scratch import materialize, release_materialized
from reelreach.sources.table_store import TableStore

# Number of iterations chained into one query plan before the result is materialized.
_ITERATIONS_PER_PLAN = 5
# Reusing a seed lets a large cluster keep its low hash and absorb all its neighbours in one round.
_MERGES_PER_SEED = 5


def connected_components(members: DataFrame) -> DataFrame:
    """Return ``item, component`` for items with at least one edge. A component's ID is one of its items.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every item merges into the neighbour
    with the lowest hash. The graph shrinks by a constant factor per round, so even a long chain takes a
    logarithmic number of rounds.
    """
    group_roots = members.groupBy("group").agg(
        min_by("item", xxhash64(lit(0), "item")).alias("other")
    )
    edges = members.join(allow_skew_split(group_roots), "group")
    mappings, edge_checkpoints = [], []
    while True:
        pair = [
            least("item", "other").alias("item"),
            greatest("item", "other").alias("other"),
        ]
        edges = materialize(
            edges.filter(col("item") != col("other")).select(*pair).distinct(), "links"
        )
        if edges.isEmpty():
            break
        edge_checkpoints.append(edges)
        representative = min_by(
            "neighbour", xxhash64(lit(len(mappings) // _MERGES_PER_SEED), "neighbour")
        )
        mapping = (
            _build_adjacency(edges)
            .groupBy("item")
            .agg(representative.alias("component"))
        )
        mappings.append(mapping)
        edges = (
            edges.join(allow_skew_split(mapping), "item")
            .join(allow_skew_split(mapping.toDF("other", "other_component")), "other")
            .select(
                col("component").alias("item"), col("other_component").alias("other")
            )
        )

    components = mappings.pop() if mappings else edges.toDF("item", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(
            allow_skew_split(components.toDF("component", "final")), "component", "left"
        )
        components = resolved.select(
            "item", coalesce("final", "component").alias("component")
        )
    components = materialize(components, "components")
    release_materialized(*edge_checkpoints, edges)
    return components


def shortest_distances(members: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``item, distance`` for each reachable item: the minimum hop count from any ``item`` in ``sources``.

    Uses breadth-first search. A level's neighbours can only be in the previous, current or next level, so
    each step anti-joins against two stored levels instead of the full visited set.
    """
    store = TableStore(members.sparkSession)
    frontier = store.write("level=0", sources.select("item", lit(0).alias("distance")))
    recent = frontier
    for distance in count(1):
        groups = members.join(frontier, "item", "left_semi").select("group").distinct()
        unvisited = members.join(allow_skew_split(groups), "group", "left_semi").join(
            recent, "item", "left_anti"
        )
        next_frontier = unvisited.select(
            "item", lit(distance).alias("distance")
        ).distinct()
        previous_frontier = frontier
        frontier = store.write(f"level={distance}", next_frontier)
        if frontier.isEmpty():
            break
        recent = previous_frontier.union(frontier)
    return (
        members.sparkSession.read.schema(frontier.schema)
        .parquet(store.target)
        .select("item", "distance")
    )


def page_rank(
    members: DataFrame, items: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return PageRank as ``item, score`` for all ``items``, weighting edges by the number of shared groups.

    Each item contributes its score divided by its weighted degree to each of its groups, and receives
    those groups' totals minus its own contributions. Dangling items (those without edges) distribute their
    score over all items. They all have the same score, so their contribution follows from their count alone.
    """
    peer_counts = (
        members.groupBy("group")
        .agg((F.count("*") - 1).alias("fellows"))
        .filter(col("fellows") > 0)
    )
    memberships = members.join(allow_skew_split(peer_counts), "group")
    degrees = memberships.groupBy("item").agg(
        F.sum("fellows").alias("weight"), F.count("*").alias("groups")
    )
    degrees = materialize(degrees, "linked")
    # Subtract self-contributions through a synthetic group per item, so each iteration reads the scores once.
    group_flows = memberships.join(degrees, "item").select(
        "item", lit(False), "group", "weight", lit(1)
    )
    self_flows = degrees.select("item", lit(True), "item", "weight", -col("groups"))
    flows = materialize(
        group_flows.union(self_flows).toDF("item", "own", "pool", "weight", "draw"),
        "flows",
    )

    num_items = max(items.count(), 1)
    num_dangling = num_items - degrees.count()
    base_score = 1 / num_items
    scores = last_checkpoint = degrees.select("item", lit(base_score).alias("score"))
    for iteration in range(1, iterations + 1):
        base_score = (1 - damping + damping * num_dangling * base_score) / num_items
        outgoing = flows.join(allow_skew_split(scores), "item").groupBy("own", "pool")
        group_totals = outgoing.agg(F.sum(col("score") / col("weight")).alias("paid"))
        incoming = flows.join(allow_skew_split(group_totals), ["own", "pool"]).groupBy(
            "item"
        )
        scores = incoming.agg(
            (base_score + damping * F.sum(col("paid") * col("draw"))).alias("score")
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
            release_materialized(last_checkpoint)
            last_checkpoint = scores
    return items.join(scores, "item", "left").fillna(base_score, ["score"])


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Run synchronous label propagation and return ``item, label``.

    ``edges`` has ``item, other`` in either or both directions. Each item starts with its own ID and repeatedly
    takes the most frequent label among itself and its neighbours. Ties go to the smallest label.
    """
    adjacency = materialize(
        _build_adjacency(edges).toDF("item", "voter").distinct(), "voters"
    )
    labels = last_checkpoint = adjacency.filter(col("item") == col("voter")).toDF(
        "item", "label"
    )
    for iteration in range(1, iterations + 1):
        votes = (
            adjacency.join(allow_skew_split(labels.toDF("voter", "label")), "voter")
            .groupBy("item", "label")
            .count()
        )
        labels = top_k_per_group(
            votes, ["item"], {"count": desc, "label": asc}, 1
        ).select("item", "label")
        if iteration % _ITERATIONS_PER_PLAN == 0:
            labels = materialize(labels, "labels")
            release_materialized(last_checkpoint)
            last_checkpoint = labels
    return labels


def _build_adjacency(edges: DataFrame) -> DataFrame:
    """Return ``item, neighbour`` for both directions of each edge, plus a self-loop for each endpoint."""
    endpoints = array("item", "other")
    return edges.select(
        explode(endpoints).alias("item"), explode(endpoints).alias("neighbour")
    )
