"""Edge-case tests for graph algorithms and inventory allocation."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from reelreach.operators import graphs
from reelreach.operators.allocation import allocate
from tests.comparing import assert_same_rows, sorted_rows


def make_membership_df(spark, groups):
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    return spark.createDataFrame(rows, "group long, item long")


def test_connected_components_handles_long_chains(spark):
    long_chain = list(range(300))
    short_chain = [-5, 900, -6]
    groups = [*pairwise(long_chain), *pairwise(short_chain), [1000]]
    components_df = (
        graphs.connected_components(make_membership_df(spark, groups))
        .groupBy("component")
        .agg(collect_list("item"))
    )
    assert sorted(sorted(items) for _, items in components_df.collect()) == [
        sorted(short_chain),
        long_chain,
    ]


def test_shortest_distances_on_cycle_graph(spark):
    cycle_edges = [*pairwise(range(11)), (10, 0)]
    start_df = spark.createDataFrame([(0,)], "item long")
    distances_df = graphs.shortest_distances(
        make_membership_df(spark, [*cycle_edges, [50, 51]]), start_df
    )
    assert sorted_rows(distances_df) == [
        (item, min(item, 11 - item)) for item in range(11)
    ]


def test_page_rank_matches_power_iteration(spark):
    groups = [[0, 1, 2, 3], [0, 1], [1, 4], [5]]
    num_nodes = 7
    weights = np.zeros((num_nodes, num_nodes))
    for items in groups:
        weights[np.ix_(items, items)] += 1
    np.fill_diagonal(weights, 0)
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = 0.2 / num_nodes + 0.8 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    result_df = graphs.page_rank(
        make_membership_df(spark, groups),
        spark.range(num_nodes).toDF("item"),
        iterations=7,
        damping=0.8,
    )
    assert [score for _, score in sorted_rows(result_df)] == pytest.approx(scores)


@pytest.mark.parametrize("barred_share", [0.1, 0.85])
def test_allocation_across_buckets_is_maximal_and_deterministic(spark, barred_share):
    rng = random.Random(7)
    customers = [(customer, rng.choice("aab"), 3) for customer in range(45)]
    groups_by_film = {film: rng.choice(["a", "b", "b", "ab"]) for film in range(25)}
    film_by_inventory_id = {
        inventory_id: 0 if inventory_id < 50 else rng.randrange(25)
        for inventory_id in range(150)
    }
    inventory = [
        (inventory_id, film, group)
        for inventory_id, film in film_by_inventory_id.items()
        for group in groups_by_film[film]
    ]
    excluded_pairs = {
        (customer, film)
        for customer, _, _ in customers
        for film in groups_by_film
        if rng.random() < barred_share
    }
    input_dfs = [
        spark.createDataFrame(customers, "customer_id long, shelf string, wanted int"),
        spark.createDataFrame(
            inventory, "inventory_id long, film_id long, shelf string"
        ),
        spark.createDataFrame(sorted(excluded_pairs), "customer_id long, film_id long"),
    ]
    result_df = allocate(*input_dfs, desk_size=25)

    offers = sorted_rows(result_df)
    allocated_pairs = {offer[:2] for offer in offers}
    allocated_ids = {offer[2] for offer in offers}
    assert len(allocated_pairs) == len(allocated_ids) == len(offers)
    assert not allocated_pairs & excluded_pairs
    for customer, film, inventory_id, group in offers:
        assert (customer, group, 3) in customers
        assert (inventory_id, film, group) in inventory
    offer_counts = Counter(customer for customer, _ in allocated_pairs)
    for customer, group, quota in customers:
        available_pairs = {
            (customer, film)
            for inventory_id, film, film_group in inventory
            if film_group == group and inventory_id not in allocated_ids
        }
        assert offer_counts[customer] == quota or (
            offer_counts[customer] < quota
            and available_pairs <= excluded_pairs | allocated_pairs
        )
    if barred_share < 0.5:
        assert_same_rows(
            allocate(*[df.repartition(3) for df in input_dfs], desk_size=25), result_df
        )
