"""Test that co-occurrence operators match brute-force results under each partitioning strategy."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations, product

import pytest

from reelreach.operators.cooccurrence import (
    PartitionLimits,
    top_similar_items,
    top_successors,
    pair_counts,
    pair_cooccurrences,
    partner_counts,
)
from tests.comparing import sorted_rows

LIMIT_CASES = {
    "all small": PartitionLimits(),
    "giants": PartitionLimits(tile=20),
    "tiles and salts": PartitionLimits(tile=4, giants=3, groups_per_task=5),
}
parametrize_limits = pytest.mark.parametrize(
    "limits", LIMIT_CASES.values(), ids=LIMIT_CASES
)


def make_random_groups(seed):
    rng = random.Random(seed)
    return [
        sorted(rng.sample(range(-10, 50), size))
        for size in (50, 40, 33, 25, *rng.choices(range(1, 12), k=40))
    ]


def make_membership_df(spark, groups):
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    return spark.createDataFrame(rows, "group long, item long")


def filter_frequent_cooccurrences(cooccurrences, min_shared):
    counts = Counter(row[1:] for row in cooccurrences)
    return sorted(row for row in cooccurrences if counts[row[1:]] >= min_shared)


@parametrize_limits
@pytest.mark.parametrize("min_shared", [1, 3])
def test_pair_counts(spark, limits, min_shared):
    groups = make_random_groups(1)
    counts = Counter(pair for items in groups for pair in combinations(items, 2))
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_shared
    )
    assert (
        sorted_rows(pair_counts(make_membership_df(spark, groups), min_shared, limits))
        == expected
    )


@parametrize_limits
def test_pair_cooccurrences(spark, limits):
    groups = make_random_groups(2)
    expected = [
        (group, *pair)
        for group, items in enumerate(groups)
        for pair in combinations(items, 2)
    ]
    actual = sorted_rows(
        pair_cooccurrences(make_membership_df(spark, groups), 2, limits=limits)
    )
    assert filter_frequent_cooccurrences(actual, 2) == filter_frequent_cooccurrences(
        expected, 2
    )


@parametrize_limits
def test_pair_cooccurrences_between_two_inputs(spark, limits):
    left = make_random_groups(3)
    right = make_random_groups(4)[2:]
    expected = [
        (group, *pair)
        for group, sides in enumerate(zip(left, right, strict=False))
        for pair in product(*sides)
    ]
    actual = sorted_rows(
        pair_cooccurrences(
            make_membership_df(spark, left), 2, make_membership_df(spark, right), limits
        )
    )
    assert filter_frequent_cooccurrences(actual, 2) == filter_frequent_cooccurrences(
        expected, 2
    )


def rank_top_three(pair_metrics):
    """Return each item's top three pairs as ``(item, rank, other, *metrics)``, ranked by the last metric."""
    ranked = {}
    for (item, other), metrics in sorted(
        pair_metrics.items(), key=lambda entry: (-entry[1][-1], entry[0])
    ):
        ranked.setdefault(item, []).append((other, *metrics))
    return sorted(
        (item, rank, *row)
        for item, rows in ranked.items()
        for rank, row in enumerate(rows[:3], 1)
    )


@parametrize_limits
def test_top_similar_items(spark, limits):
    groups = make_random_groups(6)[:12]
    item_counts = Counter(item for items in groups for item in items)
    shared_counts = Counter(pair for items in groups for pair in permutations(items, 2))
    pair_metrics = {
        (a, b): (n, n / (item_counts[a] + item_counts[b] - n))
        for (a, b), n in shared_counts.items()
        if n >= 2
    }
    assert sorted_rows(
        top_similar_items(make_membership_df(spark, groups), 2, 3, limits)
    ) == rank_top_three(pair_metrics)


@parametrize_limits
def test_top_successors(spark, limits):
    left = make_random_groups(7)
    right = make_random_groups(8)
    counts = Counter(
        pair for sides in zip(left, right, strict=True) for pair in product(*sides)
    )
    expected = rank_top_three(
        {(a, b): (n,) for (a, b), n in counts.items() if n >= 2 and a != b}
    )
    assert (
        sorted_rows(
            top_successors(
                make_membership_df(spark, left),
                make_membership_df(spark, right),
                2,
                3,
                limits,
            )
        )
        == expected
    )


@parametrize_limits
def test_partner_counts(spark, limits):
    groups = make_random_groups(5)[1:]
    pairs = {pair for items in groups for pair in combinations(items, 2)}
    expected = sorted(Counter(item for pair in pairs for item in pair).items())
    assert (
        sorted_rows(partner_counts(make_membership_df(spark, groups), limits))
        == expected
    )


def test_large_group_is_counted_without_enumerating_pairs(spark):
    """The large group has 20 billion pairs, too many to enumerate during a test run."""
    large_group_df = spark.range(200_000).selectExpr("-1L AS group", "id AS item")
    membership_df = large_group_df.union(
        make_membership_df(spark, [[1, 2, 3], [1, 2, -7]])
    )
    assert sorted_rows(pair_counts(membership_df, 3)) == [(1, 2, 3)]
    assert filter_frequent_cooccurrences(
        sorted_rows(pair_cooccurrences(membership_df, 3)), 3
    ) == [(-1, 1, 2), (0, 1, 2), (1, 1, 2)]
    assert sorted_rows(partner_counts(membership_df).filter("item IN (-7, 1, 3)")) == [
        (-7, 2),
        (1, 200_000),
        (3, 199_999),
    ]
