"""Test that jobs finish with exact results on heavily skewed data.

One or a few checkouts, casts or rental histories hold nearly all rows, each with too many pairs to enumerate in a test.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from reelreach.plans.affinity.baskets import checkout_bundles, next_film_transitions
from reelreach.plans.affinity.costars import actor_centrality, costar_pairs
from reelreach.plans.affinity.shared_audiences import (
    also_rented_recommendations,
    film_also_rented,
    film_collections,
)
from reelreach.plans.offers.fallback import fallback_recommendations
from tests import shops
from tests.comparing import sorted_rows

LARGE_GROUP_SIZE = 50_000


@pytest.fixture(scope="module")
def lopsided_shop(tmp_path_factory):
    """Write a skewed dataset: customer 0 rents all but the last film in one checkout, and every actor is in film 0."""
    checkouts = [
        (0, range(LARGE_GROUP_SIZE), datetime(2025, 3, 9, 2, 30)),
        (0, [9], datetime(2025, 4, 1)),
        (1, [1, 2, 3], datetime(2025, 1, 1)),
        (1, [9], datetime(2025, 2, 1)),
        (2, [1, 2], datetime(2025, 1, 1)),
        (None, [LARGE_GROUP_SIZE], None),
    ]
    return shops.write_shop(
        tmp_path_factory.mktemp("lopsided"),
        rental=shops.make_rental_rows(
            *[
                (customer, film, rental_date)
                for customer, films, rental_date in checkouts
                for film in films
            ]
        ),
        inventory=[(film, film) for film in range(LARGE_GROUP_SIZE + 1)],
        film=[(film, "UNTITLED") for film in range(LARGE_GROUP_SIZE + 1)],
        actor=[(actor, None, None) for actor in range(LARGE_GROUP_SIZE)],
        film_actor=[(0, actor) for actor in range(LARGE_GROUP_SIZE)] + [(1, 5), (1, 6)],
    )


def test_checkout_bundles(spark, lopsided_shop):
    assert sorted_rows(checkout_bundles(spark, lopsided_shop)) == [
        (1, 2, None, 3, 3),
        (1, 2, 3, 2, 2),
        (1, 3, None, 2, 2),
        (2, 3, None, 2, 2),
    ]


def test_next_film_transitions(spark, lopsided_shop):
    assert sorted_rows(next_film_transitions(spark, lopsided_shop)) == [
        (film, 1, 9, 2) for film in (1, 2, 3)
    ]


def test_shared_audiences(spark, lopsided_shop):
    assert sorted_rows(film_also_rented(spark, lopsided_shop)) == [
        (1, 1, 2, 3, 1.0),
        (2, 1, 1, 3, 1.0),
    ]


def test_costars(spark, lopsided_shop):
    assert sorted_rows(costar_pairs(spark, lopsided_shop)) == [(5, 6, 2, 4)]
    totals_df = actor_centrality(spark, lopsided_shop).groupBy("costars").sum("score")
    assert sorted_rows(totals_df) == [(LARGE_GROUP_SIZE - 1, pytest.approx(1))]


def test_fallback_finds_only_unseen_film_when_ranked_last(spark, lopsided_shop):
    offers_df = fallback_recommendations(spark, lopsided_shop).filter("customer_id = 0")
    assert sorted_rows(offers_df) == [(0, 1, LARGE_GROUP_SIZE, "UNTITLED", 1)]


@pytest.fixture(scope="module")
def overlapping_giants(tmp_path_factory):
    """Write a dataset where three customers rent all films at once (customer 0 three times) and two films share a cast."""
    checkouts = [(0, 1), (0, 2), (0, 3), (1, 1), (2, 1)]
    rentals = [
        (customer, film, datetime(2025, month, 1))
        for customer, month in checkouts
        for film in range(LARGE_GROUP_SIZE)
    ]
    return shops.write_shop(
        tmp_path_factory.mktemp("overlapping"),
        rental=shops.make_rental_rows(*rentals, (3, LARGE_GROUP_SIZE - 1, None)),
        inventory=[(film, film) for film in range(LARGE_GROUP_SIZE)],
        film=[(film, "UNTITLED") for film in range(LARGE_GROUP_SIZE)],
        actor=[(actor, None, None) for actor in range(LARGE_GROUP_SIZE)],
        film_actor=[
            (film, actor) for film in (0, 1) for actor in range(LARGE_GROUP_SIZE)
        ],
    )


def get_lowest_other_ids(count, *metrics):
    """Return ranked rows pairing each film with the ``count`` lowest other IDs, matching the tie-break order."""
    other_ids = {
        film: [other for other in range(count + 1) if other != film][:count]
        for film in range(LARGE_GROUP_SIZE)
    }
    return [
        (film, rank, other, *metrics)
        for film in other_ids
        for rank, other in enumerate(other_ids[film], 1)
    ]


def test_shared_audiences_with_overlapping_large_groups(spark, overlapping_giants):
    expected = get_lowest_other_ids(10, 3, 1.0)
    expected[-10:] = [(*row[:-1], 0.75) for row in expected[-10:]]
    assert sorted_rows(film_also_rented(spark, overlapping_giants)) == expected
    assert sorted_rows(also_rented_recommendations(spark, overlapping_giants)) == [
        (3, n + 1, n, 3) for n in range(3)
    ]
    assert sorted_rows(film_collections(spark, overlapping_giants)) == [
        (film, 0, LARGE_GROUP_SIZE) for film in range(LARGE_GROUP_SIZE)
    ]


def test_transitions_between_large_checkouts(spark, overlapping_giants):
    assert sorted_rows(
        next_film_transitions(spark, overlapping_giants)
    ) == get_lowest_other_ids(3, 2)


def test_costars_in_two_large_casts(spark, overlapping_giants):
    totals_df = (
        actor_centrality(spark, overlapping_giants).groupBy("costars").sum("score")
    )
    assert sorted_rows(totals_df) == [(LARGE_GROUP_SIZE - 1, pytest.approx(1))]
