"""Test that shared-audience recommendations are aggregated without shuffling a row per (viewing, neighbour) pair."""

from __future__ import annotations

import random

from reelreach.plans.affinity.shared_audiences import also_rented_recommendations
from tests import shops
from tests.comparing import assert_matches_sql
from tests.volumes import count_shuffled_rows


def test_neighbours_are_not_exploded_before_shuffle(spark, tmp_path):
    rng = random.Random(0)
    viewings = [
        (customer, film, None)
        for customer in range(300)
        for film in rng.sample(range(100), 10)
    ]
    source = shops.write_shop(
        tmp_path,
        rental=shops.make_rental_rows(*viewings),
        inventory=[(film, film) for film in range(100)],
        film=[(film, None) for film in range(100)],
    )
    recommendations_df = also_rented_recommendations(spark, source)
    assert count_shuffled_rows(recommendations_df) < 3 * len(viewings)
    assert_matches_sql(recommendations_df, "also_rented_recommendations", source)
