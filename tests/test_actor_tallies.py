"""Test that customer-actor counts are exact and avoid shuffling one row per rental-actor pair."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import explode

from reelreach.plans.campaign import actors
from reelreach.plans.relations import with_cast_lists
from reelreach.sources.shop import Shop
from tests import shops
from tests.comparing import assert_same_rows
from tests.volumes import count_shuffled_rows


def test_cast_lists_are_exploded_after_shuffle(spark, tmp_path):
    rng = random.Random(0)
    cast_lists = [rng.sample(range(500), 20) for _ in range(50)]
    customers = [*range(1, 1700), *[0, None] * 150]
    rentals = [(customer, rng.randrange(50), None) for customer in customers]
    source = shops.write_shop(
        tmp_path,
        rental=shops.make_rental_rows(*rentals),
        inventory=[(film, film) for film in range(50)],
        film=[(film, None) for film in range(50)],
        actor=[(actor, None, None) for actor in range(500)],
        film_actor=[
            (film, actor) for film, cast in enumerate(cast_lists) for actor in cast
        ],
    )
    expected = Counter(
        (customer, actor) for customer, film, _ in rentals for actor in cast_lists[film]
    )
    counts_df = actors.customer_actor_counts(Shop(spark, source))
    assert count_shuffled_rows(counts_df) < len(expected) / 2
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (*key, total, None) for key, total in expected.items()
    )


def test_chunked_cast_lists_preserve_all_rows_including_duplicates_and_orphans(
    spark, messy_shop
):
    shop = Shop(spark, messy_shop)
    exploded_df = with_cast_lists(shop, piece_size=2).select(
        "customer_id", "rental_date", explode("actor_ids")
    )
    assert_same_rows(
        exploded_df,
        actors.actor_info(shop).select("customer_id", "rental_date", "actor_id"),
    )
