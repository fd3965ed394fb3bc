"""Test the per-actor film counts and deduplicated offers used to compute stock pressure."""

from __future__ import annotations

from reelreach.plans.campaign import actors
from reelreach.plans.offers.supply import offered_films
from reelreach.sources.shop import Shop
from tests import shops
from tests.comparing import assert_matches_sql, sorted_rows
from tests.volumes import count_shuffled_rows


def test_film_actor_rows_are_shuffled_once_by_actor_and_once_by_film(spark, tmp_path):
    film_actor_rows = [
        (film, actor) for film in range(50) for actor in [*range(60), 0, None]
    ]
    source = shops.write_shop(
        tmp_path,
        rental=shops.make_rental_rows(
            *[(1, inventory_id, None) for inventory_id in range(1, 55)]
        ),
        inventory=[(film, film) for film in range(53)],
        film=[(film, f"FILM {film}") for film in range(52)],
        actor=[(actor, None, None) for actor in range(58)],
        film_actor=[*film_actor_rows, (None, 1)],
    )
    counts_df = actors.actor_film_counts(Shop(spark, source))
    assert count_shuffled_rows(counts_df) < 2.5 * len(film_actor_rows)
    assert_matches_sql(counts_df, "actor_film_counts", source)


def test_offers_are_deduplicated_per_rule(spark):
    genre_df = spark.createDataFrame(
        [(1, 5), (1, 5), (1, 6), (2, 5), (None, 5)], "customer_id long, film_id long"
    )
    actor_df = spark.createDataFrame([(1, 5), (3, 7), (3, 7)], genre_df.schema)
    expected = [
        (1, 5, "actor"),
        (1, 5, "genre"),
        (1, 6, "genre"),
        (2, 5, "genre"),
        (3, 7, "actor"),
    ]
    assert sorted_rows(offered_films(genre_df, actor_df)) == expected
