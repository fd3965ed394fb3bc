"""Test packed joins of large rankings to requests, and that finding incomplete customers reads each input once."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import asc, desc, xxhash64

from reelreach.operators import unseen
from reelreach.plans.campaign.jobs import actor_recommendations
from reelreach.plans.quality.campaign_checks import find_incomplete_customers
from tests.comparing import assert_matches_sql, assert_same_rows, sorted_rows
from tests.volumes import get_shuffled_columns, count_shuffled_rows


@pytest.mark.parametrize(
    "seen_columns", [["customer_id", "film_id"], ["customer_id", "shelf", "film_id"]]
)
def test_large_ranking_returns_same_shortlist_without_shuffling_titles(
    spark, monkeypatch, seen_columns
):
    rng = random.Random(4)
    film_rows = [
        (rng.choice([None, *range(30)]), n, rng.randrange(4), rng.choice([None, *"ab"]))
        for n in range(300)
    ]
    films_df = spark.createDataFrame(
        film_rows, "shelf long, film_id long, rentals long, title string"
    )
    request_rows = [
        (customer, rng.choice([None, *range(35), *[0] * 20]))
        for customer in [None, *range(100)]
    ]
    requests_df = spark.createDataFrame(request_rows, "customer_id long, shelf long")
    seen_df = (
        requests_df.join(films_df, "shelf")
        .filter(xxhash64("customer_id", "film_id") % 3 == 0)
        .select(seen_columns)
    )
    ranking = unseen.FilmRanking(films_df, "shelf", {"rentals": desc, "title": asc})

    baseline_df = ranking.shortlist(requests_df, seen_df, 2)
    monkeypatch.setattr(unseen, "_SMALL_FRONT", 0)
    packed_df = ranking.shortlist(requests_df, seen_df, 2)
    assert "title" not in get_shuffled_columns(packed_df)
    assert_same_rows(packed_df.select(baseline_df.columns), baseline_df)


def test_recommendations_from_large_rankings_match_reference_sql(
    spark, messy_shop, monkeypatch
):
    monkeypatch.setattr(unseen, "_SMALL_FRONT", 0)
    assert_matches_sql(
        actor_recommendations(spark, messy_shop), "actor_recommendations", messy_shop
    )


def test_find_incomplete_customers_shuffles_at_most_one_row_per_customer_and_table(
    spark,
):
    customers_df = spark.range(100, numPartitions=1).toDF("customer_id")
    genres_df = customers_df.selectExpr(
        "*", "explode(array(1, 2)) AS genre_rank", "'Noir' AS movie_genre"
    )
    actors_df = customers_df.selectExpr("*", "nullif(customer_id, 7) AS actor_id")
    incomplete_df = find_incomplete_customers(
        genres_df, customers_df, actors_df, customers_df.filter("customer_id != 9")
    )
    assert count_shuffled_rows(incomplete_df) <= 4 * 100
    assert sorted_rows(incomplete_df) == [
        (7, False, False, False, True, False),
        (9, False, False, False, False, True),
    ]
