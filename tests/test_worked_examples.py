"""Test reports against hand-calculated results on small datasets."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from reelreach.plans.insights.audiences import cohort_retention
from reelreach.plans.insights.catalog import trending_films
from reelreach.plans.offers.fallback import completed_offers
from tests import shops
from tests.comparing import sorted_rows


def test_cohort_retention_includes_months_without_rentals(spark, tmp_path):
    customer_months = [(1, 1), (1, 1), (2, 1), (1, 3), (3, 2), (None, 6)]
    dated_rentals = [
        (customer, None, datetime(2025, month, 28))
        for customer, month in customer_months
    ]
    rental_rows = shops.make_rental_rows(*dated_rentals, (4, None, None))
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert sorted_rows(
        cohort_retention(spark, shops.write_shop(tmp_path, rental=rental_rows))
    ) == [
        (january, 0, 2, 1.0),
        (january, 1, 0, 0.0),
        (january, 2, 1, 0.5),
        (february, 0, 1, 1.0),
        (february, 1, 0, 0.0),
    ]


def test_trending_ranks_new_film_above_popular_film_with_larger_absolute_increase(
    spark, tmp_path
):
    rentals = [(1, 103, datetime(2025, 10, 1))] * 9 + [
        (1, 102, datetime(2025, 3, 18))
    ] * 9
    for inventory_id, prior, recent in [(101, 48, 14), (102, 0, 3), (103, 18, 2)]:
        rentals += [(1, inventory_id, datetime(2025, 6, 1))] * prior + [
            (1, inventory_id, datetime(2025, 9, 3))
        ] * recent
    source = shops.write_shop(
        tmp_path,
        **{**shops.CORNER_CASE_TABLES, "rental": shops.make_rental_rows(*rentals)},
    )
    assert sorted_rows(trending_films(spark, source)) == [
        ("Classics", 1, 2, 3, 0, pytest.approx(3 / 1)),
        ("Classics", 2, 1, 14, 8, pytest.approx(6 / 3)),
    ]


def test_offers_fall_back_from_genre_to_actor_to_popular_films(spark, corner_shop):
    """Customer 8 has seen only film 11. Films 4 and 5 tie for first, so film 5 comes from the popularity fallback."""
    offers_df = (
        completed_offers(spark, corner_shop)
        .filter("customer_id = 8")
        .select("position", "film_id", "source")
    )
    films_by_source = {"genre": [4, 3, 1], "actor": [2], "hit": [6, 7, 10, 5, 8]}
    expected = [
        (film, source) for source, films in films_by_source.items() for film in films
    ]
    assert [row[1:] for row in sorted_rows(offers_df)] == expected
