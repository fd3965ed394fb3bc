"""Test that every job with a reference SQL query matches it exactly on clean, messy and empty tables."""

from __future__ import annotations

from itertools import combinations

import pytest

from reelreach import plain_sql
from reelreach.jobs import JOBS
from tests.comparing import assert_matches_sql, connect_duckdb, sorted_rows

JOBS_WITH_SQL = [name for name in JOBS if plain_sql.has_statement(name)]


@pytest.mark.parametrize("shop", ["sample_shop", "messy_shop", "empty_shop"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(job_results, request, name, shop):
    assert_matches_sql(
        job_results[name, shop].result(), name, request.getfixturevalue(shop)
    )


@pytest.mark.parametrize(("min_similarity", "min_films"), [(0.2, 1), (0.3, 8)])
def test_similar_customers_with_custom_thresholds(
    spark, messy_shop, min_similarity, min_films
):
    film_lists = connect_duckdb(messy_shop, "seen_films").sql(
        "SELECT customer_id, list(film_id) FROM seen_films GROUP BY 1"
    )
    histories = {
        customer: set(films)
        for customer, films in sorted(film_lists.fetchall())
        if len(films) >= min_films
    }
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(histories.items(), 2)
    ]
    expected = [pair for pair in pairs if pair[3] >= min_similarity]
    assert expected
    assert (
        sorted_rows(
            JOBS["approx_similar_customers"](
                spark, messy_shop, min_similarity, min_films
            )
        )
        == expected
    )
