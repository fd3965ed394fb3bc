"""Test that models avoid data leakage and that random sampling is reproducible and unbiased."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from reelreach.plans.delivery.experiment import campaign_control_group
from reelreach.plans.insights.estimates import (
    approx_hit_films,
    estimate_reach,
    build_reach_sketches,
)
from reelreach.plans.models.demand import forecast, genre_demand_forecast
from reelreach.plans.models.film_genres import missing_genre_prediction
from reelreach.plans.models.lapses import lapse_prediction
from reelreach.sources.shop import Shop
from tests import open_results, shops
from tests.comparing import assert_same_rows, connect_duckdb, sorted_rows


@pytest.mark.parametrize("job", [lapse_prediction, genre_demand_forecast])
def test_ignores_post_cutoff_and_undated_rentals(spark, messy_shop, tmp_path, job):
    tables = shops.make_messy_tables(seed=1)
    tables["rental"] = [
        row
        for row in reversed(tables["rental"])
        if row[3] and row[3] < datetime(2025, 10, 1)
    ]
    assert_same_rows(
        job(spark, shops.write_shop(tmp_path, **tables)), job(spark, messy_shop)
    )


def test_genre_prediction_has_no_label_leakage(spark, tmp_path):
    tables, film = shops.make_messy_tables(seed=1), 7
    other_film_categories = [row for row in tables["film_category"] if row[0] != film]
    predictions = set()
    for index, categories in enumerate([[], [0], [-1, 2]]):
        tables["film_category"] = other_film_categories + [
            (film, category) for category in categories
        ]
        result_df = missing_genre_prediction(
            spark, shops.write_shop(tmp_path / str(index), **tables)
        )
        predictions.add(
            tuple(
                result_df.where(col("film_id") == film)
                .select("predicted_genre", "confidence")
                .first()
            )
        )
    assert len(predictions) == 1


def test_control_group_depends_on_seed_not_row_order(spark, tmp_path):
    rentals = shops.make_rental_rows(
        *[(customer, None, None) for customer in range(2000)]
    )
    ordered_source = shops.write_shop(tmp_path / "ordered", rental=rentals)
    shuffled_source = shops.write_shop(
        tmp_path / "shuffled", rental=random.Random(0).sample(rentals, len(rentals))
    )

    def get_control_ids(source, seed):
        return {
            row.customer_id
            for row in campaign_control_group(spark, source, seed)
            .where("in_control")
            .collect()
        }

    control_ids = get_control_ids(ordered_source, 1)
    assert len(control_ids) == 200
    assert control_ids == get_control_ids(shuffled_source, 1)
    assert len(control_ids & get_control_ids(ordered_source, 2)) < 50
    assert 70 < sum(customer < 1000 for customer in control_ids) < 130


def test_reach_estimate_above_sketch_size_is_accurate_and_ignores_duplicates(
    spark, corner_shop
):
    rental_df = spark.range(200_000).selectExpr(
        "id div 2 AS customer_id",
        "101L AS inventory_id",
        "make_timestamp_ntz(2025, 1 + id % 4, 1, 0, 0, 0) AS rental_date",
    )
    reach_df = estimate_reach(
        build_reach_sketches(Shop(spark, corner_shop, rental=rental_df))
    )
    reach_with_duplicates_df = estimate_reach(
        build_reach_sketches(
            Shop(spark, corner_shop, rental=rental_df.union(rental_df))
        )
    )
    assert [row[2] for row in sorted_rows(reach_df)] == pytest.approx(
        [100_000, *[50_000] * 4], rel=0.05
    )
    assert_same_rows(reach_with_duplicates_df, reach_df)


def expected_visits(source):
    """Return exact expected visits per customer and unseen film for one random walk (up to 3 hops, restart probability 0.5)."""
    edges = connect_duckdb(source, "seen_films", "film_credits", "film_genres").sql("""
        SELECT film_id, 'customer ' || customer_id AS hub, customer_id FROM seen_films
        UNION SELECT film_id, 'actor ' || actor_id, NULL FROM film_credits
        UNION SELECT film_id, 'genre ' || movie_genre, NULL FROM film_genres
    """).df()
    films, film_indices = np.unique(edges.film_id, return_inverse=True)
    hubs, hub_indices = np.unique(edges.hub, return_inverse=True)
    adjacency = np.zeros((len(hubs), len(films)))
    adjacency[hub_indices, film_indices] = 1
    hub_to_film = adjacency / adjacency.sum(axis=1, keepdims=True)
    transition = (adjacency / adjacency.sum(axis=0)).T @ hub_to_film
    index_by_customer = {
        int(name.split()[1]): index
        for index, name in enumerate(hubs)
        if name.startswith("customer")
    }
    customer_indices = list(index_by_customer.values())
    first_hop = hub_to_film[customer_indices] @ transition
    visits = (first_hop + (first_hop + first_hop @ transition / 2) @ transition / 2) * (
        1 - adjacency[customer_indices]
    )
    return pd.DataFrame(visits, index=list(index_by_customer), columns=films)


@pytest.mark.parametrize("history_days", [3, 24, 200])
def test_forecast_stays_near_mean_for_short_noisy_history(spark, history_days):
    counts = np.random.default_rng(history_days).poisson(40, history_days).tolist()
    rows = [("Noir", -1 - lag, rentals) for lag, rentals in enumerate(counts)]
    forecast_rows = forecast(
        spark.createDataFrame(rows, "movie_genre string, day int, rentals long"), 28
    ).collect()
    assert np.mean(
        [row.forecast for row in forecast_rows if row.day >= 21]
    ) == pytest.approx(np.mean(counts), rel=0.06)


def test_sole_labeled_film_gets_no_prediction(spark, tmp_path):
    source = shops.write_shop(
        tmp_path,
        film=[(1, None), (2, None)],
        category=[(1, "Noir")],
        film_category=[(1, 1)],
    )
    assert sorted_rows(missing_genre_prediction(spark, source)) == [
        (1, True, None, 0),
        (2, False, "Noir", 0),
    ]


def test_finds_heavy_hitters_when_film_count_exceeds_sketch_capacity(spark, tmp_path):
    inventory_ids = [
        *range(100_000),
        *[film for film in range(200) for _ in range(film)],
    ]
    random.Random(0).shuffle(inventory_ids)
    source = shops.write_shop(
        tmp_path,
        rental=shops.make_rental_rows(
            *[(None, inventory_id, None) for inventory_id in inventory_ids]
        ),
        inventory=[(film, film) for film in range(100_000)],
        film=[(film, None) for film in range(100_000)],
    )
    open_results.approx_hit_films(source, approx_hit_films(spark, source))
