"""Test ranking, percent ranks and unseen-film lookup against brute-force implementations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from reelreach.operators.percentiles import build_percentile_lookup
from reelreach.operators.ranking import (
    number_rows,
    sort_columns,
    top_k_per_group,
    with_position,
)
from reelreach.operators.unseen import FilmRanking
from reelreach.session import session_settings
from tests.comparing import assert_same_rows, sorted_rows

ORDER = {"rentals": desc, "title": asc}


@pytest.fixture(autouse=True)
def several_slices(spark):
    """Disable AQE partition coalescing, which would merge the small test data into a single partition."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def chart(spark):
    """Return films in large, small and null-key groups, with null sort keys and a tie spanning several partitions."""
    rng = random.Random(3)
    shelves = ["big"] * 8 + ["small", None]
    rows = [
        (
            rng.choice(shelves),
            n,
            rng.choice([None, *range(12)]),
            rng.choice([None, *"abc"]),
        )
        for n in range(120)
    ]
    rows += [("big", n, 0, "b") for n in range(120, 300)]
    return spark.createDataFrame(
        rows, "shelf string, film_id long, rentals long, title string"
    )


def test_top_k_per_group_keeps_ties(spark):
    df = spark.createDataFrame(
        [("a", 9), ("a", 9), ("a", 5), ("a", 1), (None, None)],
        "shelf string, rentals long",
    )
    assert sorted_rows(top_k_per_group(df, ["shelf"], {"rentals": desc}, 2)) == [
        (None, None, 1),
        ("a", 5, 2),
        ("a", 9, 1),
        ("a", 9, 1),
    ]


@pytest.mark.parametrize("group", [[], ["shelf"]])
@pytest.mark.parametrize("spread_ties_by", [[], ["film_id"]])
def test_with_position_matches_dense_rank(chart, group, spread_ties_by):
    expected = dense_rank().over(
        Window.partitionBy(*group).orderBy(*sort_columns(ORDER))
    )
    actual = with_position(chart, group, ORDER, spread_ties_by=spread_ties_by)
    assert_same_rows(actual, chart.withColumn("position", expected))


def test_number_rows_matches_row_number(chart):
    order = {**ORDER, "film_id": asc}
    expected = row_number().over(Window.orderBy(*sort_columns(order)))
    assert_same_rows(number_rows(chart, order), chart.withColumn("position", expected))


def test_weighted_percent_rank_matches_percent_rank_of_repeated_rows(chart):
    weighted_df = chart.dropna(subset="rentals").withColumn(
        "weight", 1 + col("film_id") % 2
    )
    repeated_df = weighted_df.withColumn("copy", explode(sequence(lit(1), "weight")))
    percent_rank = F.percent_rank().over(
        Window.partitionBy("shelf").orderBy(desc("rentals"))
    )
    actual = build_percentile_lookup(
        weighted_df, "shelf", "rentals", col("weight")
    ).drop("percentile")
    assert_same_rows(
        actual, repeated_df.select("shelf", "rentals", percent_rank).distinct()
    )


@pytest.mark.parametrize(("k", "page_size"), [(3, 2), (3, 8), (1, 1), (3, 999)])
def test_shortlist_contains_top_k_unseen_films(spark, chart, k, page_size):
    rng = random.Random(5)
    seen_rates = {None: 0.9, 1: 0.0, 2: 0.3, 3: 0.8, 4: 0.95, 5: 0.99, 6: 1.0}
    films = chart.select("shelf", "film_id").collect()
    seen_rows = [
        (customer, *film)
        for customer, rate in seen_rates.items()
        for film in films
        if rng.random() < rate
    ]
    seen_df = spark.createDataFrame(
        seen_rows * 2, "customer_id long, shelf string, film_id long"
    )
    request_rows = [
        (customer, shelf)
        for customer in seen_rates
        for shelf in ("big", "small", "bare", None)
    ]
    requests_df = spark.createDataFrame(request_rows, "customer_id long, shelf string")

    candidates_df = requests_df.join(chart, "shelf").join(
        seen_df, seen_df.columns, "left_anti"
    )
    expected = top_k_per_group(candidates_df, requests_df.columns, ORDER, k)
    shortlist_df = FilmRanking(chart, "shelf", ORDER, page_size).shortlist(
        requests_df, seen_df, k
    )
    actual = top_k_per_group(shortlist_df, requests_df.columns, ORDER, k)
    assert_same_rows(actual, expected.select(actual.columns))
