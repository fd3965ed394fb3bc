"""Test campaign output, settings, and resumed and staged runs on a dataset small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from reelreach.plans.campaign import jobs
from reelreach.plans.campaign.build import (
    STEPS_FROM_FACTS,
    STAGES,
    TABLES,
    StageOrderError,
    rebuild,
)
from reelreach.plans.campaign.settings import CampaignSettings
from reelreach.sources.table_store import TableStore
from tests.comparing import assert_matches_sql, sorted_rows


@pytest.fixture(scope="module")
def stored(spark, corner_shop, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("campaign")))
    jobs.final_output(spark, corner_shop, store.target)
    return store


def read_customer_rows(store, table, customer_id, *columns):
    return sorted_rows(
        store.read(table)
        .filter(col("customer_id").eqNullSafe(customer_id))
        .select(*columns)
    )


def assert_campaign_matches_sql(store, source):
    for name in TABLES:
        assert_matches_sql(store.read(name), name, source)


def test_full_run_writes_all_thirteen_tables(stored, corner_shop):
    assert len(TABLES) == 13
    assert_campaign_matches_sql(stored, corner_shop)


def test_final_output_contains_expected_message(stored):
    assert stored.read("final_output").filter("customer_id = 5").first().asDict() == {
        "customer_id": 5,
        "first_genre": "Classics",
        "genre_1_movie_1": "X-Ray 3rd",
        "genre_1_movie_2": "Acorn Derby",
        "genre_1_movie_3": "Don'T Look",
        "second_genre": "Sports",
        "genre_2_movie_1": None,
        "genre_2_movie_2": None,
        "genre_2_movie_3": None,
        "actor": "Pia Grove",
        "actor_movie_1": "Beta",
        "actor_movie_2": "Gamma",
        "actor_movie_3": None,
        "insight_genre_1": "You've watched 2 Classics films, that's 0 more than the Rental Co average"
        " and puts you in the top 8% of Classics gurus!",
        "insight_genre_2": "You've watched 1 Sports films making up 25 of your entire viewing history!",
        "insight_actor": "You've watched 1 films featuring Pia Grove!"
        " Here are some other films Pia stars in that might interest you!",
    }


def test_final_output_excludes_incomplete_customers_and_has_one_row_per_tied_actor(
    stored,
):
    assert sorted_rows(stored.read("final_output").select("customer_id")) == [
        (5,),
        (7,),
        (7,),
    ]
    assert read_customer_rows(stored, "top_actors", 7, "actor_id", "total_rent") == [
        (2, 2),
        (3, 2),
    ]


def test_tied_films_share_a_dense_rank(stored):
    recommendations = read_customer_rows(
        stored,
        "movie_recommendations",
        8,
        "recomendation_order",
        "film_id",
        "total_watched",
    )
    assert recommendations == [(1, 4, 1), (1, 5, 1), (2, 3, 2), (3, 1, 3)]


def test_orphaned_rentals_are_ranked_as_null_genre_and_actor(stored):
    assert read_customer_rows(
        stored, "top_category", 6, "genre_rank", "movie_genre"
    ) == [(1, None), (2, "Classics")]
    assert read_customer_rows(stored, "top_actors", 6, "actor_id", "total_rent") == [
        (None, 2)
    ]
    assert (
        read_customer_rows(stored, "first_category_insights", None, "*")
        == [(None,) * 5] * 2
    )


def test_watched_films_are_not_excluded_for_null_customer_id(stored):
    recommendations = read_customer_rows(
        stored, "actor_recommendations", None, "actor_rank", "title"
    )
    assert recommendations == [(1, "BETA"), (2, "GAMMA"), (3, "X-RAY 3RD")]


def test_percentiles_weight_customers_by_favourite_genres(stored):
    percentiles = dict(
        stored.read("category_percentile").select("customer_id", "percentile").collect()
    )
    assert percentiles == {1: 8, 2: 1, 3: 8, 4: 18, 5: 8, 7: 8, 8: 1}


def test_settings_control_output_schema_and_rules(spark, corner_shop):
    settings = CampaignSettings(
        3,
        1,
        2,
        shop_name="Reel Deal",
        most_rented_first=True,
        count_customers_once=True,
    )
    message = (
        jobs.final_output(spark, corner_shop, settings=settings)
        .filter("customer_id = 5")
        .first()
        .asDict()
    )
    assert {
        column: title for column, title in message.items() if "_movie_" in column
    } == {
        "genre_1_movie_1": "Omega",
        "genre_2_movie_1": None,
        "genre_3_movie_1": "Beta",
        "actor_movie_1": "Acorn Derby",
        "actor_movie_2": "Gamma",
    }
    assert (
        "the Reel Deal average and puts you in the top 17% of"
        in message["insight_genre_1"]
    )


@pytest.mark.parametrize(
    "setting", [{"favourite_genres": 1}, {"films_per_genre": 0}, {"actor_films": 0}]
)
def test_rejects_settings_below_minimum(setting):
    with pytest.raises(ValueError, match="at least"):
        CampaignSettings(**setting)


def test_failed_run_resumes_and_overwrites_stale_tables(
    spark, corner_shop, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    for name in TABLES:
        store.write(name, spark.range(1, numPartitions=1), stamp="last month")
    step = STEPS_FROM_FACTS["actor_film_counts"]
    failing_step = step._replace(
        build=lambda *inputs: step.build(*inputs).filter(
            raise_error("disk full").isNull()
        )
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setitem(STEPS_FROM_FACTS, "actor_film_counts", failing_step)
        rebuild(spark, corner_shop, store.target, "this month")

    rebuilt_tables = rebuild(spark, corner_shop, store.target, "this month")
    assert rebuilt_tables == [
        "actor_film_counts",
        "actor_recommendations",
        "final_output",
    ]
    assert rebuild(spark, corner_shop, store.target, "this month") == []
    assert_campaign_matches_sql(store, corner_shop)


def test_stages_run_individually_and_enforce_dependency_order(
    spark, corner_shop, tmp_path
):
    target = str(tmp_path)
    rebuild(spark, corner_shop, target, "run", stop_after="genre_count")
    assert {table_dir.name for table_dir in Path(target).iterdir()} == {
        "movie_table",
        "genre_count",
    }
    with pytest.raises(StageOrderError, match="movie_recommendations"):
        rebuild(spark, corner_shop, target, "run", stages=["actor"])

    tables_per_stage = [
        rebuild(spark, corner_shop, target, "run", stages=[stage]) for stage in STAGES
    ]
    assert [len(names) for names in tables_per_stage] == [5, 5, 1]
    assert_campaign_matches_sql(TableStore(spark, target), corner_shop)
    with pytest.raises(StageOrderError):
        rebuild(
            spark,
            corner_shop,
            target,
            "run",
            stages=["campaign"],
            settings=CampaignSettings(actor_films=2),
        )
