"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from reelreach.operators.joins import allow_skew_split
from reelreach.plans import relations
from reelreach.plans.campaign import actors, genres
from reelreach.plans.offers.fallback import fallback_recommendations
from reelreach.session import session_settings
from reelreach.sources.shop import Shop


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the AQE skew threshold to 1 KB."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_rental_scan_uses_column_pruning_and_predicate_pushdown(
    spark, corner_shop, plan_of
):
    shop = relations.snapshot_before(Shop(spark, corner_shop), relations.CAMPAIGN_DATE)
    plan = plan_of(genres.genre_count(genres.movie_table(shop)))
    (scan,) = [line for line in plan.splitlines() if "rental.parquet" in line]
    assert "LessThan(rental_date,2025-10-01T00:00)" in scan
    assert (
        "ReadSchema: struct<customer_id:bigint,inventory_id:bigint,rental_date:timestamp_ntz>"
        in scan
    )
    assert "title" not in plan


def test_growing_tables_have_no_forced_broadcast(spark, corner_shop, plan_of):
    shop = Shop(spark, corner_shop)
    for build_df in (
        genres.movie_table,
        actors.actor_info,
        actors.top_actors,
        actors.actor_film_counts,
    ):
        assert "Broadcast" not in plan_of(build_df(shop))


def test_top_actors_applies_window_group_limit_before_shuffle(
    spark, corner_shop, plan_of
):
    plan = plan_of(actors.top_actors(Shop(spark, corner_shop)))
    assert re.search(
        r"Exchange hashpartitioning\(customer_id#\w+, \d+\).*\n.*WindowGroupLimit .* Partial",
        plan,
    )


def test_fallback_recommendations_avoid_cross_join(spark, corner_shop, plan_of):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(fallback_recommendations(spark, corner_shop))
    )


def test_skewed_join_with_aggregate_is_split_only_with_allow_skew_split(spark, plan_of):
    skewed_df = spark.range(50_000, numPartitions=8).select(
        expr("if(id % 10 > 0, 0, id) AS key"), xxhash64("id")
    )
    totals_df = spark.range(50_000).groupBy(F.abs("id").alias("key")).count()

    def uses_skew_join(aggregate_df):
        joined_df = skewed_df.join(aggregate_df, "key")
        joined_df.collect()
        return "skew=true" in plan_of(joined_df)

    assert not uses_skew_join(totals_df)
    assert uses_skew_join(allow_skew_split(totals_df))
