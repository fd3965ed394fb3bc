"""Data quality checks for invalid messages and customers missing from the campaign."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    explode,
    greatest,
    lit,
    size,
    when,
)

from reelreach.functions.text import title_case
from reelreach.operators.joins import allow_skew_split
from reelreach.operators.owners import KeyPartitioner
from reelreach.plans.campaign import genres
from reelreach.plans.campaign.build import build_tables
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop


def validate_campaign(
    campaign: DataFrame, first_insights: DataFrame, facts: DataFrame, film: DataFrame
) -> DataFrame:
    """Return one ``customer_id, problem`` row for each failed check in a campaign table."""
    slot_cols = [column for column in campaign.columns if "_movie_" in column]
    messages = (
        campaign.repartition("customer_id")
        .groupBy("customer_id", "second_genre", *slot_cols)
        .count()
        .join(first_insights, "customer_id")
        .withColumn("titles", F.filter(array(*slot_cols), lambda title: title != ""))
    )
    checks = {
        "repeated_row": col("count") > 1,
        "empty_slot": size("titles") < len(slot_cols),
        "title_twice": size(array_distinct("titles")) < size("titles"),
        "no_second_genre": col("second_genre").isNull(),
        "not_above_average": col("average_comparison") <= 0,
    }
    problems = array_compact(
        array(*[when(condition, problem) for problem, condition in checks.items()])
    )
    row_problems = messages.select("customer_id", explode(problems).alias("problem"))

    # Title-case once per film. Offers join to the rental history on the lowest film id per display title.
    titles = materialize(
        film.select("film_id", title_case("title").alias("title")).filter(
            "title != ''"
        ),
        "printed",
    )
    title_ids = allow_skew_split(
        titles.groupBy("title").agg(F.min("film_id").alias("title_id"))
    )
    offered = campaign.select(
        "customer_id", explode(array(*slot_cols)).alias("title")
    ).join(title_ids, "title")
    film_title_ids = titles.join(title_ids, "title").drop("title")
    seen = KeyPartitioner(facts, "film_id").look_up(
        facts.select("customer_id", "film_id"), film_title_ids
    )
    customer_partitioner = KeyPartitioner(
        facts, "customer_id", more_entries=campaign.count() * len(slot_cols)
    )
    seen_offers = customer_partitioner.matches(offered.drop("title"), seen, "title_id")
    return row_problems.unionByName(
        seen_offers.select("customer_id", lit("seen_title").alias("problem")).distinct()
    )


def campaign_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the customers whose message fails validation, with each problem found."""
    shop = Shop(spark, source)
    facts = genres.materialize_facts(shop)
    tables = build_tables(
        shop, ["final_output", "first_category_insights"], movie_table=facts
    )
    return validate_campaign(
        tables["final_output"], tables["first_category_insights"], facts, shop.film
    )


def find_incomplete_customers(
    favourite_genres: DataFrame,
    genre_offers: DataFrame,
    favourite_actors: DataFrame,
    actor_offers: DataFrame,
) -> DataFrame:
    """Return the customers missing a message component, with a flag for each component.

    The campaign table joins exactly these inputs, so excluded customers can be found without building it.
    """
    rank = col("genre_rank")
    has_first_genre = (rank == 1) & col("movie_genre").isNotNull()
    # Every customer with a rental has a favourite actor row, though its actor may be null.
    presence_checks = [
        (
            favourite_genres,
            {"no_first_genre": has_first_genre, "no_second_genre": rank == 2},
        ),
        (genre_offers, {"no_genre_offer": lit(True)}),
        (favourite_actors, {"no_actor": col("actor_id").isNotNull()}),
        (actor_offers, {"no_actor_offer": lit(True)}),
    ]
    flags = [flag for _, conditions in presence_checks for flag in conditions]
    presence_dfs = [
        df.select(
            "customer_id",
            *[
                conditions.get(flag, lit(False)).eqNullSafe(True).alias(flag)
                for flag in flags
            ],
        )
        for df, conditions in presence_checks
    ]
    by_customer = (
        reduce(DataFrame.union, presence_dfs)
        .dropna(subset="customer_id")
        .groupBy("customer_id")
    )
    return by_customer.agg(*[(~bool_or(flag)).alias(flag) for flag in flags]).filter(
        greatest(*flags)
    )


def campaign_dropouts(spark: SparkSession, source: str) -> DataFrame:
    """Report why customers with rentals are missing from the campaign table."""
    table_names = [
        "top_category",
        "movie_recommendations",
        "top_actors",
        "actor_recommendations",
    ]
    return find_incomplete_customers(
        *build_tables(Shop(spark, source), table_names).values()
    )
