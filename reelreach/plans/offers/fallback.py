"""Popularity-based fallback offers that do not require a favourite genre or actor."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, get, lit, shiftright

from reelreach.functions.text import title_case
from reelreach.operators.owners import KeyPartitioner
from reelreach.operators.ranking import top_k_per_group
from reelreach.operators.unseen import first_unseen_overall
from reelreach.plans import relations
from reelreach.plans.campaign import genres
from reelreach.plans.campaign.build import build_tables
from reelreach.session import run_concurrently
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop

# Bit offsets for the packed slot sort key. From high to low bits: rule priority, genre rank, offer rank.
_RULE_BIT, _GENRE_BIT = 48, 32


def fallback_recommendations(
    spark: SparkSession, source: str, films: int = 3
) -> DataFrame:
    """Recommend the most rented films that each customer has not seen, to fill empty slots."""
    shop = Shop(spark, source)
    rentals = relations.film_rentals(shop, keep_unmatched=True).select(
        "customer_id", "rental_id", "film_id"
    )
    return unseen_hits(materialize(rentals, "rentals"), shop.film, films)


def unseen_hits(rentals: DataFrame, film: DataFrame, films: int) -> DataFrame:
    """Compute `fallback_recommendations` from materialized rentals.

    ``rentals`` must contain ``customer_id, rental_id, film_id`` for every rental; duplicates are allowed.
    """
    film_popularity = relations.materialize_rental_counts(rentals).join(film, "film_id")
    customers = (
        KeyPartitioner(rentals, "customer_id")
        .counts(rentals)
        .select("customer_id")
        .dropna()
    )
    sort_order = {"rental_count": desc, "title": asc, "film_id": asc}
    offers = first_unseen_overall(
        customers, film_popularity, rentals, sort_order, films
    )
    return offers.select("customer_id", "position", "film_id", "title", "rental_count")


def completed_offers(spark: SparkSession, source: str, films: int = 9) -> DataFrame:
    """Return ``films`` distinct unseen films per customer, padding the campaign's offers with popular films.

    The campaign can leave slots empty, offer a film under both genres or drop a customer. Here genre
    offers rank first, then actor offers, then the most rented films; duplicates keep their first position.
    Ties for a slot are broken by the lowest film id.
    """
    shop = Shop(spark, source)
    facts = genres.materialize_facts(shop)
    campaign, fallback_offers = run_concurrently(
        spark,
        partial(
            build_tables,
            shop,
            ["movie_recommendations", "actor_recommendations"],
            movie_table=facts,
        ),
        partial(unseen_hits, facts, shop.film, films),
    )
    genre_slot = col("genre_rank") * 2**_GENRE_BIT + col("recomendation_order")
    slots_by_rule = {
        "genre": (campaign["movie_recommendations"], genre_slot),
        "actor": (campaign["actor_recommendations"], col("actor_rank")),
        "hit": (fallback_offers, col("position")),
    }
    candidates = [
        df.select(
            "customer_id", "film_id", (slot + (priority << _RULE_BIT)).alias("slot")
        )
        for priority, (df, slot) in enumerate(slots_by_rule.values())
    ]
    distinct_films = (
        reduce(DataFrame.union, candidates)
        .filter(col("customer_id").isNotNull())
        .repartition("customer_id")
        .groupBy("customer_id", "slot")
        .agg(F.min("film_id").alias("film_id"))
        .groupBy("customer_id", "film_id")
        .agg(F.min("slot").alias("slot"))
    )
    offers = top_k_per_group(distinct_films, ["customer_id"], {"slot": asc}, films)
    offer_source = get(
        lit(list(slots_by_rule)), shiftright("slot", _RULE_BIT).cast("int")
    ).alias("source")
    display_titles = shop.film.withColumn("title", title_case("title"))
    return offers.join(display_titles, "film_id").select(
        "customer_id", "position", "film_id", "title", offer_source
    )
