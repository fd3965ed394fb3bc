"""Film availability and inventory constraints for the campaign's offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from reelreach.operators.allocation import allocate
from reelreach.operators.owners import KeyPartitioner
from reelreach.plans import relations
from reelreach.plans.campaign import genres
from reelreach.plans.campaign.build import build_tables
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop


def offered_films(genre_offers: DataFrame, actor_offers: DataFrame) -> DataFrame:
    """Return distinct ``customer_id, film_id, source`` for a campaign's offers; the source is genre or actor."""
    offers = genre_offers.select(
        "customer_id", "film_id", lit("genre").alias("source")
    ).union(actor_offers.select("customer_id", "film_id", lit("actor")))
    valid_offers = offers.filter(col("customer_id").isNotNull())
    return KeyPartitioner(valid_offers, "customer_id").distinct(
        valid_offers, "film_id", "source"
    )


def campaign_offers(shop: Shop) -> DataFrame:
    """Build the campaign's recommendations from the shop's rentals and return their `offered_films`."""
    return offered_films(
        *build_tables(shop, ["movie_recommendations", "actor_recommendations"]).values()
    )


def unseen_film_supply(spark: SparkSession, source: str) -> DataFrame:
    """Count the unseen candidate films in each customer's favourite genres.

    A customer's seen films are a subset of the genre's candidates, so subtracting the two counts is enough.
    """
    facts = genres.movie_table(Shop(spark, source))
    seen = materialize(
        facts.groupBy("customer_id", "movie_genre", "film_id").count(), "seen"
    )
    candidate_counts = seen.groupBy("movie_genre").agg(
        count_distinct("film_id").alias("candidate_films")
    )
    customer_genre_counts = seen.groupBy("customer_id", "movie_genre").agg(
        F.sum("count").alias("total_rent"), count("customer_id").alias("seen_films")
    )
    supply = genres.top_category(customer_genre_counts).join(
        candidate_counts, "movie_genre", "left"
    )
    unseen_count = (col("candidate_films") - col("seen_films")).alias("unseen_films")
    return supply.select(
        "customer_id", "genre_rank", "movie_genre", "candidate_films", unseen_count
    ).fillna(0, ["candidate_films", "unseen_films"])


def recommendation_stock_pressure(spark: SparkSession, source: str) -> DataFrame:
    """Compare the number of customers each film is offered to with its copies in stock."""
    shop = Shop(spark, source)
    demand = (
        campaign_offers(shop)
        .groupBy("film_id")
        .agg(
            *[
                count_if(col("source") == rule).alias(f"{rule}_customers")
                for rule in ("genre", "actor")
            ]
        )
    )
    stock = shop.inventory.groupBy("film_id").agg(count("*").alias("copies"))
    customers_per_copy = (col("genre_customers") + col("actor_customers")) / col(
        "copies"
    )
    return (
        demand.join(stock, "film_id")
        .join(shop.film, "film_id")
        .select("film_id", "title", "genre_customers", "actor_customers", "copies")
        .withColumn("customers_per_copy", customers_per_copy)
    )


def stock_limited_offers(
    spark: SparkSession, source: str, offers: int = 3
) -> DataFrame:
    """Offer unseen films from each customer's favourite genre, capping each film's offers at its copy count.

    A customer gets fewer than ``offers`` only if every other eligible film is fully allocated.
    """
    shop = Shop(spark, source)
    genre = col("movie_genre").alias("shelf")
    allocations = allocate(
        customers=genres.first_genres(shop)
        .select("customer_id", genre, lit(offers).alias("wanted"))
        .dropna(),
        copies=shop.inventory.join(relations.film_genres(shop), "film_id").select(
            "inventory_id", "film_id", genre
        ),
        barred=relations.seen_films(shop),
    )
    return allocations.select(
        "customer_id", "film_id", col("shelf").alias("movie_genre")
    )
