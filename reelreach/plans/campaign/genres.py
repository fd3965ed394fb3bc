"""Genre stage of the campaign: favourite genres, recommendations and comparisons with other customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, when

from reelreach.functions.numbers import percent, integer_divide
from reelreach.functions.text import collation_key
from reelreach.operators.owners import KeyPartitioner
from reelreach.operators.percentiles import build_percentile_lookup
from reelreach.operators.ranking import top_k_per_group
from reelreach.operators.unseen import FilmRanking
from reelreach.plans.campaign.settings import DEFAULTS, CampaignSettings
from reelreach.plans.relations import join_rentals_by_copy, genre_links
from reelreach.session import narrow_rows
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop

FACT_COLUMNS = ("customer_id", "rental_id", "film_id", "title", "movie_genre")


def rentals_by_genre(shop: Shop, settings: CampaignSettings = DEFAULTS) -> DataFrame:
    """Enrich rentals with ``film_id, title, movie_genre``, one row per genre link of the film.

    All rentals are preserved: an unmatched join key leaves the downstream columns null.
    """
    return shop.rental.join(_copies_by_genre(shop, settings), "inventory_id", "left")


def _copies_by_genre(shop: Shop, settings: CampaignSettings) -> DataFrame:
    if settings.caseless_genres:
        shop = shop.replace(
            category=shop.category.withColumn("name", collation_key("name"))
        )
    return shop.inventory.join(
        shop.film.join(genre_links(shop), "film_id", "left"), "film_id"
    )


def movie_table(shop: Shop, settings: CampaignSettings = DEFAULTS) -> DataFrame:
    """Build the fact table for all genre insights and recommendations."""
    return rentals_by_genre(shop, settings).select(*FACT_COLUMNS)


def untitled_facts(shop: Shop, settings: CampaignSettings, *more: Column) -> DataFrame:
    """Build `movie_table` without titles, which downstream steps don't need; ``more`` adds rental columns."""
    return join_rentals_by_copy(
        shop,
        _copies_by_genre(shop, settings).drop("title"),
        "customer_id",
        "rental_id",
        *more,
    )


def materialize_facts(shop: Shop, *more: Column) -> DataFrame:
    """Materialize `untitled_facts` as a scratch table."""
    with narrow_rows(shop.spark):
        return materialize(untitled_facts(shop, DEFAULTS, *more), "facts")


def genre_count(facts: DataFrame) -> DataFrame:
    """Count rentals per customer and genre. Partial aggregation collapses hot keys before the shuffle."""
    return facts.groupBy("customer_id", "movie_genre").agg(
        count("*").alias("total_rent")
    )


def genre_count_from_facts(facts: DataFrame) -> DataFrame:
    """Compute `genre_count` from materialized facts, co-located by customer so rankings prune before shuffling."""
    return (
        KeyPartitioner(facts, "customer_id")
        .counts(facts, "movie_genre")
        .withColumnRenamed("count", "total_rent")
    )


def named_genre_count(shop: Shop) -> DataFrame:
    """Compute `genre_count`, excluding null customers and genres."""
    return genre_count(movie_table(shop).dropna(subset=["customer_id", "movie_genre"]))


def top_category(counts: DataFrame, settings: CampaignSettings = DEFAULTS) -> DataFrame:
    """Return each customer's most rented genres, breaking ties by genre name descending."""
    sort_order = {"total_rent": desc, "movie_genre": desc}
    return top_k_per_group(
        counts, ["customer_id"], sort_order, settings.favourite_genres, "genre_rank"
    )


def first_genres(shop: Shop) -> DataFrame:
    """Return each non-null customer's top genre as ``customer_id, movie_genre``. The genre may be null."""
    favourites = top_category(
        genre_count(movie_table(shop).filter(col("customer_id").isNotNull()))
    )
    return favourites.filter(col("genre_rank") == 1).select(
        "customer_id", "movie_genre"
    )


def film_popularity(facts: DataFrame) -> DataFrame:
    """Count rentals per film and genre, the metric used to rank genre recommendations."""
    return facts.groupBy("film_id", "title", "movie_genre").agg(
        count("film_id").alias("total_rent")
    )


def genre_chart(
    facts: DataFrame, shop: Shop, settings: CampaignSettings = DEFAULTS
) -> FilmRanking:
    """Rank each genre's rented films in recommendation order."""
    counts = facts.groupBy("film_id", "movie_genre").agg(
        count("*").alias("total_watched")
    )
    films = counts.join(
        shop.film.repartition("film_id").distinct(), "film_id"
    ).withColumnRenamed("title", "movie")
    sort_direction = desc if settings.most_rented_first else asc
    return FilmRanking(
        films, "movie_genre", {"total_watched": sort_direction, "movie": asc}
    )


def movie_recommendations(
    chart: FilmRanking,
    facts: DataFrame,
    favourites: DataFrame,
    settings: CampaignSettings = DEFAULTS,
) -> DataFrame:
    """Recommend unseen films in each favourite genre; films with equal counts and titles share a rank."""
    top_films = chart.first_unseen(
        favourites.drop("total_rent"),
        facts,
        settings.films_per_genre,
        "recomendation_order",
    )
    return top_films.select(
        "customer_id",
        "movie_genre",
        "genre_rank",
        "movie",
        "film_id",
        "recomendation_order",
        "total_watched",
    )


def category_percentile(
    counts: DataFrame, favourites: DataFrame, settings: CampaignSettings = DEFAULTS
) -> DataFrame:
    """Compute each customer's percentile (top N%) among viewers of their favourite genre."""
    has_customer_id = col("customer_id").isNotNull()
    if settings.count_customers_once:
        weighted = counts.withColumn("weight", lit(1))
    else:
        # Customers below the favourites limit have no other genres, so adjusting their favourites corrects every weight.
        weight_adjustment = (
            count("*").over(Window.partitionBy("customer_id"))
            - settings.favourite_genres
        )
        weighted = counts.withColumn(
            "weight", when(has_customer_id, settings.favourite_genres).otherwise(1)
        )
        weighted = weighted.union(
            favourites.filter(has_customer_id).select(
                *counts.columns, weight_adjustment
            )
        )
    percentile_lookup = build_percentile_lookup(
        weighted, "movie_genre", "total_rent", col("weight")
    )
    return (
        favourites.filter(has_customer_id & (col("genre_rank") == 1))
        .join(percentile_lookup, ["movie_genre", "total_rent"])
        .select("customer_id", "movie_genre", "total_rent", "percentile")
    )


def genre_average(counts: DataFrame) -> DataFrame:
    """Compute each genre's viewer count, rental count and average rentals per viewer, rounded down."""
    totals = counts.groupBy("movie_genre").agg(
        count("*").alias("customers"), F.sum("total_rent").alias("total_rent")
    )
    return totals.withColumn(
        "avg_rent", integer_divide(col("total_rent"), col("customers"))
    )


def first_category_insights(counts: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Return the rental count, difference from the genre average and percentile for each customer's top genre.

    A genre that is no customer's favourite produces one all-null row. Those rows are unioned separately,
    since an outer join on the low-cardinality genre key would send each genre's customers to a single task.
    """
    averages = genre_average(counts).select("movie_genre", "avg_rent")
    insights = percentiles.join(averages, "movie_genre").select(
        "customer_id",
        "movie_genre",
        "total_rent",
        (col("total_rent") - col("avg_rent")).alias("average_comparison"),
        "percentile",
    )
    unmatched_genres = averages.join(
        percentiles.select("movie_genre").distinct(), "movie_genre", "left_anti"
    )
    return insights.unionByName(unmatched_genres.select(), allowMissingColumns=True)


def with_genre_shares(counts: DataFrame) -> DataFrame:
    """Add each genre's percentage of the customer's rentals, or null where ``customer_id`` is null."""
    total = when(
        col("customer_id").isNotNull(),
        F.sum("total_rent").over(Window.partitionBy("customer_id")),
    )
    return counts.withColumn("customer_total", total).withColumn(
        "percentage", percent(col("total_rent"), col("customer_total"), decimals=2)
    )


def second_category_insights(
    counts: DataFrame, favourites: DataFrame | None = None
) -> DataFrame:
    """Return the second genre's rental count and share of customer rentals, shuffling only favourites and totals.

    Pass a materialized `top_category` of the counts as ``favourites`` to avoid ranking them again.
    """
    favourites = top_category(counts) if favourites is None else favourites
    totals = counts.groupBy("customer_id").agg(
        F.sum("total_rent").alias("customer_total")
    )
    second_genres = favourites.filter(col("genre_rank") == 2).join(
        totals, "customer_id", "left"
    )
    share = percent(col("total_rent"), col("customer_total"), decimals=2)
    return second_genres.select(
        "customer_id", "movie_genre", "total_rent", share.alias("percentage")
    )
