"""Catalogue reports: title formatting, film popularity and coverage."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    sqrt,
    struct,
)

from reelreach.functions import text
from reelreach.functions.dates import start_of_day, month_start
from reelreach.operators.ranking import top_k_per_group
from reelreach.plans import relations
from reelreach.plans.campaign import genres
from reelreach.plans.campaign.build import build_tables
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop


def title_case(spark: SparkSession, source: str) -> DataFrame:
    """List every film title and actor name with the title-cased form used in the campaign."""
    shop = Shop(spark, source)
    titles = shop.film.withColumnRenamed("film_id", "id").unpivot(
        "id", "title", "source", "original"
    )
    names = shop.actor.withColumnRenamed("actor_id", "id").unpivot(
        "id", ["first_name", "last_name"], "source", "original"
    )
    return titles.unionByName(names).select(
        "source", "id", "original", text.title_case("original").alias("titled")
    )


def film_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Count each film's rentals within each of its genres."""
    return genres.film_popularity(genres.movie_table(Shop(spark, source)))


def monthly_genre_charts(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """Rank the most rented films per genre and month, with their position in the previous month.

    The previous position may be outside the top ``size``. It is computed by counting the films ranked
    ahead of each of the few charted films, which avoids a full sort of any month.
    """
    shop = Shop(spark, source)
    dated_rentals = relations.film_rentals(shop).filter(col("rental_date").isNotNull())
    per_month = dated_rentals.groupBy(
        "film_id", month_start("rental_date").alias("rental_month")
    ).agg(count_distinct("rental_id").alias("rentals"))
    counts = materialize(
        per_month.join(relations.film_genres(shop), "film_id"), "monthly-counts"
    )

    chart_key = ["movie_genre", "rental_month"]
    chart = materialize(
        top_k_per_group(counts, chart_key, {"rentals": desc, "film_id": asc}, size),
        "charts",
    )
    previous_month = counts.select(
        "movie_genre",
        add_months("rental_month", 1).alias("rental_month"),
        "film_id",
        struct((-col("rentals")).alias("fewer_rentals"), "film_id").alias("standing"),
    )
    charted_films = materialize(
        previous_month.join(chart, [*chart_key, "film_id"], "left_semi"), "charted"
    )
    previous_positions = (
        previous_month.select(*chart_key, col("standing").alias("rival"))
        .join(charted_films, chart_key)
        .filter(col("rival") <= col("standing"))
        .groupBy(*chart_key, "film_id")
        .agg(count("*").cast("int").alias("previous_position"))
    )
    with_previous = chart.join(previous_positions, [*chart_key, "film_id"], "left")
    return with_previous.select(
        *chart_key, "position", "film_id", "rentals", "previous_position"
    )


def trending_films(
    spark: SparkSession,
    source: str,
    campaign_date: date = relations.CAMPAIGN_DATE,
    days: int = 28,
    earlier_periods: int = 6,
    size: int = 5,
) -> DataFrame:
    """Find the films in each genre whose rentals in the last ``days`` rose most above their baseline.

    The baseline is the mean of the earlier periods. ``surge`` is the excess in smoothed Poisson standard
    deviations, so neither a popular film's small fluctuation nor a rarely rented film's second rental ranks first.
    """
    shop = relations.snapshot_before(Shop(spark, source), campaign_date)
    shop = shop.where_rentals(
        col("rental_date")
        >= start_of_day(campaign_date - timedelta(days * (earlier_periods + 1)))
    )
    is_recent = (
        col("rental_date") >= start_of_day(campaign_date - timedelta(days))
    ).alias("is_recent")
    counts = (
        relations.film_rentals(shop)
        .select("film_id", "rental_id", is_recent)
        .distinct()
        .groupBy("film_id")
        .agg(
            count_if("is_recent").alias("rentals"),
            (count_if(~col("is_recent")) / earlier_periods).alias("usual_rentals"),
        )
    )
    surge = (col("rentals") - col("usual_rentals")) / sqrt(col("usual_rentals") + 1)
    trending = (
        counts.withColumn("surge", surge)
        .filter(col("surge") > 0)
        .join(relations.film_genres(shop), "film_id")
    )
    chart = top_k_per_group(
        trending, ["movie_genre"], {"surge": desc, "film_id": asc}, size
    )
    return chart.select(
        "movie_genre", "position", "film_id", "rentals", "usual_rentals", "surge"
    )


def catalog_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count each genre's films in total and how many are stocked, rented and included in genre offers."""
    shop = Shop(spark, source)
    tables = build_tables(shop, ["movie_table", "movie_recommendations"])
    coverage_sources = {
        "stocked_films": shop.inventory,
        "rented_films": tables["movie_table"],
        "offered_films": tables["movie_recommendations"].filter(
            col("customer_id").isNotNull()
        ),
    }
    films = relations.film_genres(shop)
    for name, df in coverage_sources.items():
        films = films.join(
            df.select("film_id", lit(True).alias(name)).distinct(), "film_id", "left"
        )
    # Add a row with a null film per category so genres without films stay in the result.
    genre_names = shop.category.select(col("name").alias("movie_genre")).dropna()
    return (
        films.unionByName(genre_names, allowMissingColumns=True)
        .groupBy("movie_genre")
        .agg(
            count("film_id").alias("films"),
            *[count(name).alias(name) for name in coverage_sources],
        )
    )
