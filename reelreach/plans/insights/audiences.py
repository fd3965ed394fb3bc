"""Audience sizing and customer scoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_remove,
    asc,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    grouping_id,
    lit,
    months_between,
    sequence,
    sort_array,
    when,
)

from reelreach.functions.dates import month_start
from reelreach.operators.joins import allow_skew_split
from reelreach.operators.owners import KeyPartitioner
from reelreach.operators.ranking import number_rows
from reelreach.plans import relations
from reelreach.plans.campaign import actors, genres
from reelreach.session import run_concurrently
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop

SCORE_LEVELS = 5


def genre_average(spark: SparkSession, source: str) -> DataFrame:
    """Compute each genre's viewer count and average rentals, the baseline for the first campaign sentence."""
    return genres.genre_average(
        genres.genre_count(genres.movie_table(Shop(spark, source)))
    )


def audience_segments(spark: SparkSession, source: str) -> DataFrame:
    """Count customers by first and second favourite genre, with subtotals for each and a grand total."""
    shop = Shop(spark, source).where_rentals(col("customer_id").isNotNull())
    favourites = genres.top_category(genres.genre_count(genres.movie_table(shop)))
    per_customer = favourites.groupBy("customer_id").agg(
        F.max(when(col("genre_rank") == 1, col("movie_genre"))).alias("first_genre"),
        F.max(when(col("genre_rank") == 2, col("movie_genre"))).alias("second_genre"),
    )
    level = get(lit(["pair", "first", "second", "all"]), grouping_id().cast("int"))
    segments = per_customer.cube("first_genre", "second_genre").agg(
        level.alias("level"), count("*").alias("customers")
    )
    share = col("customers") / F.sum("customers").over(Window.partitionBy("level"))
    return segments.select(
        "level", "first_genre", "second_genre", "customers", share.alias("share")
    )


def genre_affinity(spark: SparkSession, source: str) -> DataFrame:
    """Compute confidence and lift for each pair of genres watched by the same customers.

    Customers are first aggregated to their set of genres, and identical sets to one row, so genre
    pairs are counted over at most one short array per customer.
    """
    shop = Shop(spark, source)
    viewings = relations.viewings(shop).join(relations.film_genres(shop), "film_id")
    per_customer = viewings.groupBy("customer_id").agg(
        sort_array(collect_set("movie_genre")).alias("genres")
    )
    genre_sets = materialize(
        per_customer.groupBy("genres").agg(count("*").alias("customers")), "genre-mixes"
    )
    total_viewers = genre_sets.agg(F.sum("customers")).first()[0] or 0

    by_genre = genre_sets.withColumn("movie_genre", explode("genres"))
    viewer_counts = by_genre.groupBy("movie_genre").agg(
        F.sum("customers").alias("viewers")
    )
    pair_counts = (
        by_genre.withColumn(
            "other_genre", explode(array_remove("genres", col("movie_genre")))
        )
        .groupBy("movie_genre", "other_genre")
        .agg(F.sum("customers").alias("shared_customers"))
    )
    confidence = col("shared_customers") / col("viewers")
    return (
        pair_counts.join(viewer_counts, "movie_genre")
        .join(viewer_counts.toDF("other_genre", "other_viewers"), "other_genre")
        .select(
            *pair_counts.columns,
            confidence.alias("confidence"),
            (confidence * total_viewers / col("other_viewers")).alias("lift"),
        )
    )


def actor_fan_base(spark: SparkSession, source: str) -> DataFrame:
    """Count each actor's films, rentals, customers and fans (customers whose favourite actor they are)."""
    shop = Shop(spark, source)
    known_customers = shop.where_rentals(col("customer_id").isNotNull())
    film_credits, film_rentals, customer_actor_counts = run_concurrently(
        spark,
        partial(materialize, relations.film_credits(shop), "roles"),
        partial(relations.stored_film_rentals, shop, "rental_id"),
        partial(actors.contending_actors, known_customers, list_others=True),
    )

    def count_per_actor(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("actor_id").agg(count("*").alias(output_column))

    metrics = [
        count_per_actor(film_credits, "films"),
        _distinct_rentals_per_actor(film_rentals, film_credits),
        KeyPartitioner(customer_actor_counts, "actor_id")
        .counts(customer_actor_counts)
        .toDF("actor_id", "customers"),
        count_per_actor(
            actors.leading_actors(
                customer_actor_counts.dropna(subset="customer_id"), shop.actor
            ),
            "fans",
        ),
    ]
    report = shop.actor.select("actor_id")
    for metric in metrics:
        report = report.join(metric, "actor_id", "left")
    return report.fillna(0)


def _distinct_rentals_per_actor(
    film_rentals: DataFrame, film_credits: DataFrame
) -> DataFrame:
    """Compute ``actor_id, rentals`` from materialized ``rental_id, film_id`` rows, avoiding a fan-out by cast.

    An actor's films can share a rental only if a correction moved it from one film to another. So the
    per-film counts are summed, and only the few corrected rentals are checked for double counting.
    """
    by_film = (
        relations.materialize_rental_counts(film_rentals)
        .toDF("film_id", "count")
        .join(film_credits, "film_id")
        .drop("film_id")
    )
    corrected_rentals = KeyPartitioner(film_rentals, "rental_id").with_several(
        film_rentals, "film_id"
    )
    duplicate_adjustments = (
        corrected_rentals.join(film_credits, "film_id")
        .groupBy("actor_id", "rental_id")
        .agg((1 - count("*")).alias("count"))
        .drop("rental_id")
    )
    return (
        by_film.unionByName(duplicate_adjustments)
        .groupBy("actor_id")
        .agg(F.sum("count").alias("rentals"))
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first rental.

    Every cohort has a row for each month up to the latest rental month, with share 0 if it had no active customers.
    """
    dated_rentals = Shop(spark, source).rental.dropna(
        subset=["customer_id", "rental_date"]
    )
    active_months = dated_rentals.select(
        "customer_id", month_start("rental_date").alias("month")
    ).distinct()
    cohorts = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts = cohorts.groupBy("cohort_month", months_since).agg(
        count("*").alias("customers")
    )
    counts = materialize(counts, "cohorts")
    last_month = counts.agg(F.max(add_months("cohort_month", "months_since"))).scalar()
    month_offsets = sequence(
        lit(0), months_between("last_month", "cohort_month").cast("int")
    )
    cohort_sizes = counts.filter(col("months_since") == 0).withColumn(
        "last_month", last_month
    )
    calendar = cohort_sizes.select(
        "cohort_month",
        col("customers").alias("size"),
        explode(month_offsets).alias("months_since"),
    )
    filled = calendar.join(counts, ["cohort_month", "months_since"], "left").fillna(
        0, ["customers"]
    )
    return filled.withColumn("share", col("customers") / col("size")).drop("size")


def customer_profile(spark: SparkSession, source: str) -> DataFrame:
    """Score every customer from 1 to 5 on rental frequency and recency."""
    rentals = relations.film_rentals(Shop(spark, source), keep_unmatched=True).filter(
        col("customer_id").isNotNull()
    )
    per_customer = rentals.groupBy("customer_id").agg(
        count_distinct("rental_id").alias("rentals"),
        count_distinct("film_id").alias("films"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    profiles = materialize(per_customer, "profiles")
    frequency, recency = run_concurrently(
        spark,
        partial(_quantile_score, profiles, "rentals"),
        partial(_quantile_score, profiles, "last_rental"),
    )
    return profiles.withColumns(
        {"frequency_score": frequency, "recency_score": recency}
    )


def _quantile_score(profiles: DataFrame, column: str) -> Column:
    """Return 1 plus the number of customer quintiles strictly below the column's value.

    A value has j quintiles below it when it exceeds the upper bound of the j-th quintile, so scoring
    needs only four exact cut points.
    """
    non_null = profiles.filter(col(column).isNotNull()).select("customer_id", column)
    total = non_null.count()
    cut_positions = [
        -(-level * total // SCORE_LEVELS) for level in range(1, SCORE_LEVELS)
    ]
    ranked = number_rows(non_null, {column: asc, "customer_id": asc})
    # Cast to string so a TIMESTAMP_NTZ value round-trips through Python without gaining a time zone.
    cut_points = dict(
        ranked.filter(col("position").isin(cut_positions))
        .select("position", col(column).cast("string"))
        .collect()
    )
    data_type = profiles.schema[column].dataType
    return sum(
        (
            (col(column) > lit(cut_points.get(pos)).cast(data_type)).cast("int")
            for pos in cut_positions
        ),
        lit(1),
    )
