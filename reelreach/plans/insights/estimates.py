"""Approximate metrics from fixed-size sketches, for when exact counts are not worth the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from reelreach.functions.dates import month_start
from reelreach.plans import relations
from reelreach.plans.campaign import genres
from reelreach.sources.shop import Shop
from reelreach.sources.table_store import TableStore

# A reach sketch keeps 2^13 hashes: exact up to that many customers, with a 1.1% standard error beyond that.
SKETCH_BITS = 13
# A threshold's relative rank error among a genre's customers is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A sketch that tracks m films has a count error of at most 2.7 / m of total rentals.
TRACKED_PER_HIT = 12


def build_reach_sketches(shop: Shop) -> DataFrame:
    """Build one Theta sketch of customer IDs per genre and month."""
    dated_viewings = relations.viewings(shop).filter(col("rental_date").isNotNull())
    return (
        dated_viewings.join(relations.film_genres(shop), "film_id")
        .groupBy("movie_genre", month_start("rental_date").alias("rental_month"))
        .agg(theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per genre and month; rows with a null month cover all input months.

    A sketch union keeps exactly the smallest hashes, so the estimates do not depend on row order.
    """
    keys = ["movie_genre", "rental_month"]
    customers = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    return sketches.groupingSets([keys, ["movie_genre"]], *keys).agg(
        customers.alias("customers")
    )


def approx_genre_reach(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store a sketch per genre and month, and estimate each genre's monthly and overall reach from them."""
    return estimate_reach(
        TableStore(spark, target).write(
            "genre_reach_sketches", build_reach_sketches(Shop(spark, source))
        )
    )


def approx_genre_thresholds(
    spark: SparkSession, source: str, top_percents: Sequence[int] = (1, 5, 10, 25, 50)
) -> DataFrame:
    """Estimate the rental count a customer needs to reach each top percentile of a genre."""
    quantiles = [(100 - percent) / 100 for percent in top_percents]
    counts = genres.named_genre_count(Shop(spark, source))
    per_genre = counts.groupBy("movie_genre").agg(
        count("*").alias("customers"),
        percentile_approx("total_rent", quantiles, QUANTILE_ACCURACY).alias("cuts"),
    )
    thresholds = explode(map_from_arrays(lit(list(top_percents)), "cuts")).alias(
        "top_percent", "threshold"
    )
    return per_genre.select("*", thresholds).select(
        "movie_genre", "top_percent", "customers", "threshold"
    )


def approx_hit_films(spark: SparkSession, source: str, one_in: int = 1000) -> DataFrame:
    """Find the heavy hitters, films with at least one in ``one_in`` of all rentals, without counting every film.

    A single pass builds a fixed-size frequent-items sketch. It never undercounts, and overcounts by less than
    a quarter of the threshold, so there are no false negatives and no film below half the threshold is reported.
    """
    rentals = relations.film_rentals(Shop(spark, source))
    top_films = expr(
        f"approx_top_k(film_id, {2 * one_in}, {TRACKED_PER_HIT * one_in})"
    ).alias("leaders")
    summary = rentals.agg(top_films, count("*").alias("all_rentals")).select(
        inline("leaders"), "all_rentals"
    )
    heavy_hitters = summary.filter(col("count") * one_in >= col("all_rentals"))
    return heavy_hitters.select(
        col("item").alias("film_id"), col("count").alias("rentals")
    )
