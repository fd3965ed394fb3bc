"""Live table definitions. Each takes a shop with streaming rentals and a dedicated ``target`` directory.

Late rentals are always counted, so there are no watermarks, and every table converges to its batch
equivalent regardless of micro-batch boundaries. Streams with joins are stateless, so Spark splits skewed
inventory or film keys as it does in a batch job, and hot customer keys are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    size,
)

from reelreach.functions.dates import start_of_day
from reelreach.operators.owners import KeyPartitioner
from reelreach.operators.spells import join_spells, spell_pieces
from reelreach.plans import relations
from reelreach.plans.campaign import actors, genres
from reelreach.sources.shop import Shop
from reelreach.streaming.sinks import (
    LiveTable,
    append_to,
    maintain_top_n,
    merge_into,
    recompute_top_n,
)


def movie_table(shop: Shop, target: str) -> LiveTable:
    """Enrich rentals with their film and genre."""
    return append_to(genres.movie_table(shop), target)


def distinct_rentals(shop: Shop, target: str) -> LiveTable:
    """Deduplicate rentals, ignoring ``last_update``. Corrections differ in another column, so they are kept."""
    return append_to(shop.rental.drop("last_update").dropDuplicates(), target)


def top_category(shop: Shop, target: str) -> LiveTable:
    """Maintain each customer's top two genres."""
    return maintain_top_n(
        shop.rental,
        target,
        tally=lambda batch_df: genres.genre_count(
            genres.movie_table(shop.replace(rental=batch_df))
        ),
        measures={"total_rent": F.sum},
        leaders=genres.top_category,
        key=["customer_id", "movie_genre"],
    )


def top_actors(shop: Shop, target: str) -> LiveTable:
    """Maintain each customer's top actor, along with the latest rental date used to break ties."""

    def aggregate_actor_rentals(rentals_df: DataFrame) -> DataFrame:
        avg_cast_size = rentals_df.agg(avg(size("actor_ids"))).first()[0] or 1
        return actors.aggregate_cast_lists(
            rentals_df, KeyPartitioner(rentals_df, "customer_id", avg_cast_size)
        )

    return recompute_top_n(
        shop.rental,
        target,
        facts=lambda batch_df: relations.with_cast_lists(shop.replace(rental=batch_df)),
        tally=aggregate_actor_rentals,
        leaders=partial(actors.leading_actors, actor=shop.actor),
        key=["customer_id", "actor_id"],
        measures=["total_rent", "latest_rental_date"],
    )


def watched_films(shop: Shop, target: str) -> LiveTable:
    """Maintain each customer's watched films with their first and last rental dates."""

    def merge_date_ranges(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", "film_id").agg(
            F.min("first_rental").alias("first_rental"),
            F.max("last_rental").alias("last_rental"),
        )

    viewings_df = relations.viewings(shop).select(
        "customer_id", "film_id", "rental_date", "rental_date"
    )
    return merge_into(
        viewings_df.toDF("customer_id", "film_id", "first_rental", "last_rental"),
        target,
        merge_date_ranges,
    )


def genre_trend(shop: Shop, target: str, days: int = 7) -> LiveTable:
    """Count rentals per genre in sliding windows of ``days`` days, one starting every midnight.

    Each batch is pre-aggregated by day, so daily counts rather than individual rentals are exploded into windows.
    """

    def sum_window_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("window_start", "window_end", "movie_genre").agg(
            F.sum("total_rent").alias("total_rent")
        )

    def expand_to_windows(batch_df: DataFrame) -> DataFrame:
        daily_df = batch_df.groupBy("day", "movie_genre").agg(
            count("*").alias("total_rent")
        )
        exploded_df = daily_df.withColumn(
            "days_back", explode(sequence(lit(0), lit(days - 1)))
        )
        start = date_sub("day", "days_back")
        return exploded_df.select(
            start.alias("window_start"),
            date_add(start, days).alias("window_end"),
            "movie_genre",
            "total_rent",
        )

    rentals_df = genres.rentals_by_genre(shop).select(
        col("rental_date").cast("date").alias("day"), "movie_genre"
    )
    return merge_into(
        rentals_df.filter(col("day").isNotNull()),
        target,
        sum_window_counts,
        condense=expand_to_windows,
    )


def activity_spells(shop: Shop, target: str, max_gap_days: int = 30) -> LiveTable:
    """Sessionize each customer's rentals into activity spells. A late rental can extend a stored spell or merge two."""
    return merge_into(
        shop.rental.select("customer_id", "rental_date").dropna(),
        target,
        combine=partial(join_spells, max_gap_days=max_gap_days),
        condense=partial(spell_pieces, max_gap_days=max_gap_days),
    )


def offer_conversions(
    shop: Shop, target: str, offers: DataFrame, campaign_date: date, days: int = 30
) -> LiveTable:
    """Track the first conversion of each ``customer_id, film_id, source`` offer within ``days`` of the campaign."""

    def get_first_conversions(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", "film_id", "source").agg(
            F.min("converted_at").alias("converted_at")
        )

    rented_at = col("rental_date")
    in_period = (rented_at >= start_of_day(campaign_date)) & (
        rented_at < start_of_day(campaign_date + timedelta(days))
    )
    conversions_df = relations.viewings(shop.where_rentals(in_period)).join(
        offers, ["customer_id", "film_id"]
    )
    return merge_into(
        conversions_df.select(
            "customer_id", "film_id", "source", rented_at.alias("converted_at")
        ),
        target,
        get_first_conversions,
    )
