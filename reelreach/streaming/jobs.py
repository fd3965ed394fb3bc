"""Entry points that replay the rental history in ``source`` through a live table and return its final rows."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelreach.plans.offers.supply import campaign_offers
from reelreach.plans.relations import CAMPAIGN_DATE, snapshot_before
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop
from reelreach.streaming import tables
from reelreach.streaming.feed import replay_history


def stream_movie_table(spark: SparkSession, source: str) -> DataFrame:
    """Enrich incoming rentals with film and genre."""
    return replay_history(Shop(spark, source), tables.movie_table)


def stream_rental_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate redelivered rentals while keeping corrections."""
    return replay_history(Shop(spark, source), tables.distinct_rentals)


def stream_top_category(spark: SparkSession, source: str) -> DataFrame:
    """Maintain each customer's top two genres."""
    return replay_history(Shop(spark, source), tables.top_category)


def stream_top_actors(spark: SparkSession, source: str) -> DataFrame:
    """Maintain each customer's top actor."""
    return replay_history(Shop(spark, source), tables.top_actors).drop(
        "latest_rental_date"
    )


def stream_watched_films(spark: SparkSession, source: str) -> DataFrame:
    """Maintain each customer's watched films, so that an offer can be withdrawn once its film is rented."""
    return replay_history(Shop(spark, source), tables.watched_films)


def stream_genre_trend(spark: SparkSession, source: str) -> DataFrame:
    """Count rentals per genre over a seven-day sliding window."""
    return replay_history(Shop(spark, source), tables.genre_trend)


def stream_activity_spells(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize rentals into activity spells, so that customers can be messaged after a period of inactivity."""
    return replay_history(Shop(spark, source), tables.activity_spells)


def stream_offer_conversions(
    spark: SparkSession, source: str, campaign_date: date = CAMPAIGN_DATE
) -> DataFrame:
    """Generate offers as of ``campaign_date`` and track conversions within 30 days."""
    shop = Shop(spark, source)
    offers = materialize(
        campaign_offers(snapshot_before(shop, campaign_date)), "offers"
    )
    return replay_history(
        shop,
        partial(tables.offer_conversions, offers=offers, campaign_date=campaign_date),
    )
