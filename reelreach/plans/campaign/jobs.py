"""Entry points for the full campaign pipeline and its individual steps.

``source`` is the source table directory. Jobs with a ``target`` overwrite their table there and return
the written table; if no target is given, they write to a scratch directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelreach.plans.campaign import actors, genres, messages
from reelreach.plans.campaign.build import TABLES, build_tables
from reelreach.plans.campaign.settings import DEFAULTS, CampaignSettings
from reelreach.sources.shop import Shop
from reelreach.sources.table_store import TableStore


def _build_table(
    name: str,
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: CampaignSettings = DEFAULTS,
) -> DataFrame:
    return build_tables(Shop(spark, source), [name], target, settings)[name]


def final_output(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: CampaignSettings = DEFAULTS,
) -> DataFrame:
    """Run the full campaign pipeline: write all thirteen tables and return one message row per customer."""
    shop = Shop(spark, source)
    shop.check_schemas()
    return build_tables(shop, TABLES, target, settings)["final_output"]


def movie_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every rental with its film and genre."""
    return _build_table("movie_table", spark, source, target)


def genre_count(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write rental counts per customer and genre."""
    return _build_table("genre_count", spark, source, target)


def top_category(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each customer's two favourite genres."""
    return _build_table("top_category", spark, source, target)


def movie_recommendations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write three unseen films for each favourite genre, least rented first."""
    return _build_table("movie_recommendations", spark, source, target)


def category_percentile(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each customer's percentile (top N%) among viewers of their favourite genre."""
    return _build_table("category_percentile", spark, source, target)


def first_category_insights(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the rental count, difference from the genre average and percentile for each customer's top genre."""
    return _build_table("first_category_insights", spark, source, target)


def second_category_insights(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the second genre's rental count and share of the customer's rentals."""
    return _build_table("second_category_insights", spark, source, target)


def actor_info(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every rental with its film, one row per cast member."""
    return _build_table("actor_info", spark, source, target)


def top_actors(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the actor who appears most often in each customer's rentals."""
    return _build_table("top_actors", spark, source, target)


def actor_film_exclusions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the films that each customer has already seen or been recommended by genre."""
    return _build_table("actor_film_exclusions", spark, source, target)


def actor_film_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each actor's rented films with their rental counts."""
    return _build_table("actor_film_counts", spark, source, target)


def actor_recommendations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the favourite actor's three most rented films, excluding those already seen or recommended by genre."""
    return _build_table("actor_recommendations", spark, source, target)


def top_category_preview(
    spark: SparkSession, source: str, target: str | None = None, rows: int = 4
) -> DataFrame:
    """Write the favourite genres and preview the first rows, ordered by customer and rank."""
    store = TableStore(spark, target)
    top_category(spark, source, store.target)
    return store.preview("top_category", ["customer_id", "genre_rank"], rows)


def final_output_preview(
    spark: SparkSession, source: str, target: str | None = None, rows: int = 5
) -> DataFrame:
    """Write the campaign table and preview the first rows, ordered by customer, for proofreading."""
    store = TableStore(spark, target)
    _build_table("final_output", spark, source, store.target)
    return store.preview("final_output", ["customer_id"], rows)


def insight_genre_1(
    spark: SparkSession, source: str, settings: CampaignSettings = DEFAULTS
) -> DataFrame:
    """Generate the message text for each customer's favourite genre."""
    insights = _build_table("first_category_insights", spark, source, settings=settings)
    return messages.first_genre_sentences(insights, settings)


def insight_genre_2(spark: SparkSession, source: str) -> DataFrame:
    """Generate the message text for each customer's second genre."""
    counts = genres.genre_count(genres.movie_table(Shop(spark, source)))
    return messages.second_genre_sentences(genres.second_category_insights(counts))


def insight_actor(spark: SparkSession, source: str) -> DataFrame:
    """Generate the display name and message text for each customer's favourite actor."""
    return messages.actor_sentences(actors.top_actors(Shop(spark, source)))


def wide_category_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Pivot each customer's genre recommendations into six formatted title columns."""
    return messages.genre_slots(movie_recommendations(spark, source))


def wide_actor_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Pivot each customer's actor recommendations into three formatted title columns."""
    return messages.actor_slots(actor_recommendations(spark, source))


def popular_movie_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend three unseen films for each favourite genre, most rented first."""
    return _build_table(
        "movie_recommendations",
        spark,
        source,
        settings=replace(DEFAULTS, most_rented_first=True),
    )


def top_category_caseless(spark: SparkSession, source: str) -> DataFrame:
    """Find each customer's two favourite genres, ignoring case and trailing spaces in genre names."""
    facts = genres.movie_table(
        Shop(spark, source), replace(DEFAULTS, caseless_genres=True)
    )
    return genres.top_category(genres.genre_count(facts))
