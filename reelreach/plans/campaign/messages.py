"""Campaign message formatting: insight sentences, title slots and the final mailing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelreach.functions.numbers import format_decimal
from reelreach.functions.text import fill_template, title_case
from reelreach.operators.slots import pivot_to_slots
from reelreach.plans.campaign.settings import DEFAULTS, CampaignSettings

# Templates for the three campaign sentences.
FIRST_GENRE_TEMPLATE = (
    "You've watched {total_rent} {movie_genre} films, that's {average_comparison} more than the {shop} average"
    " and puts you in the top {percentile}% of {movie_genre} gurus!"
)
SECOND_GENRE_TEMPLATE = "You've watched {total_rent} {movie_genre} films making up {percentage} of your entire viewing history!"
ACTOR_TEMPLATE = (
    "You've watched {total_rent} films featuring {first_name} {last_name}!"
    " Here are some other films {first_name} stars in that might interest you!"
)

GENRE_SLOT = "genre_{}_movie_{}"
ACTOR_SLOT = "actor_movie_{}"


def first_genre_sentences(
    insights: DataFrame, settings: CampaignSettings = DEFAULTS
) -> DataFrame:
    """Render the insight sentence for each customer's favourite genre."""
    sentence = fill_template(
        FIRST_GENRE_TEMPLATE,
        shop=lit(settings.shop_name),
        percentile=format_decimal("percentile"),
    )
    return insights.select("customer_id", "movie_genre", sentence.alias("insight"))


def second_genre_sentences(insights: DataFrame) -> DataFrame:
    """Render the insight sentence for each customer's second genre."""
    sentence = fill_template(
        SECOND_GENRE_TEMPLATE, percentage=format_decimal("percentage")
    )
    return insights.select("customer_id", "movie_genre", sentence.alias("insight"))


def actor_sentences(favourite_actors: DataFrame) -> DataFrame:
    """Render the display name and insight sentence for each favourite actor."""
    formatted = favourite_actors.withColumns(
        {name: title_case(name) for name in ("first_name", "last_name")}
    )
    return formatted.select(
        "customer_id",
        fill_template("{first_name} {last_name}").alias("actor_name"),
        fill_template(ACTOR_TEMPLATE).alias("insight"),
    )


def genre_slots(offers: DataFrame, settings: CampaignSettings = DEFAULTS) -> DataFrame:
    """Pivot each customer's genre offers into formatted titles, one column per genre and offer."""
    ranks = {
        "genre_rank": settings.favourite_genres,
        "recomendation_order": settings.films_per_genre,
    }
    return pivot_to_slots(offers, "customer_id", title_case("movie"), ranks, GENRE_SLOT)


def actor_slots(offers: DataFrame, settings: CampaignSettings = DEFAULTS) -> DataFrame:
    """Pivot each customer's actor offers into formatted titles, one column per offer."""
    return pivot_to_slots(
        offers,
        "customer_id",
        title_case("title"),
        {"actor_rank": settings.actor_films},
        ACTOR_SLOT,
    )


def final_output(
    first_insights: DataFrame,
    second_insights: DataFrame,
    favourite_actors: DataFrame,
    genre_offers: DataFrame,
    actor_offers: DataFrame,
    settings: CampaignSettings = DEFAULTS,
) -> DataFrame:
    """Build one row per customer with a complete message, or one per actor when favourite actors are tied."""
    # Repartition on the join key before rendering, so the long sentences are not shuffled.
    first_insights, second_insights, favourite_actors = (
        df.repartition("customer_id")
        for df in (first_insights, second_insights, favourite_actors)
    )
    first_genre = first_genre_sentences(first_insights, settings).toDF(
        "customer_id", "first_genre", "insight_genre_1"
    )
    second_genre = second_genre_sentences(second_insights).toDF(
        "customer_id", "second_genre", "insight_genre_2"
    )
    actor = actor_sentences(favourite_actors).toDF(
        "customer_id", "actor", "insight_actor"
    )
    messages = genre_slots(genre_offers, settings)
    for section in (
        actor_slots(actor_offers, settings),
        first_genre,
        second_genre,
        actor,
    ):
        messages = messages.join(section, "customer_id")

    def get_genre_slot_columns(genre_ranks: range) -> list[str]:
        return [
            GENRE_SLOT.format(rank, slot + 1)
            for rank in genre_ranks
            for slot in range(settings.films_per_genre)
        ]

    return messages.select(
        "customer_id",
        "first_genre",
        *get_genre_slot_columns(range(1, 2)),
        "second_genre",
        *get_genre_slot_columns(range(2, settings.favourite_genres + 1)),
        "actor",
        *[ACTOR_SLOT.format(slot + 1) for slot in range(settings.actor_films)],
        "insight_genre_1",
        "insight_genre_2",
        "insight_actor",
    )


def mailing_list(
    first_insights: DataFrame,
    second_insights: DataFrame,
    favourite_actors: DataFrame,
    genre_offers: DataFrame,
    actor_offers: DataFrame,
    settings: CampaignSettings = DEFAULTS,
) -> DataFrame:
    """Return the distinct rows of `final_output`.

    Only tied actors with the same name produce duplicates, so they are deduplicated before the joins widen the rows.
    """
    deduplicated_actors = (
        favourite_actors.drop("actor_id").repartition("customer_id").distinct()
    )
    return final_output(
        first_insights,
        second_insights,
        deduplicated_actors,
        genre_offers,
        actor_offers,
        settings,
    )
