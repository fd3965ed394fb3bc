"""Actor stage of the campaign: each customer's favourite actor and recommendations featuring that actor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc

from reelreach.functions.text import fill_template
from reelreach.operators.owners import KeyPartitioner
from reelreach.operators.ranking import top_k_per_group
from reelreach.operators.unseen import FilmRanking
from reelreach.plans.campaign.settings import DEFAULTS, CampaignSettings
from reelreach.plans.relations import (
    cast_links,
    film_rentals,
    rental_counts,
    materialize_rental_counts,
    with_cast,
    with_cast_lists,
)
from reelreach.session import run_concurrently
from reelreach.sources.shop import Shop

_INFO_COLUMNS = (
    "customer_id",
    "rental_id",
    "rental_date",
    "film_id",
    "title",
    "actor_id",
    "first_name",
    "last_name",
)
_COUNT_COLUMNS = ("customer_id", "actor_id", "total_rent", "latest_rental_date")


def actor_info(shop: Shop) -> DataFrame:
    """Join rentals to films and actors, one row per cast link; unmatched keys leave downstream columns null."""
    # Force a sort-merge join: with a broadcast, the cast fan-out would run in the few tasks that scan the rentals.
    rentals = shop.rental.join(
        shop.inventory.join(shop.film, "film_id").hint("merge"), "inventory_id", "left"
    )
    return with_cast(rentals, shop).select(*_INFO_COLUMNS)


def actor_info_from_facts(facts: DataFrame, shop: Shop) -> DataFrame:
    """Build `actor_info` with a packed join to the casts, using a materialized `movie_table` to detect hot keys."""
    rentals = film_rentals(shop, keep_unmatched=True).select(
        "film_id", "customer_id", "rental_id", "rental_date"
    )
    casts = shop.film.join(cast_links(shop), "film_id", "left")
    return (
        KeyPartitioner(facts, "film_id", _average_cast_size(shop))
        .look_up(rentals, casts)
        .select(*_INFO_COLUMNS)
    )


def customer_actor_counts(shop: Shop) -> DataFrame:
    """Compute ``total_rent`` and ``latest_rental_date`` per customer and actor.

    Each rental is shuffled with its cast as an array of ids, which is only exploded in the aggregating task.
    """
    return aggregate_cast_lists(
        with_cast_lists(shop),
        KeyPartitioner(shop.rental, "customer_id", _average_cast_size(shop)),
    )


def aggregate_cast_lists(rentals: DataFrame, partitioner: KeyPartitioner) -> DataFrame:
    """Compute `customer_actor_counts` from the output of `with_cast_lists`."""
    return partitioner.aggregate_lists(
        rentals, ["actor_ids"], count("*"), F.max("rental_date")
    ).toDF(*_COUNT_COLUMNS)


def contending_actors(shop: Shop, list_others: bool = False) -> DataFrame:
    """Return `customer_actor_counts` for top-actor candidates; ``list_others`` adds the rest without metrics."""
    partitioner = KeyPartitioner(shop.rental, "customer_id", _average_cast_size(shop))
    rentals = with_cast_lists(shop, packed=True)
    return partitioner.contenders(
        rentals, "actor_ids", "rental_date", list_others
    ).toDF(*_COUNT_COLUMNS)


def _average_cast_size(shop: Shop) -> float:
    credit_count, film_count = run_concurrently(
        shop.spark, shop.film_actor.count, shop.film.count
    )
    return max(credit_count / max(film_count, 1), 1)


def leading_actors(
    tallies: DataFrame, actor: DataFrame, measure: str = "total_rent"
) -> DataFrame:
    """Return each customer's top actor by ``measure``, then latest rental, then name, keeping remaining ties.

    Names are only a tiebreaker, so they are joined after filtering to the top rows by measure and date.
    """
    candidates = top_k_per_group(
        tallies, ["customer_id"], {measure: desc, "latest_rental_date": desc}, 1
    )
    with_names = candidates.join(actor, "actor_id", "left")
    top_ranked = top_k_per_group(
        with_names, ["customer_id"], {"first_name": asc, "last_name": asc}, 1
    )
    return top_ranked.select(
        "customer_id",
        "actor_id",
        "first_name",
        "last_name",
        measure,
        "latest_rental_date",
    )


def top_actors(shop: Shop) -> DataFrame:
    """Return the actor who appears most often in each customer's rentals. A null actor is ranked too."""
    return leading_actors(contending_actors(shop), shop.actor).drop(
        "latest_rental_date"
    )


def top_actors_from_facts(facts: DataFrame, shop: Shop) -> DataFrame:
    """Compute `top_actors` from three columns of a materialized `actor_info`."""
    counts = (
        KeyPartitioner(facts, "customer_id")
        .contenders(facts, "actor_id", "rental_date")
        .toDF(*_COUNT_COLUMNS)
    )
    return leading_actors(counts, shop.actor).drop("latest_rental_date")


def skipped_films(facts: DataFrame, genre_offers: DataFrame) -> DataFrame:
    """Return each customer's excluded films (already seen or recommended by genre), including duplicates."""
    return facts.select("customer_id", "film_id").union(
        genre_offers.select("customer_id", "film_id")
    )


def actor_film_exclusions(skipped: DataFrame) -> DataFrame:
    """Deduplicate the output of `skipped_films`."""
    return KeyPartitioner(skipped, "customer_id").distinct(skipped, "film_id")


def actor_film_counts(shop: Shop) -> DataFrame:
    """Return each actor's rented films with their rental counts across all customers."""
    return _join_counts_to_cast(
        rental_counts(film_rentals(shop, keep_unmatched=True)), shop
    )


def actor_film_counts_from_facts(facts: DataFrame, shop: Shop) -> DataFrame:
    """Compute `actor_film_counts` from a materialized table listing every ``rental_id, film_id`` at least once."""
    return _join_counts_to_cast(materialize_rental_counts(facts), shop)


def _join_counts_to_cast(counts: DataFrame, shop: Shop) -> DataFrame:
    """Deduplicate cast links and join them to counts and titles in one shuffle by film, without fanning them out."""
    film_actors = (
        cast_links(shop).select("film_id", "actor_id").repartition("film_id").distinct()
    )
    film_counts = counts.join(shop.film, "film_id", "left")
    return film_counts.join(film_actors, "film_id", "left").select(
        "film_id", "actor_id", "title", "rental_count"
    )


def actor_chart(film_counts: DataFrame) -> FilmRanking:
    """Rank each actor's films in recommendation order."""
    return FilmRanking(film_counts, "actor_id", {"rental_count": desc, "title": asc})


def actor_recommendations(
    chart: FilmRanking,
    favourites: DataFrame,
    exclusions: DataFrame,
    settings: CampaignSettings = DEFAULTS,
) -> DataFrame:
    """Recommend the favourite actor's most rented films that are not in the customer's `actor_film_exclusions`.

    Tied favourites share one ranking, whose top k is a subset of the individual actors' top-k films.
    """
    full_name = fill_template("{first_name} {last_name}").alias("name")
    customer_actors = favourites.select(
        "customer_id", "actor_id", full_name, "total_rent"
    )
    candidates = chart.shortlist(customer_actors, exclusions, settings.actor_films)
    top_films = top_k_per_group(
        candidates, ["customer_id"], chart.order, settings.actor_films, "actor_rank"
    )
    return top_films.select(
        "customer_id",
        "name",
        "total_rent",
        "title",
        "film_id",
        "actor_id",
        "actor_rank",
    )
