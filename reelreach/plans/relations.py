"""Cleaned relations between customers, films, genres and actors, shared across jobs.

Any id in the source tables may be null or orphaned, and bridge tables may contain duplicates. The catalogue
tables are always joined to each other first, so the rentals, by far the largest table, need only one join.
None of the catalogue tables has a broadcast hint: they grow with the shop, and Spark broadcasts
them only while their measured size allows it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelreach.functions.dates import start_of_day
from reelreach.operators.joins import join_null_safe, allow_skew_split
from reelreach.operators.owners import KeyPartitioner
from reelreach.session import narrow_rows
from reelreach.sources.scratch import materialize, release_materialized
from reelreach.sources.shop import Shop

# Default cutoff date for jobs that train on earlier rentals or evaluate against later ones.
CAMPAIGN_DATE = date(2025, 10, 1)


def snapshot_before(shop: Shop, cutoff_date: date) -> Shop:
    """Return the shop with only the rentals before ``cutoff_date``; rentals with a null date are excluded."""
    return shop.where_rentals(col("rental_date") < start_of_day(cutoff_date))


def film_copies(shop: Shop) -> DataFrame:
    """Return ``inventory_id, film_id`` for copies whose film exists in the film table."""
    return shop.inventory.join(shop.film, "film_id", "left_semi")


def film_rentals(shop: Shop, keep_unmatched: bool = False) -> DataFrame:
    """Join rentals to the ``film_id`` of their copy; ``keep_unmatched`` keeps rentals without a match."""
    return shop.rental.join(
        film_copies(shop), "inventory_id", "left" if keep_unmatched else "inner"
    )


def join_rentals_by_copy(
    shop: Shop, copy_lookup: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left join the given rental ``columns`` to ``copy_lookup`` in batches, dropping the ``inventory_id`` join key."""
    rentals = shop.rental.select("inventory_id", *columns)
    return (
        KeyPartitioner(rentals, "inventory_id")
        .look_up(rentals, copy_lookup)
        .drop("inventory_id")
    )


def stored_film_rentals(shop: Shop, column: str) -> DataFrame:
    """Materialize each rental's ``column`` and ``film_id``, dropping rows where either is null."""
    with narrow_rows(shop.spark):
        return materialize(
            join_rentals_by_copy(shop, film_copies(shop), column).dropna(),
            "film-rentals",
        )


def viewings(shop: Shop) -> DataFrame:
    """Return the rentals that have both a customer and a film."""
    return film_rentals(shop).filter(col("customer_id").isNotNull())


def seen_films(shop: Shop) -> DataFrame:
    """Return the distinct ``customer_id, film_id`` pairs in the rental history."""
    return viewings(shop).select("customer_id", "film_id").distinct()


def materialize_seen_films(shop: Shop) -> DataFrame:
    """Materialize `seen_films` clustered by film, so per-film counts benefit from partial aggregation."""
    pairs = stored_film_rentals(shop, "customer_id")
    seen = (
        KeyPartitioner(pairs, "film_id")
        .distinct(pairs, "customer_id")
        .select(pairs.columns)
    )
    release_materialized(pairs)
    return seen


def checkouts(shop: Shop) -> DataFrame:
    """Return distinct ``customer_id, rental_date, film_id`` rows, identifying the films rented together."""
    dated_rentals = viewings(shop).filter(col("rental_date").isNotNull())
    return dated_rentals.select("customer_id", "rental_date", "film_id").distinct()


def distinct_customers(shop: Shop) -> DataFrame:
    """Return the distinct non-null ``customer_id`` values in the rentals."""
    return (
        shop.rental.filter(col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )


def rental_counts(rentals: DataFrame) -> DataFrame:
    """Aggregate `film_rentals` to ``film_id, rental_count``, counting distinct rental ids."""
    return rentals.groupBy("film_id").agg(
        count_distinct("rental_id").alias("rental_count")
    )


def materialize_rental_counts(rentals: DataFrame) -> DataFrame:
    """Write `rental_counts` of materialized rentals to a scratch table, without shuffling one row per rental."""
    counts = KeyPartitioner(rentals, "film_id").distinct_counts(rentals, "rental_id")
    return materialize(counts.toDF("film_id", "rental_count"), "rental-counts")


def genre_links(shop: Shop) -> DataFrame:
    """Return ``film_id, movie_genre`` for every ``film_category`` row.

    Duplicates are kept, and an unmatched category gives a null genre.
    """
    links = shop.film_category.join(shop.category, "category_id", "left")
    return links.select("film_id", col("name").alias("movie_genre"))


def film_genres(shop: Shop) -> DataFrame:
    """Return distinct ``film_id, movie_genre`` pairs for existing films and non-null genres."""
    non_null_genres = genre_links(shop).filter(col("movie_genre").isNotNull())
    return non_null_genres.join(shop.film, "film_id", "left_semi").distinct()


def cast_links(shop: Shop) -> DataFrame:
    """Return ``film_id`` and the actor columns for every ``film_actor`` row.

    Duplicates are kept, and an unmatched actor gives nulls in all actor columns.
    """
    links = shop.film_actor.withColumnRenamed("actor_id", "_linked_actor")
    return links.join(
        shop.actor, col("_linked_actor") == col("actor_id"), "left"
    ).select("film_id", "actor_id", "first_name", "last_name")


def with_cast(df: DataFrame, shop: Shop) -> DataFrame:
    """Join ``df`` to `cast_links`, keeping unmatched rows once with a null actor.

    Each ``film_id`` in ``df`` must exist in the film table or be null.

    This emulates a left join with an inner join by adding a placeholder row for each film without a cast.
    Spark can split skewed partitions only on the left side of a left join, leaving a huge cast to a single task.
    """
    links = cast_links(shop).filter(col("film_id").isNotNull())
    no_cast = shop.film.select("film_id").join(
        shop.film_actor.select("film_id").distinct(), "film_id", "left_anti"
    )
    null_film = shop.spark.sql("SELECT bigint(NULL) AS film_id")
    return join_null_safe(
        df,
        links.unionByName(no_cast.union(null_film), allowMissingColumns=True),
        ["film_id"],
    )


def with_cast_lists(
    shop: Shop, piece_size: int = 256, packed: bool = False
) -> DataFrame:
    """Return rentals as ``customer_id, rental_date, actor_ids``, with the `with_cast` actors collected into arrays.

    A cast larger than ``piece_size`` is split into chunks, one per row. ``packed`` uses `join_rentals_by_copy`.
    """
    chunks = allow_skew_split(
        shop.film_actor.groupBy("film_id").agg(
            ceil(count("*") / piece_size).alias("pieces")
        )
    )
    casts = (
        cast_links(shop)
        .join(chunks.filter(col("pieces") > 1), "film_id", "left")
        .groupBy("film_id", pmod(xxhash64("actor_id"), "pieces").alias("piece"))
        # Wrap the id in a struct so collect_list keeps the nulls of unmatched actors.
        .agg(collect_list(struct("actor_id"))["actor_id"].alias("actor_ids"))
    )
    copy_casts = (
        film_copies(shop).join(casts, "film_id").select("inventory_id", "actor_ids")
    )
    if packed:
        rentals = join_rentals_by_copy(shop, copy_casts, "customer_id", "rental_date")
    else:
        rentals = shop.rental.join(copy_casts, "inventory_id", "left")
    null_actor_ids = array(lit(None).cast("long"))
    return rentals.select(
        "customer_id",
        "rental_date",
        coalesce("actor_ids", null_actor_ids).alias("actor_ids"),
    )


def film_credits(shop: Shop) -> DataFrame:
    """Return distinct ``film_id, actor_id`` pairs where both the film and the actor exist."""
    valid_links = shop.film_actor.join(shop.actor, "actor_id", "left_semi").join(
        shop.film, "film_id", "left_semi"
    )
    return valid_links.select("film_id", "actor_id").distinct()
