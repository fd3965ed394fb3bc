"""Market basket analysis of films rented in the same checkout or on consecutive visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, count_distinct, struct

from reelreach.operators.cooccurrence import top_successors, pair_cooccurrences
from reelreach.operators.ranking import with_position
from reelreach.plans import relations
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop


def checkout_bundles(
    spark: SparkSession, source: str, min_checkouts: int = 2
) -> DataFrame:
    """Find pairs and triples of films that are frequently rented together, for bundle offers.

    Candidate triples are generated from frequent pairs only, as in Apriori: two pairs form a triple
    if they share their first film and occur in the same checkout.
    """

    def find_frequent_itemsets(occurrences: DataFrame, *films: str) -> DataFrame:
        counts = occurrences.groupBy(*films).agg(
            count("*").alias("checkouts"),
            count_distinct("customer_id").alias("customers"),
        )
        return counts.filter(col("checkouts") >= min_checkouts)

    basket_items = relations.checkouts(Shop(spark, source)).select(
        struct("customer_id", "rental_date").alias("group"),
        col("film_id").alias("item"),
    )
    pair_occurrences = pair_cooccurrences(
        materialize(basket_items, "checkouts"), min_checkouts
    ).select("group.*", col("item").alias("film_1"), col("other").alias("film_2"))
    pair_occurrences = materialize(pair_occurrences, "film-pairs")
    pairs = materialize(
        find_frequent_itemsets(pair_occurrences, "film_1", "film_2"), "bundles"
    )

    pairs_by_prefix = pair_occurrences.join(
        pairs, ["film_1", "film_2"], "left_semi"
    ).select(
        struct("customer_id", "rental_date", "film_1").alias("group"),
        struct("film_1", "film_2").alias("item"),
    )
    triples = pair_cooccurrences(
        materialize(pairs_by_prefix, "frequent-pairs"), min_checkouts
    ).select("group.customer_id", "item.*", col("other.film_2").alias("film_3"))
    return find_frequent_itemsets(triples, "film_1", "film_2", "film_3").unionByName(
        pairs, allowMissingColumns=True
    )


def next_film_transitions(
    spark: SparkSession, source: str, films: int = 3, min_transitions: int = 2
) -> DataFrame:
    """For each film, find the films that customers most often rent on their next visit."""
    checkouts = relations.checkouts(Shop(spark, source))
    visits = with_position(
        checkouts,
        ["customer_id"],
        {"rental_date": asc},
        "visit",
        spread_ties_by=["film_id"],
    )
    visits = materialize(visits.drop("rental_date"), "visits")

    def get_visit_films(offset: int) -> DataFrame:
        visit_key = struct("customer_id", (col("visit") - offset).alias("step"))
        return visits.select(visit_key.alias("group"), col("film_id").alias("item"))

    top_transitions = top_successors(
        get_visit_films(0), get_visit_films(1), min_transitions, films
    )
    return top_transitions.toDF("film_id", "position", "next_film_id", "transitions")
