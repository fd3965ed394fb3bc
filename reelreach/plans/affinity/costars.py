"""Analysis of the co-star graph, which links actors who appear in the same film."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from reelreach.operators import graphs
from reelreach.operators.cooccurrence import pair_cooccurrences, partner_counts
from reelreach.operators.joins import allow_skew_split
from reelreach.plans import relations
from reelreach.session import run_concurrently
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop


def _cast_memberships(shop: Shop) -> DataFrame:
    return materialize(relations.film_credits(shop).toDF("group", "item"), "casts")


def _actor_items(shop: Shop) -> DataFrame:
    return shop.actor.select(col("actor_id").alias("item"))


def costar_pairs(spark: SparkSession, source: str, min_films: int = 2) -> DataFrame:
    """Find actor pairs with at least ``min_films`` shared films, and the total rentals of those films."""
    shop = Shop(spark, source)
    return (
        pair_cooccurrences(_cast_memberships(shop), min_films)
        .toDF("film_id", "actor_id", "other_actor_id")
        .join(
            allow_skew_split(relations.rental_counts(relations.film_rentals(shop))),
            "film_id",
            "left",
        )
        .groupBy("actor_id", "other_actor_id")
        .agg(
            count("*").alias("shared_films"),
            coalesce(F.sum("rental_count"), lit(0)).alias("rentals"),
        )
        .filter(col("shared_films") >= min_films)
    )


def actor_centrality(
    spark: SparkSession, source: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the co-star graph, weighted by shared films, to choose which actors to feature."""
    shop = Shop(spark, source)
    casts = _cast_memberships(shop)
    scores, costar_counts = run_concurrently(
        spark,
        partial(graphs.page_rank, casts, _actor_items(shop), iterations, damping),
        partial(partner_counts, casts),
    )
    return scores.join(costar_counts, "item", "left").select(
        col("item").alias("actor_id"),
        coalesce("partners", lit(0)).alias("costars"),
        "score",
    )


def costar_components(spark: SparkSession, source: str) -> DataFrame:
    """Find the co-star graph's connected components; co-star recommendations never cross components."""
    shop = Shop(spark, source)
    labelled = _actor_items(shop).join(
        graphs.connected_components(_cast_memberships(shop)), "item", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "item")), "circles"
    )
    components = labelled.groupBy("component").agg(
        F.min("item").alias("component_id"), count("*").alias("component_size")
    )
    return labelled.join(allow_skew_split(components), "component").select(
        col("item").alias("actor_id"), "component_id", "component_size"
    )


def costar_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each actor's shortest-path distance to the most credited actor, or null if unreachable."""
    shop = Shop(spark, source)
    casts = _cast_memberships(shop)
    actors = _actor_items(shop)
    credit_counts = actors.join(casts.groupBy("item").count(), "item", "left")
    top_actor = credit_counts.orderBy(desc("count"), "item").first()
    top_actor_id = lit(top_actor.item if top_actor else None).cast("long")
    distances = graphs.shortest_distances(
        casts, actors.filter(col("item") == top_actor_id)
    )
    return actors.join(distances, "item", "left").select(
        col("item").alias("actor_id"), top_actor_id.alias("star_id"), "distance"
    )
