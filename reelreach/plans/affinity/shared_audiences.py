"""Film similarity, recommendations and clustering based on shared customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    avg,
    col,
    collect_list,
    count,
    desc,
    lit,
    size,
    struct,
)

from reelreach.operators.cooccurrence import top_similar_items
from reelreach.operators.graphs import propagate_labels
from reelreach.operators.joins import join_fan_out, allow_skew_split
from reelreach.operators.owners import KeyPartitioner
from reelreach.operators.ranking import top_k_per_group
from reelreach.plans import relations
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop


def film_neighbours(
    seen_films: DataFrame, num_neighbours: int = 10, min_shared: int = 3
) -> DataFrame:
    """Find each film's nearest neighbours by audience Jaccard similarity, from materialized `seen_films`."""
    memberships = seen_films.select(
        col("customer_id").alias("group"), col("film_id").alias("item")
    )
    neighbours = top_similar_items(memberships, min_shared, num_neighbours)
    return neighbours.toDF(
        "film_id", "position", "other_film_id", "shared_customers", "similarity"
    )


def film_also_rented(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most similar films for each film, by audience overlap."""
    return film_neighbours(relations.materialize_seen_films(Shop(spark, source)))


def also_rented_recommendations(
    spark: SparkSession, source: str, films: int = 3
) -> DataFrame:
    """Recommend unseen films to each customer, scored by the customers shared with films they have rented."""
    seen_films = relations.materialize_seen_films(Shop(spark, source))
    # Append each film to its own list with a count of 0 to flag it as seen. Every candidate has its own neighbours.
    neighbours = collect_list(struct("other_film_id", "shared_customers"))
    candidates = (
        film_neighbours(seen_films)
        .groupBy("film_id")
        .agg(
            array_append(neighbours["other_film_id"], col("film_id")).alias(
                "candidate"
            ),
            array_append(neighbours["shared_customers"], lit(0).cast("long")).alias(
                "shared"
            ),
        )
    )
    candidates = materialize(candidates, "neighbour-lists")
    partitioner = KeyPartitioner(
        seen_films,
        "customer_id",
        candidates.agg(avg(size("candidate"))).first()[0] or 1,
    )
    aggs = F.sum("shared").alias("score"), (F.min("shared") > 0).alias("unseen")
    scores = partitioner.aggregate_lists(
        join_fan_out(seen_films, candidates, "film_id"), ["candidate", "shared"], *aggs
    )
    scores = scores.filter("unseen").withColumnRenamed("candidate", "film_id")
    recommendations = top_k_per_group(
        scores, ["customer_id"], {"score": desc, "film_id": asc}, films
    )
    return recommendations.select("customer_id", "position", "film_id", "score")


def film_collections(
    spark: SparkSession, source: str, iterations: int = 5
) -> DataFrame:
    """Cluster films into collections using label propagation on the audience similarity graph."""
    edges = (
        film_also_rented(spark, source)
        .select("film_id", "other_film_id")
        .toDF("item", "other")
    )
    labels = propagate_labels(edges, iterations).toDF("film_id", "collection_id")
    sizes = labels.groupBy("collection_id").agg(count("*").alias("collection_size"))
    return labels.join(allow_skew_split(sizes), "collection_id").select(
        "film_id", "collection_id", "collection_size"
    )
