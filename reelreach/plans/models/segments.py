"""Customer segmentation by k-means clustering of genre preferences."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    transform,
    zip_with,
)

from reelreach.plans.campaign import genres
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop


def genre_profiles(shop: Shop) -> DataFrame:
    """Return ``customer_id, profile``: each genre's share of the customer's rentals, ordered by genre name."""
    names = sorted(
        row.name for row in shop.category.select("name").dropna().distinct().collect()
    )
    customer_totals = (
        genres.named_genre_count(shop)
        .groupBy("customer_id")
        .agg(
            map_from_entries(collect_list(struct("movie_genre", "total_rent"))).alias(
                "rentals"
            ),
            F.sum("total_rent").alias("total"),
        )
    )
    shares = transform(
        lit(names).cast("array<string>"),
        lambda name: coalesce(col("rentals")[name], lit(0)) / col("total"),
    )
    return customer_totals.select("customer_id", shares.alias("profile"))


def taste_clusters(
    spark: SparkSession, source: str, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Assign customers to k-means segments, with their squared distance from the segment centroid."""
    profiles = materialize(genre_profiles(Shop(spark, source)), "profiles")
    if profiles.isEmpty():
        return profiles.select(
            "customer_id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    features = profiles.withColumn("features", array_to_vector("profile"))
    clustered = (
        KMeans(k=segments, seed=seed, tol=0.005, predictionCol="segment")
        .fit(features)
        .transform(features)
    )

    # The model's centroids lag its assignments by one iteration, so recompute them from the cluster members.
    centroids = clustered.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    differences = zip_with("profile", "centre", lambda share, mean: share - mean)
    distance = aggregate(differences, lit(0.0), lambda acc, diff: acc + diff * diff)
    return clustered.join(broadcast(centroids), "segment").select(
        "customer_id", "segment", distance.alias("distance")
    )
