"""Genre prediction for every film, based on its cast and audience."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from reelreach.functions.vectors import elementwise
from reelreach.operators.joins import allow_skew_split
from reelreach.plans import relations
from reelreach.sources.scratch import materialize, materialize_all
from reelreach.sources.shop import Shop

# Pseudo-count of unlabelled films added to each actor or customer, to down-weight those with few films.
SMOOTHING_STRENGTH = 3
# Votes are fixed-point integers (millionths), so sums, and therefore ties, do not depend on row order.
VOTE_SCALE = 1_000_000


def missing_genre_prediction(spark: SparkSession, source: str) -> DataFrame:
    """Predict a genre for every film, to impute missing genres and identify suspect labels.

    The model is each actor's and customer's genre counts over their films. A film's neighbours (its actors and
    customers) vote in proportion to those counts. Large genres collect votes by chance, so votes are divided by
    the square root of the genre's size. ``confidence`` is the top genre's share of the total score.

    Predictions are exact leave-one-out: a film's own genres are subtracted from every count and genre size
    before voting. A film without neighbours gets the most common genre among the other films, with
    confidence 0. If no other film has a genre, the prediction is null.
    """
    shop = Shop(spark, source)
    customer_edges = relations.seen_films(shop).select(
        "film_id", lit(False), "customer_id"
    )
    actor_edges = relations.film_credits(shop).select("film_id", lit(True), "actor_id")
    edges, labels = materialize_all(
        witnesses=customer_edges.union(actor_edges).toDF(
            "film_id", "is_actor", "witness"
        ),
        labels=relations.film_genres(shop),
    )
    # One entry per genre; all vectors below use this element order.
    genre_sizes = dict(sorted(labels.groupBy("movie_genre").count().collect()))
    genre_names = lit(list(genre_sizes)).cast("array<string>")

    genre_sets = labels.groupBy("film_id").agg(
        collect_set("movie_genre").alias("genres")
    )
    multi_hot_labels = transform(
        genre_names,
        lambda name: array_contains("genres", name).eqNullSafe(True).cast("long"),
    )
    films = shop.film.join(genre_sets, "film_id", "left").select(
        "film_id",
        multi_hot_labels.alias("own"),
        coalesce(array_size("genres"), lit(0)).alias("own_total"),
    )
    films = materialize(films, "film-labels")

    def score_genre(genre_size: Column, index: Column) -> Column:
        other_films = genre_size - get("own", index)
        score = coalesce(get("votes", index), lit(0)) / sqrt(
            greatest(other_films, lit(1))
        )
        return struct(
            score.alias("score"),
            other_films.alias("other_films"),
            get(genre_names, index).alias("genre"),
        )

    genre_scores = transform(
        lit(list(genre_sizes.values())).cast("array<long>"), score_genre
    )
    scored = films.join(
        _compute_genre_votes(edges, films, len(genre_sizes)), "film_id", "left"
    ).withColumn("standings", genre_scores)
    top_genre = array_max("standings")
    total_score = aggregate("standings.score", lit(0.0), lambda acc, score: acc + score)
    return scored.select(
        "film_id",
        (col("own_total") > 0).alias("has_genre"),
        when(top_genre["other_films"] > 0, top_genre["genre"]).alias("predicted_genre"),
        coalesce(try_divide(top_genre["score"], total_score), lit(0.0)).alias(
            "confidence"
        ),
    )


def _compute_genre_votes(
    edges: DataFrame, films: DataFrame, num_genres: int
) -> DataFrame:
    """Return ``film_id, votes``: per-genre votes from a film's actors and customers, based on their other films."""
    neighbour_key = ["is_actor", "witness"]
    labelled_edges = edges.join(films, "film_id")
    genre_counts = labelled_edges.groupBy(neighbour_key).agg(
        elementwise("sum(own[{i}])", num_genres).alias("tally"),
        F.sum("own_total").alias("tally_total"),
    )
    vote_expr = f"(tally[{{i}}] - own[{{i}}]) * {VOTE_SCALE} div (tally_total - own_total + {SMOOTHING_STRENGTH})"
    votes = elementwise(f"sum({vote_expr})", num_genres).cast("array<long>")
    return (
        labelled_edges.join(allow_skew_split(genre_counts), neighbour_key)
        .groupBy("film_id")
        .agg(votes.alias("votes"))
    )
