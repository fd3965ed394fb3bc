"""Set similarity join on customers' rental histories.

Uses prefix filtering (Bayardo, Ma and Srikant, WWW 2007): two similar histories must overlap within their
rarest films. Generating candidates from only those films keeps the most popular titles out of the join.
Candidate pairs are then verified against their full histories.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, greatest, least, lit

from reelreach.functions.numbers import integer_divide
from reelreach.operators.cooccurrence import pair_counts
from reelreach.operators.joins import allow_skew_split
from reelreach.operators.ranking import with_position
from reelreach.plans import relations
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop

_PAIR_COLUMNS = ["customer_id", "other_customer_id"]


def approx_similar_customers(
    spark: SparkSession, source: str, min_similarity: float = 0.5, min_films: int = 5
) -> DataFrame:
    """Find customers with near-duplicate viewing histories, such as two accounts in one household.

    ``similarity`` is the Jaccard index of the two sets of films. The use case tolerates a few false
    negatives, but the filters applied here introduce none.
    """
    if not 0 < min_similarity <= 1 or min_films < 1:
        raise ValueError(
            "min_similarity must lie above 0 and up to 1, and min_films must be at least 1"
        )
    threshold = Fraction(min_similarity).limit_denominator()
    # Similar histories of n and m films share at least this fraction of n + m.
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = ceil(2 * min_films * overlap_ratio)
    prefix_overlap = min(2, min_overlap)

    seen_films = materialize(relations.seen_films(Shop(spark, source)), "seen")
    set_sizes = (
        seen_films.groupBy("customer_id")
        .agg(F.count("*").alias("films"))
        .filter(col("films") >= min_films)
    )
    # Any matching pair still shares ``prefix_overlap`` films after dropping the ``suffix_length`` most popular ones.
    suffix_length = (
        greatest(_ceil_multiply(col("films"), threshold), lit(min_overlap))
        - prefix_overlap
    )
    set_sizes = materialize(set_sizes.withColumn("skipped", suffix_length), "histories")

    required_overlap = _ceil_multiply(col("films") + col("other_films"), overlap_ratio)
    overlap_upper_bound = least(
        col("shared") + greatest("skipped", "other_skipped"), "films", "other_films"
    )
    candidates = (
        pair_counts(_prefix_filter_films(seen_films, set_sizes), prefix_overlap)
        .toDF(*_PAIR_COLUMNS, "shared")
        .join(set_sizes, "customer_id")
        .join(
            set_sizes.toDF("other_customer_id", "other_films", "other_skipped"),
            "other_customer_id",
        )
        .filter(overlap_upper_bound >= required_overlap)
    )
    scored = _with_exact_similarity(materialize(candidates, "candidates"), seen_films)
    return scored.filter(col("shared_films") >= required_overlap).select(
        *_PAIR_COLUMNS, "shared_films", "similarity"
    )


def _prefix_filter_films(seen_films: DataFrame, set_sizes: DataFrame) -> DataFrame:
    """Drop each customer's ``skipped`` most popular films; return films as ``group`` and customers as ``item``."""
    viewer_counts = seen_films.groupBy("film_id").agg(F.count("*").alias("viewers"))
    enriched = seen_films.join(allow_skew_split(viewer_counts), "film_id").join(
        set_sizes, "customer_id"
    )
    ranked = with_position(enriched, ["customer_id"], {"viewers": desc, "film_id": asc})
    prefix_films = ranked.filter(col("position") > col("skipped"))
    return materialize(
        prefix_films.select("film_id", "customer_id").toDF("group", "item"),
        "rare-films",
    )


def _with_exact_similarity(candidates: DataFrame, seen_films: DataFrame) -> DataFrame:
    """Add the exact ``shared_films`` and ``similarity`` of each candidate pair."""
    return (
        candidates.join(seen_films, "customer_id")
        .join(
            seen_films.toDF("other_customer_id", "film_id"),
            ["other_customer_id", "film_id"],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS, "films", "other_films")
        .agg(F.count("*").alias("shared_films"))
        .withColumn(
            "similarity", expr("shared_films / (films + other_films - shared_films)")
        )
    )


def _ceil_multiply(count: Column, factor: Fraction) -> Column:
    return integer_divide(
        count * factor.numerator + factor.denominator - 1, lit(factor.denominator)
    )
