"""Rental counts per customer and genre, updated incrementally without reprocessing history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from reelreach.plans.campaign import genres
from reelreach.plans.maintenance.arrivals import LAST_LOAD, old_and_new
from reelreach.sources.merged_table import MergedTable, fingerprint
from reelreach.sources.shop import Shop
from reelreach.sources.table_store import TableStore


def _sum_counts(counts: DataFrame) -> DataFrame:
    """Sum counts per customer and genre, keeping the ID and increment of the latest batch to update each."""
    return counts.groupBy("customer_id", "movie_genre").agg(
        F.sum("total_rent").alias("total_rent"),
        F.max("batch_id").alias("batch_id"),
        max_by("batch_rent", "batch_id").alias("batch_rent"),
    )


def merge_genre_counts(batch: Shop, target: str, batch_id: int) -> DataFrame:
    """Merge a batch's rentals into the target's ``genre_counts``; return the table with the latest batch's changes."""
    table = MergedTable(batch.spark, f"{target}/genre_counts", _sum_counts)
    counts = genres.genre_count(genres.movie_table(batch))
    batch_counts = counts.withColumns(
        {"batch_id": lit(batch_id).cast("long"), "batch_rent": col("total_rent")}
    )
    table.merge(batch_counts, batch_id, fingerprint(batch.rental))

    increment = when(
        col("batch_id") == table.last_batch(), col("batch_rent")
    ).otherwise(0)
    previous_count = col("total_rent") - increment
    action = (
        when(previous_count == 0, "inserted")
        .when(increment == 0, "unchanged")
        .otherwise("updated")
    )
    return table.read().select(
        "customer_id",
        "movie_genre",
        previous_count.alias("previous_rent"),
        "total_rent",
        action.alias("action"),
    )


def genre_count_merge(
    spark: SparkSession, source: str, target: str | None = None, since: date = LAST_LOAD
) -> DataFrame:
    """Load counts for the rentals that arrived before ``since``, then merge in counts for the later ones.

    The job is idempotent. The counts do not track which rentals they include, so a target loaded from
    different rentals raises `BatchError`; add later batches with `merge_genre_counts`.
    """
    target = TableStore(spark, target).target
    initial_batch, incremental_batch = old_and_new(Shop(spark, source), since)
    merge_genre_counts(initial_batch, target, batch_id=0)
    return merge_genre_counts(incremental_batch, target, batch_id=1)
