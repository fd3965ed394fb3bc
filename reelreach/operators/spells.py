"""Sessionize each key's events into activity spells separated by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, make_dt_interval

from reelreach.functions.dates import epoch_day


def spell_pieces(rentals: DataFrame, max_gap_days: int) -> DataFrame:
    """Pre-aggregate dated rentals into ``customer_id, first_rental, last_rental, total_rent`` intervals.

    Each interval falls in a fixed time bucket of ``max_gap_days``, so it cannot span two sessions. This leaves
    one row per customer and bucket for `join_spells` to sort, regardless of the number of rentals.
    """
    time_bucket = floor(epoch_day("rental_date") / max_gap_days).alias("stretch")
    intervals = rentals.groupBy("customer_id", time_bucket).agg(
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
        count("*").alias("total_rent"),
    )
    return intervals.drop("stretch")


def join_spells(pieces: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each customer's intervals or sessions that overlap or are at most ``max_gap_days`` apart."""
    window = Window.partitionBy("customer_id").orderBy("first_rental")
    previous_end = F.max("last_rental").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_rental") > previous_end + make_dt_interval(
        lit(max_gap_days)
    )
    return (
        pieces.withColumn("after_pause", is_new_session)
        .withColumn("spell", count_if("after_pause").over(window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_rental").alias("first_rental"),
            F.max("last_rental").alias("last_rental"),
            F.sum("total_rent").alias("total_rent"),
        )
        .drop("spell")
    )
