"""Rental and genre fact table partitioned by month, with incremental loads of new and late-arriving rentals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from reelreach.functions.dates import month_start
from reelreach.plans.campaign import genres
from reelreach.plans.maintenance.arrivals import LAST_LOAD, old_and_new
from reelreach.sources.shop import Shop
from reelreach.sources.table_store import TableStore


def add_to_months(batch: Shop, target: str, batch_id: int) -> DataFrame:
    """Write a batch's facts to the target's ``movie_table_by_month`` and return row counts per month.

    A batch overwrites only its own ``rental_month=<month>/batch_id=<n>`` partitions, so earlier
    files are never rewritten and a rerun replaces that batch's rows. Rebalancing coalesces a few
    late-arriving rows into one file and splits a large month across many tasks.
    """
    path = f"{target}/movie_table_by_month"
    facts = genres.rentals_by_genre(batch).select(
        *genres.FACT_COLUMNS,
        month_start("rental_date").alias("rental_month"),
        lit(batch_id).cast("long").alias("batch_id"),
    )
    writer = facts.hint("rebalance", "rental_month").write.partitionBy(
        "rental_month", "batch_id"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

    is_current_batch = col("batch_id") == batch_id
    stored_facts = batch.spark.read.schema(facts.schema).parquet(path)
    return stored_facts.groupBy("rental_month").agg(
        count_if(~is_current_batch).alias("rows_before"),
        count("*").alias("rows_after"),
        bool_or(is_current_batch).alias("touched"),
    )


def movie_table_backfill(
    spark: SparkSession, source: str, target: str | None = None, since: date = LAST_LOAD
) -> DataFrame:
    """Load the facts that arrived before ``since`` into monthly partitions, then backfill the later arrivals."""
    target = TableStore(spark, target).target
    initial_batch, incremental_batch = old_and_new(Shop(spark, source), since)
    add_to_months(initial_batch, target, batch_id=0)
    return add_to_months(incremental_batch, target, batch_id=1)
