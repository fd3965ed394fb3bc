"""Upserts that maintain the current version of every rental."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from reelreach.plans.maintenance.arrivals import LAST_LOAD, old_and_new
from reelreach.sources.merged_table import MergedTable, fingerprint
from reelreach.sources.shop import Shop
from reelreach.sources.table_store import TableStore


def latest_versions(rentals: DataFrame) -> DataFrame:
    """Deduplicate by ``rental_id``, keeping the row with the latest ``last_update``.

    The other columns break ties, so the result does not depend on how the rows were batched.
    """
    sort_order = [
        desc(column)
        for column in ("last_update", "customer_id", "inventory_id", "rental_date")
    ]
    version = row_number().over(Window.partitionBy("rental_id").orderBy(*sort_order))
    return (
        rentals.withColumn("version", version)
        .filter(col("version") == 1)
        .drop("version")
    )


def _current_rentals_table(spark: SparkSession, target: str) -> MergedTable:
    return MergedTable(spark, f"{target}/current_rentals", latest_versions)


def upsert_rentals(batch: Shop, target: str, batch_id: int) -> DataFrame:
    """Upsert a batch's rentals into the target's ``current_rentals`` and return that table."""
    table = _current_rentals_table(batch.spark, target)
    table.merge(batch.rental, batch_id, fingerprint(batch.rental))
    return table.read()


def rental_upsert(
    spark: SparkSession, source: str, target: str | None = None, since: date = LAST_LOAD
) -> DataFrame:
    """Load the rentals that arrived before ``since``, upsert the later ones, and return the stored table.

    On an existing target both are applied as new batches, so rows added to the source since the last run are picked up.
    """
    target = TableStore(spark, target).target
    initial_batch, incremental_batch = old_and_new(Shop(spark, source), since)
    last_batch_id = _current_rentals_table(spark, target).last_batch()
    upsert_rentals(initial_batch, target, last_batch_id + 1)
    return upsert_rentals(incremental_batch, target, last_batch_id + 2)
