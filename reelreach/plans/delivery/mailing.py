"""CSV export for the mailing system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelreach.plans.campaign.build import build_tables
from reelreach.session import narrow_rows
from reelreach.sources.csv_files import read_csv, write_csv
from reelreach.sources.shop import Shop
from reelreach.sources.table_store import TableStore


def campaign_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export one CSV record per customer, partitioned by favourite genre, and return the data read back."""
    messages = build_tables(Shop(spark, source), ["mailing_list"])["mailing_list"]
    path = TableStore(spark, target).path("campaign_export")
    with narrow_rows(spark):
        write_csv(messages, path, folder_by="first_genre")
    return read_csv(spark, path, messages.schema)
