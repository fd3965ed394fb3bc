"""Test that the export deduplicates without an extra shuffle, and that timestamp packing is compact and lossless."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import (
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    xxhash64,
)

from reelreach.operators.packs import shuffle_packed
from reelreach.plans.campaign.jobs import final_output
from reelreach.plans.delivery import mailing
from reelreach.sources.csv_files import write_csv
from tests.comparing import assert_same_rows
from tests.volumes import sum_plan_metric, get_shuffled_columns


def round_trip_packed_shuffle(df):
    return shuffle_packed(df, lit(0), 1, lambda partition: [partition], df.schema)


def test_export_deduplicates_messages_without_extra_shuffle(
    spark, corner_shop, monkeypatch
):
    shuffled_columns = set()

    def write_csv_spy(df, path, partition_by):
        shuffled_columns.update(get_shuffled_columns(df))
        write_csv(df, path, partition_by)

    monkeypatch.setattr(mailing, "write_csv", write_csv_spy)
    exported_df = mailing.campaign_export(spark, corner_shop)
    campaign_df = final_output(spark, corner_shop)
    assert "customer_id" in shuffled_columns and "actor_movie_1" not in shuffled_columns
    assert exported_df.count() < campaign_df.count()
    assert_same_rows(exported_df, campaign_df.distinct())


def test_whole_second_timestamps_spanning_two_years_pack_to_under_four_bytes_per_row(
    spark,
):
    timestamp = timestamp_seconds(
        1_700_000_000 + pmod(xxhash64("id"), lit(730 * 86_400))
    )
    df = spark.range(50_000, numPartitions=1).withColumn("time", timestamp)
    assert (
        sum_plan_metric(round_trip_packed_shuffle(df), "Exchange", "dataSize")
        < 4 * 50_000
    )


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_packed_shuffle_preserves_timestamps(spark, kind):
    micros = [
        None,
        0,
        1,
        -1,
        999_999,
        -1_000_000,
        -1_000_001,
        -60_000_000_000_000_001,
        250_000_000_000_999_999,
    ]
    micros_df = spark.createDataFrame(enumerate(micros), "id long, micros long")
    df = micros_df.select(
        "id", timestamp_micros("micros").cast(kind).alias("time"), "micros"
    )
    assert_same_rows(round_trip_packed_shuffle(df), df)
