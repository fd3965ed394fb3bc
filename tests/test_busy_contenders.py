"""Test that finding a high-volume customer's favourite actor does not shuffle all their rentals to one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode

from reelreach.operators import owners
from reelreach.operators.packs import shuffle_packed
from reelreach.operators.ranking import top_k_per_group
from tests.comparing import assert_same_rows

RENTALS = 20_000


@pytest.mark.parametrize("in_lists", [True, False])
def test_hot_keys_are_preaggregated_before_shuffle(spark, monkeypatch, in_lists):
    shuffled_row_count = spark.sparkContext.accumulator(0)

    def shuffle_spy(df, partition_id, num_partitions, func, *args):
        def count_and_apply(partition):
            shuffled_row_count.add(len(partition))
            return func(partition)

        return shuffle_packed(df, partition_id, num_partitions, count_and_apply, *args)

    monkeypatch.setattr(owners, "shuffle_packed", shuffle_spy)
    arrays_df = spark.range(RENTALS, numPartitions=3).selectExpr(
        "CASE WHEN id % 100 = 0 THEN id WHEN id % 2 = 0 THEN -1 END AS owner",
        "array(7, id % 9, nullif(id % 3, 0)) AS key",
        "timestamp_millis(nullif(id % 997, 0)) AS time",
    )
    exploded_df = arrays_df.withColumn("key", explode("key"))
    input_df = arrays_df if in_lists else exploded_df
    candidates_df = owners.KeyPartitioner(input_df, "owner").contenders(
        input_df, "key", "time"
    )

    assert 0 < shuffled_row_count.value < RENTALS / 20
    counts_df = exploded_df.groupBy("owner", "key").agg(
        count("*").alias("count"), F.max("time").alias("latest")
    )
    order_by = {"count": desc, "latest": desc}
    assert_same_rows(
        top_k_per_group(candidates_df, ["owner"], order_by, 1),
        top_k_per_group(counts_df, ["owner"], order_by, 1),
    )
