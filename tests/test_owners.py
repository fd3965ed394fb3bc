"""Test that packed aggregations and joins match native Spark results with skewed, null and unmatched keys."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, desc, expr, lit, to_json

from reelreach.operators import owners, packs
from reelreach.operators.owners import KeyPartitioner
from reelreach.operators.ranking import top_k_per_group
from reelreach.session import narrow_rows, session_settings
from tests.comparing import assert_same_rows

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(packs, "_ROWS_PER_SLICE", 16)
    monkeypatch.setattr(owners, "_JOINED_ROWS_AT_ONCE", 50)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(2)
    owner_ids = [*range(-200, 200), 2**63 - 1, -(2**63), *[0, None] * 80]
    keys = [None, *range(5)]
    records = [
        (rng.choice(owner_ids), rng.choice(keys), rng.choice([None, -1, 3]))
        for _ in range(1500)
    ]
    return spark.createDataFrame(records, "owner long, key long, time long").cache()


@pytest.fixture(scope="module")
def dealt(rows):
    return KeyPartitioner(rows, "owner")


def test_counts_and_distinct_pairs(rows, dealt):
    assert_same_rows(dealt.counts(rows, "key"), rows.groupBy("owner", "key").count())
    assert_same_rows(dealt.distinct(rows, "key"), rows.drop("time").distinct())
    assert_same_rows(
        dealt.distinct_counts(rows, "key"),
        rows.groupBy("owner").agg(count_distinct("key")),
    )
    key_counts_df = (
        rows.drop("time")
        .distinct()
        .withColumn("keys", expr("count(*) OVER (PARTITION BY owner)"))
    )
    assert_same_rows(
        dealt.with_several(rows, "key"), key_counts_df.filter("keys > 1").drop("keys")
    )


def test_left_and_semi_joins(rows, dealt):
    lookup_df = rows.filter("time = 3 AND key < 2").select(
        array("key", lit(None)).alias("listed"), "owner"
    )
    expected_df = rows.join(lookup_df, "owner", "left").select(
        *rows.columns, to_json("listed")
    )
    assert_same_rows(
        dealt.look_up(rows, lookup_df).withColumn("listed", to_json("listed")),
        expected_df,
    )
    right_df = rows.filter("time = 3")
    assert_same_rows(
        dealt.matches(rows, right_df, "key"),
        rows.join(right_df, ["owner", "key"], "left_semi"),
    )


def test_candidates_include_all_top_ranked_rows_and_optionally_remaining_pairs(
    rows, dealt
):
    counts_df = rows.groupBy("owner", "key").agg(
        count("*").alias("count"), F.max("time").alias("latest")
    )
    candidates_df = dealt.contenders(rows, "key", "time", list_others=True)
    order_by = {"count": desc, "latest": desc}
    assert_same_rows(
        top_k_per_group(candidates_df, ["owner"], order_by, 1),
        top_k_per_group(counts_df, ["owner"], order_by, 1),
    )
    assert_same_rows(candidates_df.select("key"), counts_df.select("key"))


def test_narrow_rows_resets_on_outermost_exit_and_respects_session_config(spark):
    with narrow_rows(spark):
        with narrow_rows(spark):
            pass
        assert spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is not None
    assert spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None
    with session_settings(spark, {ARROW_BATCH_BYTES_SETTING: "1024"}), narrow_rows(
        spark
    ):
        assert spark.conf.get(ARROW_BATCH_BYTES_SETTING) == "1024"
