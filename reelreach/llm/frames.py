"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    regexp_count,
    spark_partition_id,
    struct,
)

from reelreach.operators.joins import allow_skew_split
from reelreach.session import session_settings, get_shuffle_partitions
from reelreach.sources.scratch import materialize, release_materialized

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of rows with an identical sort key that a single task sums.
_MAX_TIED_ROWS = 2**14


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def may_rank_in_lowest(draw: Column, total: Column, k: Column) -> Column:
    """Check whether the hash ``draw`` may be among the ``k`` smallest of ``total``. About ``2 * k`` rows pass.

    Use as a prefilter so that tasks do not each shuffle their local bottom k rows to the ranking task.
    """
    return (draw / 2.0**64 + 0.5) * total <= 2 * k + 50


def checkpoint_and_release(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and clean up the upstream shuffle files."""
    with session_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, label)


def with_prefix_sum(
    rows: DataFrame, name: str, value: Column, group_by: Column, order_by: list[Column]
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column ``value`` within each group.

    To avoid processing a whole group in one task, only the sort keys are range-partitioned evenly and summed
    locally, then each partition is offset by the totals of the preceding ones. Full rows are shuffled once,
    by sort key. Null is treated as a regular group. Tied rows accumulate sequentially, and hot keys are
    split into blocks.
    """
    key = unique_column_name(rows, "key")
    offset_col = unique_column_name(rows, "before")
    key_fields = [
        group_by.alias("group"),
        *[col.alias(f"by_{i}") for i, col in enumerate(order_by)],
    ]
    keyed_df = rows.withColumn(
        key, struct(*key_fields, lit(0).cast("long").alias("block"))
    )
    sums_df = _sums_by_key(keyed_df, key, value)
    hot_keys_df = sums_df.filter(F.col("rows") > _MAX_TIED_ROWS).select("key")
    if not hot_keys_df.isEmpty():
        keyed_df = _split_hot_keys(
            keyed_df, key, checkpoint_and_release(hot_keys_df.toDF(key), "crowded")
        )
        release_materialized(sums_df)
        sums_df = _sums_by_key(keyed_df, key, value)
    ranges_df = sums_df.drop("rows").repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), "key"
    )
    # Range boundaries are sampled, so checkpoint to keep them consistent across the two uses below.
    ranges_df = checkpoint_and_release(
        ranges_df.withColumn(
            "range", struct("key.group", spark_partition_id().alias("number"))
        ),
        "ranges",
    )
    release_materialized(sums_df)

    totals_df = ranges_df.groupBy("range").agg(F.sum("value").alias("total"))
    range_offsets_df = totals_df.select(
        "range",
        _exclusive_prefix_sum(F.col("total"), "range.group", "range.number").alias(
            "shift"
        ),
    )
    local_sums_df = ranges_df.withColumn(
        "inside", _exclusive_prefix_sum(F.col("value"), "range", "key")
    )
    key_offsets_df = (
        local_sums_df.join(allow_skew_split(range_offsets_df), "range")
        .select("key", F.col("shift") + F.col("inside"))
        .toDF(key, offset_col)
    )
    # The window over tied rows already requires a shuffle by key, so a broadcast join would save nothing.
    joined_df = keyed_df.join(key_offsets_df.hint("merge"), key)
    return joined_df.withColumn(
        name, F.col(offset_col) + _exclusive_prefix_sum(value, key, key)
    ).drop(key, offset_col)


def _sums_by_key(keyed_df: DataFrame, key: str, value: Column) -> DataFrame:
    agg_exprs = [F.sum(value).alias("value"), count("*").alias("rows")]
    return checkpoint_and_release(
        keyed_df.groupBy(F.col(key).alias("key")).agg(*agg_exprs), "sums"
    )


def _split_hot_keys(keyed_df: DataFrame, key: str, hot_keys_df: DataFrame) -> DataFrame:
    """Salt hot keys with a block id. The id depends on row position, so the salted rows are checkpointed."""
    block_id = call_function("div", monotonically_increasing_id(), lit(_MAX_TIED_ROWS))
    salted_df = keyed_df.join(hot_keys_df, key, "left_semi").withColumn(
        key, F.col(key).withField("block", block_id)
    )
    return keyed_df.join(hot_keys_df, key, "left_anti").union(
        checkpoint_and_release(salted_df, "blocks")
    )


def _exclusive_prefix_sum(value: Column, partition_by: str, order_by: str) -> Column:
    window = (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value
