"""Shard assignment by weighted rendezvous hashing, using only built-in Spark functions.

Each shard is scored with a hash of the record's key and the shard number, and the record goes to the shard with
the highest score (Thaler and Ravishankar, 1998). A score does not depend on the other shards, so adding, removing
or reweighting one shard moves records only into or out of that shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from reelreach.llm.frames import with_prefix_sum


def assign_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard for a key. Shard i gets a share proportional to ``weights[i]``; weight 0 disables it.

    Equal keys map to the same shard, null is treated as a regular key, and ties go to the higher shard number.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError(
            "shard weights must not be negative, and at least one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), key, shard), 12) + 0.5
        ) / 2.0**52
        return struct((weight / -log(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def with_shards(
    df: DataFrame, weights: Sequence[float], key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard``, assigned from ``key_col``, and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a seeded hash of ``doc_id``, so neither a shard nor the rows of one key have to fit in a
    single task. Rows with the same id, including null, get consecutive slots. Empty input gives empty output.
    """
    sharded = df.withColumn("shard", assign_shard(col(key_col), weights, seed))
    sort_keys = [xxhash64("doc_id", lit(seed)), col("doc_id")]
    return with_prefix_sum(sharded, "slot", lit(1), col("shard"), sort_keys)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `with_shards` output to a new path, partitioned by shard. A shard's file names sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
