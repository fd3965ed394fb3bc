"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_MAX_PARTITIONS = 2**24


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping only the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def allow_skew_split(aggregated: DataFrame) -> DataFrame:
    """Make joins with this aggregate eligible for Spark's skew join optimization.

    Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which
    an aggregate on the join key does not. Coalescing without reducing the partition count moves no data but
    drops the known partitioning, so the aggregate is shuffled again unless it is small enough to broadcast.
    """
    return aggregated.coalesce(_MAX_PARTITIONS)


def join_fan_out(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform an inner join in which each left row matches many right rows.

    Forces a sort-merge join. With a broadcast join, the few tasks scanning the streamed side would have to
    produce the entire, much larger, result.
    """
    return left.join(right.hint("merge"), key)
