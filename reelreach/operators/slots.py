"""Pivot ranked rows into a fixed set of columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def pivot_to_slots(
    df: DataFrame,
    key: str,
    value: Column,
    max_ranks: Mapping[str, int],
    name_format: str,
) -> DataFrame:
    """Pivot to one row per ``key`` with a column for every combination of ranks, including empty ones.

    ``max_ranks`` maps each rank column to its maximum value. ``name_format`` is formatted with each combination
    to name its column. If tied rows map to the same column, the maximum value is used.
    """
    pivot_cols = []
    for combination in product(
        *(range(1, max_rank + 1) for max_rank in max_ranks.values())
    ):
        condition = reduce(
            and_,
            (
                col(column) == rank
                for column, rank in zip(max_ranks, combination, strict=True)
            ),
        )
        pivot_cols.append(
            F.max(when(condition, col("_value"))).alias(
                name_format.format(*combination)
            )
        )
    return df.withColumn("_value", value).groupBy(key).agg(*pivot_cols)
