"""Compute percent ranks of counts from a histogram to avoid sorting each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from reelreach.functions.numbers import percent
from reelreach.sources.scratch import materialize


def build_percentile_lookup(
    df: DataFrame, group_col: str, count_col: str, weight: Column | None = None
) -> DataFrame:
    """Build a lookup table of ``share_above`` and ``percentile`` for each distinct count in each group.

    ``share_above`` is ``percent_rank`` by descending count, with each row counted ``weight`` times.
    ``percentile`` is that share as a whole percentage, with a minimum of 1 to avoid reporting "the top 0%".

    The window runs over distinct counts only. Counts that sum to n have fewer than sqrt(2n)
    distinct values, so the window stays small even for large groups.
    """
    histogram = df.groupBy(group_col, count_col).agg(
        F.sum(lit(1) if weight is None else weight).alias("_rows")
    )
    group_window = Window.partitionBy(group_col)
    ranked = histogram.select(
        group_col,
        count_col,
        (
            F.sum("_rows").over(group_window.orderBy(desc(count_col))) - col("_rows")
        ).alias("_above"),
        greatest(F.sum("_rows").over(group_window) - 1, lit(1)).alias("_others"),
    )
    num_above = col("_above")
    num_others = col("_others")
    lookup = ranked.select(
        group_col,
        count_col,
        (num_above / num_others).alias("share_above"),
        greatest(percent(num_above, num_others), lit(1.0)).alias("percentile"),
    )
    return materialize(lookup, "percentiles")
