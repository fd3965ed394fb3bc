"""Rank rows within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from reelreach.operators.joins import join_null_safe
from reelreach.sources.scratch import materialize

# Sort columns with their directions, most significant first: {"total_rent": F.desc, "title": F.asc}.
# Spark sorts nulls first when ascending and last when descending.
SortOrder = Mapping[str, Callable[[str], Column]]


def sort_columns(order: SortOrder) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``."""
    return [direction(name) for name, direction in order.items()]


def top_k_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the rows in the top ``k`` dense ranks of each group, with the 1-based rank in column ``name``.

    Tied rows share a rank and are all kept; end ``order`` with a unique tiebreaker to get exactly ``k`` rows.
    Filtering directly on the rank lets Spark prune every group to ``k`` ranks in each task before
    the shuffle, so no task receives an entire hot group.
    """
    window = Window.partitionBy(*group).orderBy(*sort_columns(order))
    return rows.withColumn(name, dense_rank().over(window)).filter(col(name) <= k)


def number_rows(rows: DataFrame, order: SortOrder, name: str = "position") -> DataFrame:
    """Assign a global 1-based ``row_number`` without a single-partition window. ``order`` must have no ties.

    Rows are range-partitioned, sorted and materialized with an index within their partition. Each index is
    then offset by the number of rows in the preceding partitions.
    """
    sort_cols = sort_columns(order)
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed = sorted_df.withColumns(
        {"_slice": spark_partition_id(), "_index": monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "slices")

    offsets, preceding_rows = {}, 0
    for partition, size, first_index in sorted(
        indexed.groupBy("_slice").agg(count("*"), F.min("_index")).collect()
    ):
        offsets[partition] = preceding_rows + 1 - first_index
        preceding_rows += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    return indexed.select(
        *rows.columns, expr(f"_index + array({offsets_sql})[_slice]").alias(name)
    )


def with_position(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    name: str = "position",
    spread_ties_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``dense_rank`` within each group, without requiring a group to fit in one task.

    Rows are range-partitioned evenly, ranked within each partition and materialized. When a group spans
    partitions, its ranks are offset by its distinct values in the preceding partitions. ``spread_ties_by``
    adds partitioning columns so that even a large set of tied rows can span partitions.
    """
    sort_cols = sort_columns(order)
    ranged = rows.repartitionByRange(*group, *sort_cols, *spread_ties_by).withColumn(
        "_slice", spark_partition_id()
    )
    partition_window = Window.partitionBy("_slice", *group).orderBy(*sort_cols)
    # Range boundaries are sampled, so materialize the result to keep them stable across both reads.
    ranked = materialize(
        ranged.withColumn(name, dense_rank().over(partition_window)), "slices"
    )

    partition_stats = ranked.groupBy("_slice", *group).agg(
        F.max(name).alias("_values"),
        struct(*[min_by(column, name).alias(column) for column in order]).alias(
            "_first"
        ),
        struct(*[max_by(column, name).alias(column) for column in order]).alias(
            "_last"
        ),
    )
    group_window = Window.partitionBy(*group).orderBy("_slice")
    continues_tie = (
        lag("_last").over(group_window).eqNullSafe(col("_first")).cast("int")
    )
    offsets = (
        partition_stats.withColumn("_new_values", col("_values") - continues_tie)
        .select(
            "_slice",
            *group,
            (F.sum("_new_values").over(group_window) - col("_values")).alias("_shift"),
        )
        .filter(col("_shift") > 0)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    with_offsets = join_null_safe(
        ranked, broadcast(offsets), ["_slice", *group], "left"
    )
    return with_offsets.select(
        *rows.columns, (col(name) + coalesce("_shift", lit(0))).alias(name)
    )
