"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within a source, a cumulative sum assigns each document an interval whose length is its expected copy count.
The intervals are shifted by one random offset, and a document is sampled once per integer in its interval
(Madow, 1949), so its expected copy count is rounded either down or up. Documents are ordered by size,
which bounds the gap between a source's sampled size and its target by the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from reelreach.llm.frames import (
    unique_column_name,
    checkpoint_and_release,
    with_prefix_sum,
)
from reelreach.operators.ranking import number_rows

# Expected copy counts are summed in fixed point (multiples of 2**-24) so the sums do not depend on partitioning.
_FRACTION_BITS = 24


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling through ``pattern`` over the sources in code point order, nulls last."""
    sources = number_rows(docs.select("source").distinct(), {"source": asc_nulls_last})
    weights = array(*[lit(float(weight)) for weight in pattern])
    return sources.select(
        "source",
        weights[((col("position") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def source_targets(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    scale_factor: float,
    max_epochs: float,
) -> DataFrame:
    """Return ``source, source_size, target``, allocating ``scale_factor`` times the total corpus size by weight.

    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed by weight
    until no target exceeds its cap, and is dropped if all sources are capped. ``weights`` has the columns
    ``source, weight``. Null is treated as a regular source, a source without a weight gets a target of 0,
    duplicate weights are summed, and a null size counts as 0.
    """
    sizes = docs.select("source", size.cast("long").alias("size"))
    by_source = sizes.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    ).groupBy("source")
    sources = by_source.agg(
        F.sum("size").alias("source_size"),
        F.sum("weight").cast("double").alias("weight"),
    )
    sources = checkpoint_and_release(
        sources.fillna(0, ["source_size", "weight"]), "sources"
    )
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")

    # The size per unit of weight increases monotonically and converges once an iteration caps no new source.
    size_per_weight = 0.0
    while True:
        is_capped = size_per_weight * weight >= cap
        remaining = scale_factor * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    return sources.select(
        "source", "source_size", least(cap, size_per_weight * weight).alias("target")
    )


def with_copy_count(
    docs: DataFrame,
    size: Column,
    targets: DataFrame,
    seed: int = 0,
    output_col: str = "copies",
) -> DataFrame:
    """Add the number of times each document is sampled, given ``targets`` from `source_targets`.

    The result depends only on the rows and the seed. Documents of equal size are ordered by a seeded hash
    of their id. Rows with the same source, size and id, including nulls, are treated as separate,
    consecutive documents. A source with no target or a total size of 0 gets no copies.
    """
    source_col, rate_col, prefix_sum_col = (
        unique_column_name(docs, base_name) for base_name in ("source", "step", "start")
    )
    fixed_point_rate = F.round(
        try_divide("target", "source_size") * 2**_FRACTION_BITS
    ).cast("long")
    rates = targets.select(
        col("source").alias(source_col), fixed_point_rate.alias(rate_col)
    )
    docs_with_rates = docs.join(
        rates, col("source").eqNullSafe(col(source_col)), "left"
    )
    interval_length = coalesce(rate_col, lit(0))
    intervals = with_prefix_sum(
        docs_with_rates,
        prefix_sum_col,
        interval_length,
        col("source"),
        [size, xxhash64(lit(seed), "doc_id")],
    )
    interval_start = col(prefix_sum_col) + pmod(
        xxhash64(lit(seed), "source"), lit(2**_FRACTION_BITS)
    )
    copy_count = shiftright(
        interval_start + interval_length, _FRACTION_BITS
    ) - shiftright(interval_start, _FRACTION_BITS)
    return intervals.withColumn(output_col, copy_count.cast("int")).drop(
        source_col, rate_col, prefix_sum_col
    )


def mix_corpus(
    docs: DataFrame, size: Column, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the mixed corpus, repeating each row of ``docs`` by its count from `with_copy_count`."""
    copies_col = unique_column_name(docs, "copies")
    docs_with_counts = with_copy_count(docs, size, targets, seed, copies_col)
    return docs_with_counts.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(copies_col)
