"""Co-occurrence of items in groups, such as films seen by the same customers or actors in the same casts.

Inputs are materialized tables of distinct ``group, item`` rows; either column may be a struct. Results are
exact and include every group, but the largest ("hot") groups are not expanded into all of their pairs:

* A pair that shares at least ``n`` groups still co-occurs in one of them after each item is excluded from
  its ``n - 1`` largest (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). So items are excluded
  from hot groups, and the hot groups that a pair shares are recovered from the two items afterwards.
* When only partner counts or the top k are needed, items are excluded from all hot groups. Items in the same
  hot groups form an equivalence class, and the classes are paired instead, however much the groups overlap.
* The remainder of a large group is split into tiles, so no row or task holds more than one tile of it.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelreach.operators.joins import allow_skew_split
from reelreach.operators.partners import ItemEncoding, count_cooccurrences
from reelreach.operators.ranking import SortOrder, number_rows, top_k_per_group
from reelreach.session import run_concurrently, get_shuffle_partitions
from reelreach.sources.scratch import materialize

_PAIR_COLUMNS = ["item", "other"]
# Minimum and maximum co-occurrences counted per task, and the target number of tasks within those bounds.
_MIN_MEETINGS = 2**10
_MAX_MEETINGS = 2**25
_COUNTING_TASKS = 32


class PartitionLimits(NamedTuple):
    """Size limits that control how the work is partitioned. They do not affect results.

    Attributes:
        tile: A group with more members is considered large and is split into tiles of about this side length.
        giants: How many of the largest large groups are treated as hot, at most 64.
        groups_per_task: An item in more groups is salted while its partners are counted.
    """

    tile: int = 1024
    giants: int = 64
    groups_per_task: int = 16_384


DEFAULT_LIMITS = PartitionLimits()


class _JoinSide(NamedTuple):
    """Group memberships after each item has been excluded from its largest hot groups.

    Attributes:
        pairing: The remaining ``group, item`` rows, with a ``giant`` flag that marks hot groups.
        giants: For each item in a hot group, all of its hot groups as an array (``giants``, largest first)
            and as a bitmask (``bits``). None if no group is large.
        has_large_groups: Whether a group in ``pairing`` can exceed a tile.
    """

    pairing: DataFrame
    giants: DataFrame | None = None
    has_large_groups: bool = False


def pair_counts(
    members: DataFrame, min_shared: int, limits: PartitionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return ``item, other, shared`` for all pairs ``item < other`` that share at least ``min_shared`` groups."""
    side = _exclude_hot_groups(
        members, _find_hot_groups(members, limits), min_shared - 1, limits
    )
    pairs = _count_pairs(_item_sizes(members, min_shared), side, min_shared, limits)
    return pairs.select(
        least(*_PAIR_COLUMNS).alias("item"),
        greatest(*_PAIR_COLUMNS).alias("other"),
        "shared",
    )


def top_similar_items(
    members: DataFrame,
    min_shared: int,
    k: int,
    limits: PartitionLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return ``item, position, other, shared, similarity``: each item's top ``k`` by the Jaccard index of their groups.

    Only pairs that share at least ``min_shared`` groups are considered, and ties go to the smaller ``other``.
    """
    sizes = materialize(_item_sizes(members, min_shared), "item-sizes")
    hot_groups = _find_hot_groups(members, limits)
    side = _exclude_hot_groups(members, hot_groups, limits.giants, limits)

    def score_pairs(pairs_with_sizes: DataFrame) -> DataFrame:
        similarity = col("shared") / (col("size") + col("other_size") - col("shared"))
        return pairs_with_sizes.select(
            *_PAIR_COLUMNS, "shared", similarity.alias("similarity")
        )

    both_directions = array(
        struct(*_PAIR_COLUMNS),
        struct(col("other").alias("item"), col("item").alias("other")),
    )
    pairs = score_pairs(_count_pairs(sizes, side, min_shared, limits)).select(
        inline(both_directions), "shared", "similarity"
    )
    hot_pairs = None
    if len(hot_groups) >= min_shared:
        hot_items = side.giants.join(sizes, "item")
        smallest_first = {"size": asc, "item": asc}
        candidates = _top_in_hot_groups(
            side.giants, hot_items, min_shared, smallest_first, k, limits
        )
        hot_pairs = score_pairs(
            candidates.join(sizes, "item").join(
                sizes.toDF("other", "other_size"), "other"
            )
        )
    return _top_k_partners(pairs, hot_pairs, "similarity", k)


def top_successors(
    members: DataFrame,
    successors: DataFrame,
    min_shared: int,
    k: int,
    limits: PartitionLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return ``item, position, other, shared``: the top ``k`` co-occurring ``successors`` of each item in ``members``.

    Only pairs of different items that share at least ``min_shared`` groups are considered, and ties go to the
    smaller ``other``.
    """
    hot_groups = _find_hot_groups(members.unionByName(successors), limits)
    side, other_side = (
        _exclude_hot_groups(table, hot_groups, limits.giants, limits)
        for table in (members, successors)
    )
    items, others, join_keys = _tile_join_sides(
        side.pairing, other_side.pairing, side.has_large_groups, limits
    )
    cooccurrences = items.join(others, join_keys).filter(col("item") != col("other"))
    pairs = cooccurrences.groupBy(_PAIR_COLUMNS).agg(count("*").alias("shared"))
    if side.giants is not None:
        shared = (col("shared") + _count_shared_hot_groups()).alias("shared")
        pairs = _with_hot_groups(pairs, side, other_side, "left").select(
            *_PAIR_COLUMNS, shared
        )
    hot_pairs = None
    if len(hot_groups) >= min_shared:
        hot_pairs = _top_in_hot_groups(
            side.giants, other_side.giants, min_shared, {"item": asc}, k, limits
        )
    return _top_k_partners(
        pairs.filter(col("shared") >= min_shared), hot_pairs, "shared", k
    )


def pair_cooccurrences(
    members: DataFrame,
    min_shared: int,
    other_members: DataFrame | None = None,
    limits: PartitionLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return ``group, item, other`` for every co-occurrence of the pairs that share at least ``min_shared`` groups.

    Rarer pairs may appear too; callers aggregate and filter. Pairs are ``item < other`` within
    ``members``, or, given ``other_members``, any item of the first table with any of the second.
    """
    tables = [members] if other_members is None else [members, other_members]
    hot_groups = _find_hot_groups(reduce(DataFrame.unionByName, tables), limits)
    sides = [
        _exclude_hot_groups(table, hot_groups, min_shared - 1, limits)
        for table in tables
    ]
    side, other_side = sides[0], sides[-1]

    items, others, join_keys = _tile_join_sides(
        side.pairing, other_side.pairing, side.has_large_groups, limits
    )
    cooccurrences = items.join(others, join_keys)
    if other_members is None:
        cooccurrences = cooccurrences.filter(col("item") < col("other"))
    if side.giants is None:
        return cooccurrences.select("group", *_PAIR_COLUMNS)
    shared_hot_group = explode(array_intersect("giants", "other_giants")).alias("group")
    hot_cooccurrences = (
        _with_hot_groups(cooccurrences, side, other_side, "inner")
        .select(shared_hot_group, *_PAIR_COLUMNS)
        .distinct()
    )
    return (
        cooccurrences.filter(~col("giant"))
        .select("group", *_PAIR_COLUMNS)
        .unionByName(hot_cooccurrences)
    )


def partner_counts(
    members: DataFrame, limits: PartitionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return ``item, partners``: the number of distinct other items that each item shares a group with, if any.

    Partners in hot groups are counted from the sizes of their equivalence classes rather than enumerated.
    """
    side = _exclude_hot_groups(
        members, _find_hot_groups(members, limits), limits.giants, limits
    )
    items, others, join_keys = _tile_join_sides(
        side.pairing, side.pairing, side.has_large_groups, limits
    )
    pairs = (
        items.join(others, join_keys)
        .filter(col("item") != col("other"))
        .select(*_PAIR_COLUMNS)
        .distinct()
    )
    if side.giants is None:
        return pairs.groupBy("item").agg(count("*").alias("partners"))
    non_hot_counts = (
        _with_hot_groups(pairs, side, side, "left")
        .filter(_count_shared_hot_groups() == 0)
        .select("item", lit(1))
    )
    class_sizes = side.giants.groupBy(col("bits").alias("other_bits")).count()
    class_partners = (
        _class_pairs(side.giants, side.giants, 1, limits)
        .join(class_sizes, "other_bits")
        .groupBy("bits")
    )
    class_partners = materialize(
        class_partners.agg((F.sum("count") - 1).alias("partners")), "class-reach"
    )
    hot_counts = side.giants.join(class_partners, "bits").select("item", "partners")
    return (
        hot_counts.union(non_hot_counts)
        .groupBy("item")
        .agg(F.sum("partners").alias("partners"))
    )


def _item_sizes(members: DataFrame, min_shared: int) -> DataFrame:
    """Return ``item, size`` (its group count) for the items that belong to at least ``min_shared`` groups."""
    return _find_oversized_keys(members, "item", min_shared - 1)


def _count_pairs(
    sizes: DataFrame, side: _JoinSide, min_shared: int, limits: PartitionLimits
) -> DataFrame:
    """Return ``item, other, shared, size, other_size`` once per pair that co-occurs in ``side`` and reaches ``min_shared``.

    Most pairs co-occur only once and are discarded, so pairs are counted within each task by `count_cooccurrences`.
    Items are numbered by ``size``, their group count, and each pair is counted under its smaller item, which leaves
    little work for popular items.
    """
    if side.giants is None:
        sizes = sizes.withColumn("bits", lit(0).cast("long"))
    else:
        sizes = sizes.join(side.giants.select("item", "bits"), "item", "left").fillna(
            0, ["bits"]
        )
    numbered_items, (estimated_cooccurrences,) = run_concurrently(
        sizes.sparkSession,
        partial(number_rows, sizes, {"size": asc, "item": asc}, "number"),
        side.pairing.groupBy("group")
        .count()
        .agg(coalesce(F.sum(F.pow("count", 2) / 2), lit(1)))
        .first,
    )
    hot_count_bits = (
        0 if side.giants is None else min(min_shared, limits.giants).bit_length()
    )
    code = shiftleft("number", hot_count_bits) + least(
        bit_count("bits"), lit(min_shared)
    )
    encoded_items = numbered_items.select("item", code.alias("code"), "size", "bits")
    salted_code = when(col("size") > limits.groups_per_task, col("code"))
    max_code, min_salted_code = encoded_items.agg(
        coalesce(F.max("code"), lit(0)), F.min(salted_code)
    ).first()

    encoding = ItemEncoding(
        max_code.bit_length(), hot_count_bits, min_salted_code or max_code + 1
    )
    n_blocks = math.ceil(
        max(
            estimated_cooccurrences / _MAX_MEETINGS,
            min(estimated_cooccurrences / _MIN_MEETINGS, _COUNTING_TASKS),
        )
    )
    encoded_members = side.pairing.join(encoded_items, "item").select(
        "group", col("code").alias("item"), "giant"
    )
    salt = pmod(xxhash64("group"), lit(n_blocks)).alias("salt")
    groups = _member_lists(encoded_members, side.has_large_groups, limits).select(
        "items", "others", "giant", salt
    )
    counts = materialize(
        count_cooccurrences(groups, encoding, n_blocks, min_shared), "pairs"
    )
    if min_salted_code:
        is_salted = col("code") >= min_salted_code
        merged_counts = (
            counts.filter(is_salted)
            .groupBy("code", "other_code")
            .agg(F.sum("ordinary").alias("ordinary"))
        )
        counts = counts.filter(~is_salted).unionByName(merged_counts)
    others = encoded_items.toDF("other", "other_code", "other_size", "other_bits")
    pairs = counts.join(encoded_items, "code").join(others, "other_code")
    shared = (col("ordinary") + _count_shared_hot_groups()).alias("shared")
    return pairs.select(*_PAIR_COLUMNS, shared, "size", "other_size").filter(
        col("shared") >= min_shared
    )


def _member_lists(
    members: DataFrame, use_tiling: bool, limits: PartitionLimits
) -> DataFrame:
    """Return ``group, giant`` and the sorted ``items`` and ``others`` arrays for each tile."""

    def collect_sorted(df: DataFrame, group_keys: list[str], column: str) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            sort_array(collect_list(column)).alias(f"{column}s")
        )

    if not use_tiling:
        partitioned = members.filter(col("group").isNotNull()).repartition(
            get_shuffle_partitions(members.sparkSession), "group"
        )
        return collect_sorted(partitioned, ["group", "giant"], "item").withColumn(
            "others", col("items")
        )
    members = materialize(members, "pairing")
    items, others, join_keys = _tile_join_sides(members, members, use_tiling, limits)
    return collect_sorted(items, [*join_keys, "giant"], "item").join(
        collect_sorted(others, join_keys, "other"), join_keys
    )


def _count_shared_hot_groups() -> Column:
    return coalesce(bit_count(col("bits").bitwiseAND(col("other_bits"))), lit(0))


def _class_pairs(
    hot_items: DataFrame,
    other_hot_items: DataFrame,
    min_shared: int,
    limits: PartitionLimits,
) -> DataFrame:
    """Return ``bits, other_bits, shared`` for the equivalence classes that share at least ``min_shared`` hot groups.

    Each pair is emitted only for its first shared group, which avoids duplicates.
    """

    def explode_bitmasks(df: DataFrame) -> DataFrame:
        bit_positions = explode(sequence(lit(0), lit(limits.giants - 1))).alias("group")
        bitmasks = df.select(col("bits").alias("item")).distinct()
        return bitmasks.select(bit_positions, "item").filter(
            getbit("item", "group") == 1
        )

    items, others, join_keys = _tile_join_sides(
        explode_bitmasks(hot_items), explode_bitmasks(other_hot_items), True, limits
    )
    pairs = (
        items.join(others, join_keys)
        .filter("item & other & ~shiftleft(-1L, group) = 0")
        .select(*_PAIR_COLUMNS)
    )
    return (
        pairs.toDF("bits", "other_bits")
        .withColumn("shared", _count_shared_hot_groups())
        .filter(col("shared") >= min_shared)
    )


def _top_in_hot_groups(
    hot_items: DataFrame,
    other_hot_items: DataFrame,
    min_shared: int,
    order: SortOrder,
    k: int,
    limits: PartitionLimits,
) -> DataFrame:
    """Return ``item, other, shared`` from hot groups only: at least the top ``k`` others by ``order`` per item and count."""
    others = other_hot_items.select(col("bits").alias("other_bits"), *order)
    top_per_class = top_k_per_group(others, ["other_bits"], order, k + 1)
    candidates = _class_pairs(hot_items, other_hot_items, min_shared, limits).join(
        top_per_class, "other_bits"
    )
    top_candidates = top_k_per_group(
        candidates, ["bits", "shared"], order, k + 1
    ).withColumnRenamed("item", "other")
    pairs = hot_items.join(
        materialize(top_candidates, "class-partners"), "bits"
    ).filter(col("item") != col("other"))
    return pairs.select(*_PAIR_COLUMNS, col("shared").cast("long"))


def _top_k_partners(
    pairs: DataFrame, hot_pairs: DataFrame | None, metric: str, k: int
) -> DataFrame:
    """Return each item's top ``k`` partners by ``metric``. A pair in both inputs has its full counts in ``pairs``."""
    order = {metric: desc, "other": asc}
    metric_columns = [name for name in pairs.columns if name not in _PAIR_COLUMNS]
    if hot_pairs is not None:
        candidates = (
            top_k_per_group(pairs, ["item"], order, k)
            .drop("position")
            .unionByName(hot_pairs)
        )
        pairs = candidates.groupBy(_PAIR_COLUMNS).agg(
            *[F.max(name).alias(name) for name in metric_columns]
        )
    return top_k_per_group(pairs, ["item"], order, k).select(
        "item", "position", "other", *metric_columns
    )


def _find_oversized_keys(members: DataFrame, column: str, limit: int) -> DataFrame:
    return (
        members.groupBy(column)
        .agg(count("*").alias("size"))
        .filter(col("size") > limit)
    )


def _find_hot_groups(members: DataFrame, limits: PartitionLimits) -> pa.Table:
    """Collect ``group, size, place`` (zero-based rank) for the ``limits.giants`` largest groups that exceed a tile."""
    largest = (
        _find_oversized_keys(members, "group", limits.tile)
        .orderBy(desc("size"), "group")
        .limit(limits.giants)
        .toArrow()
    )
    return largest.append_column("place", pa.array(range(len(largest)), pa.int32()))


def _exclude_hot_groups(
    members: DataFrame, hot_groups: pa.Table, n_excluded: int, limits: PartitionLimits
) -> _JoinSide:
    """Exclude each item from its ``n_excluded`` largest hot groups."""
    if len(hot_groups) == 0:
        return _JoinSide(members.withColumn("giant", lit(False)))
    schema = (
        StructType([members.schema["group"]])
        .add("size", "long")
        .add("place", "integer")
    )
    hot_groups_df = broadcast(members.sparkSession.createDataFrame(hot_groups, schema))
    per_item = members.join(hot_groups_df, "group").groupBy("item")
    hot_items = per_item.agg(
        sort_array(collect_list(struct("place", "group")))["group"].alias("giants"),
        bit_or(expr("shiftleft(1L, place)")).alias("bits"),
    )
    hot_items = materialize(hot_items, "giants")
    remaining_hot_members = hot_items.select(
        explode(F.slice("giants", n_excluded + 1, limits.giants)).alias("group"), "item"
    )
    non_hot_members = members.join(hot_groups_df, "group", "left_anti")
    remaining_members = non_hot_members.withColumn("giant", lit(False)).unionByName(
        remaining_hot_members.withColumn("giant", lit(True))
    )
    return _JoinSide(
        remaining_members,
        hot_items,
        has_large_groups=len(hot_groups) >= min(n_excluded + 1, limits.giants),
    )


def _tile_join_sides(
    items: DataFrame, others: DataFrame, use_tiling: bool, limits: PartitionLimits
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a within-group join and the join keys. Each pair in a group falls in exactly one tile."""
    others = others.select("group", col("item").alias("other"))
    if not use_tiling:
        return items, others, ["group"]

    def count_bands(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("group").agg(ceil(count("*") / limits.tile).alias(output_col))

    grids = count_bands(items, "item_bands").join(
        count_bands(others, "other_bands"), "group"
    )
    grids = materialize(
        grids.filter(greatest("item_bands", "other_bands") > 1), "grids"
    )
    join_keys = ["group", "item_band", "other_band"]

    def replicate_to_tiles(
        df: DataFrame, column: str, opposite_column: str
    ) -> DataFrame:
        with_grid = df.join(grids, "group", "left").fillna(
            1, ["item_bands", "other_bands"]
        )
        return with_grid.select(
            *df.columns,
            pmod(xxhash64(column), col(f"{column}_bands")).alias(f"{column}_band"),
            explode(sequence(lit(0), col(f"{opposite_column}_bands") - 1)).alias(
                f"{opposite_column}_band"
            ),
        ).repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    return (
        replicate_to_tiles(items, "item", "other"),
        replicate_to_tiles(others, "other", "item"),
        join_keys,
    )


def _with_hot_groups(
    pairs: DataFrame, side: _JoinSide, other_side: _JoinSide, how: str
) -> DataFrame:
    """Add the hot groups of ``item`` as ``giants, bits`` and those of ``other`` as ``other_giants, other_bits``."""
    others = other_side.giants.select("item", "giants", "bits").toDF(
        "other", "other_giants", "other_bits"
    )
    return pairs.join(side.giants, "item", how).join(others, "other", how)
