"""High-cardinality aggregations by owner (the partition key, e.g. customer) and a secondary key (e.g. actor).

Nearly every row is its own group, so map-side aggregation uses memory without reducing the shuffle. Instead, rows
are repartitioned by owner with their arrays intact, then exploded and aggregated. The partition count scales with
the data volume. Each owner's groups end up co-located, so a downstream ranking can prune them before it shuffles.

Counts, distinct pairs, top-key candidates and semi joins need only a few numeric columns, so they use a packed
shuffle. Their results are materialized as scratch tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from reelreach.operators.packs import shuffle_packed
from reelreach.session import narrow_rows, get_shuffle_partitions
from reelreach.sources.scratch import materialize

# These only tune partitioning and batching; they do not affect results.
_ENTRIES_PER_TASK = 2**21
_PACKED_ENTRIES_PER_TASK = 2**22
_MAX_HOT_KEYS = 1024
_JOINED_ROWS_AT_ONCE = 2**15


class KeyPartitioner:
    """Skew-aware partitioning by owner, sized for ``rows`` with about ``entries_per_row`` entries each.

    Hot owners, which would take up a large share of a partition, are also salted by key. Null is a valid owner and key.
    ``more_entries`` counts entries from other tables. ``rows`` is scanned once to detect hot owners, so it should
    be materialized.
    """

    def __init__(
        self,
        rows: DataFrame,
        owner: str,
        entries_per_row: float = 1,
        more_entries: int = 0,
    ) -> None:
        spark = rows.sparkSession
        top_owners = expr(f"approx_top_k(`{owner}`, {_MAX_HOT_KEYS})")
        num_rows, num_non_null, owner_sizes = rows.agg(
            count("*"), count(owner), top_owners
        ).first()
        num_entries = num_rows * entries_per_row + more_entries
        shuffle_partitions = get_shuffle_partitions(spark)
        self._owner = owner
        self._tasks = max(
            shuffle_partitions, math.ceil(num_entries / _ENTRIES_PER_TASK)
        )
        parallelism = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        self._packed_tasks = max(
            parallelism, math.ceil(num_entries / _PACKED_ENTRIES_PER_TASK)
        )
        owner_sizes = {**dict(owner_sizes or []), None: num_rows - num_non_null}
        hot_owners = [
            owner_id
            for owner_id, size in owner_sizes.items()
            if 4 * size * self._tasks > num_rows
        ]
        is_hot = col(owner).isin(
            [owner_id for owner_id in hot_owners if owner_id is not None]
        )
        self._is_busy = when(col(owner).isNull(), None in hot_owners).otherwise(is_hot)

    def aggregate_lists(
        self, rows: DataFrame, arrays: Sequence[str], *aggs: Column
    ) -> DataFrame:
        """Aggregate by owner and key over ``arrays``: equal-length array columns, the first of which holds the keys."""
        salted = rows.select(
            "*",
            posexplode_outer(when(self._is_busy, col(arrays[0]))).alias(
                "_place", "_lane"
            ),
        )
        salted = salted.withColumns(
            {
                name: coalesce(F.slice(name, col("_place") + 1, 1), name)
                for name in arrays
            }
        )
        other_cols = [name for name in rows.columns if name not in arrays]
        partitioned = salted.drop("_place").repartition(
            self._tasks, self._owner, "_lane"
        )
        exploded = partitioned.select(*other_cols, "_lane", inline(arrays_zip(*arrays)))
        return (
            exploded.groupBy(self._owner, arrays[0], "_lane").agg(*aggs).drop("_lane")
        )

    def counts(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Return the row ``count`` per owner and ``keys``.

        The keys should have low cardinality so that hot owners benefit from map-side aggregation.
        """
        group_cols = [self._owner, *keys]

        def count_rows(chunk: pa.Table) -> pa.Table:
            return _aggregate_by_keys(chunk, group_cols, count=([], "count_all"))

        hot = rows.filter(self._is_busy).groupBy(group_cols).count()
        return self._summarise(
            rows.filter(~self._is_busy).select(group_cols),
            lit(0),
            count_rows,
            hot.schema,
            hot,
        )

    def distinct(self, rows: DataFrame, key: str, *labels: str) -> DataFrame:
        """Return the distinct combinations of owner, ``key`` and ``labels``."""
        columns = [self._owner, key, *labels]
        pairs = rows.select(columns)
        return self._summarise(
            pairs,
            col(key),
            lambda chunk: _aggregate_by_keys(chunk, columns),
            pairs.schema,
        )

    def distinct_counts(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the ``count`` of distinct non-null keys per owner."""
        owner = self._owner
        pairs = rows.select(self._owner, key)

        def count_distinct(chunk: pa.Table) -> pa.Table:
            return _aggregate_by_keys(chunk, [owner], count=(key, "count_distinct"))

        partial_counts = self._summarise(
            pairs, col(key), count_distinct, pairs.groupBy(owner).count().schema
        )
        return partial_counts.groupBy(owner).agg(F.sum("count").alias("count"))

    def with_several(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the `distinct` pairs for owners with multiple keys. Hot owners are always included."""
        owner = self._owner

        def filter_multi_key_owners(chunk: pa.Table) -> pa.Table:
            pairs = _aggregate_by_keys(chunk, chunk.column_names)
            owner_codes = _encode_keys(pairs[owner])
            return pairs.filter(
                (np.bincount(owner_codes)[owner_codes] > 1) | pairs["_busy"].to_numpy()
            )

        flagged = rows.select(owner, key, self._is_busy.alias("_busy"))
        return self._summarise(
            flagged, col(key), filter_multi_key_owners, flagged.drop("_busy").schema
        )

    def matches(self, candidates: DataFrame, rows: DataFrame, key: str) -> DataFrame:
        """Semi-join ``candidates`` with ``rows`` on owner and ``key``. Nulls never match."""
        join_keys = [self._owner, key]

        def semi_join(chunk: pa.Table) -> pa.Table:
            left = chunk.filter(chunk["_wanted"])
            right = chunk.select(join_keys).filter(pc.invert(chunk["_wanted"]))
            return left.join(right, join_keys, join_type="left semi", use_threads=False)

        combined = rows.select(*join_keys, lit(False).alias("_wanted"))
        combined = combined.unionByName(
            candidates.withColumn("_wanted", lit(True)), allowMissingColumns=True
        )
        return self._summarise(
            combined.dropna(subset=join_keys), col(key), semi_join, candidates.schema
        )

    def contenders(
        self, rows: DataFrame, key: str, time_col: str, list_others: bool = False
    ) -> DataFrame:
        """Return candidates for each owner's top key, ranked by count and then by latest time.

        The result has the owner, ``key``, ``count`` and ``latest`` columns. ``key`` may be a scalar or array column.
        All ties are kept, and a hot owner has candidates from several partitions. With ``list_others``, every
        other owner-key pair yields a row in which only the key is populated.

        Hot owners are pre-aggregated before the shuffle so that even their most frequent key cannot overload a task.
        """
        owner = self._owner
        rows = rows.select(self._owner, key, time_col)
        salt = col(key)
        is_array = isinstance(rows.schema[key].dataType, ArrayType)
        if is_array:
            salted = rows.select(
                "*",
                posexplode_outer(when(self._is_busy, col(key))).alias(
                    "_place", "_lane"
                ),
            )
            keys = when(col("_place").isNull(), col(key)).otherwise(array("_lane"))
            rows = salted.select(owner, keys.alias(key), time_col)
            salt = get(key, 0)

        def combine_hot(chunk: pa.Table) -> pa.Table:
            hot = chunk.filter(chunk["_busy"])
            cold = chunk.filter(pc.invert(chunk["_busy"])).drop_columns("_busy")
            cold = cold.append_column("count", pa.array(np.ones(len(cold), np.int32)))
            entries = hot.append_column(
                "_key", pc.list_flatten(hot[key]) if is_array else hot[key]
            )
            entries = entries.append_column("_row", pa.array(np.arange(len(hot))))
            aggs = {
                "_row": ("_row", "min"),
                time_col: (time_col, "max"),
                "count": ([], "count_all"),
            }
            key_stats = _aggregate_by_keys(entries, [owner, "_key", "_task"], **aggs)
            key_stats = key_stats.append_column(key, hot[key].take(key_stats["_row"]))
            return pa.concat_tables(
                [cold, key_stats.select(cold.column_names).cast(cold.schema)]
            )

        def get_top(chunk: pa.Table) -> pa.Table:
            if is_array:
                entries = chunk.drop_columns(key).take(
                    pc.list_parent_indices(chunk[key])
                )
                chunk = entries.append_column(key, pc.list_flatten(chunk[key]))
            key_stats = _aggregate_by_keys(
                chunk, [owner, key], count=("count", "sum"), latest=(time_col, "max")
            )
            is_top = _is_top_per_key(
                key_stats[owner], key_stats["count"], key_stats["latest"]
            )
            other_keys = (
                [key_stats.select([key]).filter(~is_top)] if list_others else []
            )
            return pa.concat_tables(
                [key_stats.filter(is_top), *other_keys], promote_options="default"
            )

        output = rows.select(
            owner,
            salt.alias(key),
            lit(0).cast("long").alias("count"),
            col(time_col).alias("latest"),
        )
        return self._summarise(
            rows.withColumn("_busy", self._is_busy),
            salt,
            get_top,
            output.schema,
            combine=combine_hot,
        )

    def look_up(
        self, rows: DataFrame, table: DataFrame, up_to: tuple[str, str] | None = None
    ) -> DataFrame:
        """Left-join ``rows`` with the lookup ``table`` on owner.

        The result is not materialized and is best evaluated under `narrow_rows`. A hot owner's rows are salted
        across all partitions, and its lookup rows are replicated to each one. ``up_to`` names a rank column in
        ``table`` and a limit column in ``rows``, both positive ints; ranks beyond the limit do not match.
        """
        owner = self._owner
        left_cols = rows.columns
        right_cols = table.drop(self._owner).columns

        def join(chunk: pa.Table) -> Iterator[pa.Table]:
            owner_codes = _encode_keys(chunk[owner])
            is_lookup = chunk["_in_table"].to_numpy()
            left_idx = np.flatnonzero(~is_lookup)
            right_idx = np.flatnonzero(is_lookup)
            sizes = np.bincount(owner_codes[right_idx], minlength=owner_codes[-1] + 1)
            match_counts = sizes[owner_codes[left_idx]]
            match_ends = np.cumsum(sizes)[owner_codes[left_idx]]
            if up_to:
                offsets = owner_codes.astype(np.int64) << 32
                ranks = offsets[right_idx] + chunk[up_to[0]].take(right_idx).to_numpy()
                limits = offsets[left_idx] + chunk[up_to[1]].take(left_idx).to_numpy()
                rank_order = np.argsort(ranks)
                stop = np.searchsorted(ranks[rank_order], limits, side="right")
                right_idx = right_idx[rank_order]
                match_counts = match_counts - (match_ends - stop)
                match_ends = stop
            ends = np.cumsum(np.maximum(match_counts, 1))
            left = chunk.select(left_cols)
            right = chunk.select(right_cols).take(right_idx)
            total = ends.max(initial=0)
            for start in range(0, total, _JOINED_ROWS_AT_ONCE):
                output_idx = np.arange(start, min(start + _JOINED_ROWS_AT_ONCE, total))
                row = np.searchsorted(ends, output_idx, side="right")
                matched = right.take(
                    pa.array(
                        match_ends[row] - ends[row] + output_idx,
                        mask=match_counts[row] == 0,
                    )
                )
                yield pa.table(
                    [*left.take(left_idx[row]).columns, *matched.columns],
                    [*left_cols, *right_cols],
                )

        all_partitions = sequence(lit(0), lit(self._packed_tasks - 1))
        targets = when(self._is_busy, all_partitions).otherwise(
            array(self._task(lit(0)))
        )
        probe = rows.withColumns(
            {"_in_table": lit(False), "_task": self._task(xxhash64(*left_cols))}
        )
        lookup = (
            table.dropna(subset=owner)
            .withColumn("_task", explode(targets))
            .withColumn("_in_table", lit(True))
        )
        df = probe.unionByName(lookup, allowMissingColumns=True)
        df = df.select(owner, *df.drop(owner).columns)
        return shuffle_packed(
            df,
            col("_task"),
            self._packed_tasks,
            join,
            df.select(*left_cols, *right_cols).schema,
        )

    def _task(self, salt: Column) -> Column:
        return pmod(
            xxhash64(self._owner, when(self._is_busy, salt)), lit(self._packed_tasks)
        )

    def _summarise(
        self,
        rows: DataFrame,
        salt: Column,
        func: Callable[[pa.Table], pa.Table],
        schema: StructType,
        *extra_results: DataFrame,
        combine: Callable[[pa.Table], pa.Table] | None = None,
    ) -> DataFrame:
        result = shuffle_packed(
            rows,
            self._task(salt),
            self._packed_tasks,
            lambda chunk: [func(chunk)],
            schema,
            combine,
        )
        with narrow_rows(rows.sparkSession):
            return materialize(
                reduce(DataFrame.union, extra_results, result), f"per-{self._owner}"
            )


def _aggregate_by_keys(table: pa.Table, keys: Sequence[str], **aggs: tuple) -> pa.Table:
    return (
        table.group_by(keys, use_threads=False)
        .aggregate(list(aggs.values()))
        .rename_columns([*keys, *aggs])
    )


def _encode_keys(owners: pa.ChunkedArray) -> np.ndarray:
    return pc.dictionary_encode(
        owners.combine_chunks(), null_encoding="encode"
    ).indices.to_numpy()


def _is_top_per_key(owners: pa.ChunkedArray, *measures: pa.ChunkedArray) -> np.ndarray:
    """Return a mask of each owner's top-ranked rows, ordered by ``measures`` descending with nulls last."""
    owner_codes = _encode_keys(owners)
    is_top = np.ones(len(owners), bool)
    int64_min = np.iinfo(np.int64).min
    for measure in measures:
        values = (
            measure.cast(f"int{measure.type.bit_width}")
            .cast("int64")
            .fill_null(int64_min)
            .to_numpy()
        )
        max_values = np.full(len(owners), int64_min)
        np.maximum.at(max_values, owner_codes[is_top], values[is_top])
        is_top &= values == max_values[owner_codes]
    return is_top
