"""Streaming sinks that update a stored table with exactly-once semantics across restarts."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelreach.operators.joins import join_null_safe
from reelreach.session import session_settings
from reelreach.sources import files
from reelreach.sources.merged_table import MergedTable
from reelreach.sources.scratch import materialize, release_materialized

# Late rows are always accepted, so state is never evicted. Keep it on disk and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A batch this large relative to the history affects most of it, so filtering by group would only add a shuffle.
_LARGE_BATCH_FRACTION = 0.125


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a function that reads its output table."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, every: str | None = None, settings: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint with a trigger interval such as ``"1 minute"``, or ``availableNow`` if omitted.

        ``settings`` apply to this query unless they are already set on the session.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_settings(self.spark, {**STATE_STORE_SETTINGS, **(settings or {})}):
            return self.writer.trigger(**trigger).start()

    def catch_up(self, settings: Mapping[str, str] | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(settings=settings).awaitTermination()


def append_to(stream_df: DataFrame, target: str) -> LiveTable:
    """Append a stream to ``<target>/table``. The file sink's metadata log hides files from uncommitted batches."""
    spark = stream_df.sparkSession
    path = f"{target}/table"
    writer = stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{target}/checkpoint"
    )
    return LiveTable(
        spark, writer, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def merge_into(
    stream_df: DataFrame,
    target: str,
    combine: Callable[[DataFrame], DataFrame],
    condense: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> LiveTable:
    """Apply ``condense`` to each micro-batch and merge the result into the `MergedTable` at ``<target>/table``."""
    table = MergedTable(stream_df.sparkSession, f"{target}/table", combine)
    return _build_foreach_batch_sink(
        stream_df,
        target,
        table,
        lambda batch_df, batch_id: table.merge(condense(batch_df), batch_id),
    )


def maintain_top_n(
    stream_df: DataFrame,
    target: str,
    tally: Callable[[DataFrame], DataFrame],
    measures: Mapping[str, Callable[[str], Column]],
    leaders: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> LiveTable:
    """Maintain running aggregates in ``<target>/tallies`` and their top N (``leaders``) in ``<target>/table``.

    ``tally`` reduces a batch to one row per ``key``, and ``measures`` maps the other columns to aggregate functions.
    Measures never decrease, so the new top N is a subset of the stored top N and the keys updated by the batch.

    Aggregates are stored in a table rather than the state store: Spark does not split skewed joins in a stateful
    stream, whereas here each micro-batch runs as a regular job with adaptive query execution.
    """

    def merge_aggregates(agg_df: DataFrame) -> DataFrame:
        return agg_df.groupBy(*key).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in measures.items()]
        )

    def merge_top_n(agg_df: DataFrame) -> DataFrame:
        return leaders(
            agg_df.groupBy(*key).agg(*[F.max(name).alias(name) for name in measures])
        )

    agg_table = MergedTable(
        stream_df.sparkSession, f"{target}/tallies", merge_aggregates
    )
    top_n_table = MergedTable(stream_df.sparkSession, f"{target}/table", merge_top_n)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_agg_df = materialize(tally(batch_df), "tallies")
        agg_table.merge(batch_agg_df, batch_id)
        top_n_table.merge(
            leaders(agg_table.look_up(batch_agg_df.select(*key))), batch_id
        )
        release_materialized(batch_agg_df)

    return _build_foreach_batch_sink(stream_df, target, top_n_table, process_batch)


def recompute_top_n(
    stream_df: DataFrame,
    target: str,
    facts: Callable[[DataFrame], DataFrame],
    tally: Callable[[DataFrame], DataFrame],
    leaders: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    measures: Sequence[str],
) -> LiveTable:
    """Recompute the top N from history. Use instead of `maintain_top_n` when aggregate rows far outnumber facts.

    Each batch's ``facts`` are appended to ``<target>/history``. The affected groups, identified by the first column
    of ``key``, are then re-aggregated from their full history, and only their top N (``leaders``) are stored.
    """
    spark, group_col = stream_df.sparkSession, key[0]
    if files.exists(spark, f"{target}/tallies"):
        raise ValueError(
            f"{target} holds tallies and no history; start this live table in a new folder"
        )

    def merge_top_n(agg_df: DataFrame) -> DataFrame:
        return leaders(
            agg_df.groupBy(*key).agg(*[F.max(name).alias(name) for name in measures])
        )

    history_table = MergedTable(
        spark,
        f"{target}/history",
        lambda df: df,
        small_bytes=0,
        max_change_share=math.inf,
    )
    top_n_table = MergedTable(spark, f"{target}/table", merge_top_n)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.merge(facts(batch_df), batch_id)
        history_df = history_table.read()
        if batch_df.count() >= _LARGE_BATCH_FRACTION * history_df.count():
            top_n_table.merge(leaders(tally(history_df)), batch_id)
        else:
            affected_keys_df = materialize(
                batch_df.select(group_col).distinct(), "owners"
            )
            top_n_table.merge(
                leaders(
                    tally(join_null_safe(history_df, affected_keys_df, [group_col]))
                ),
                batch_id,
            )
            release_materialized(affected_keys_df)

    return _build_foreach_batch_sink(stream_df, target, top_n_table, process_batch)


def _build_foreach_batch_sink(
    stream_df: DataFrame,
    target: str,
    table: MergedTable,
    process_batch: Callable[[DataFrame, int], object],
) -> LiveTable:
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{target}/checkpoint"
    ).foreachBatch(process_batch)
    return LiveTable(stream_df.sparkSession, writer, table.read)
