"""Test that infrequent pairs are pruned in the task that counts them."""

from __future__ import annotations

from reelreach.operators.cooccurrence import PartitionLimits, pair_counts
from reelreach.sources import files
from tests.volumes import count_shuffled_rows


def test_infrequent_pairs_are_not_shuffled_for_large_group_lookup(spark, monkeypatch):
    groups = [
        range(1200),
        *[range(start, start + 300) for start in range(0, 1200, 300)],
        [1, 2],
    ]
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    original_writer = files.parquet_writer
    shuffled_row_counts = []

    def parquet_writer_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_writer(df)

    monkeypatch.setattr(files, "parquet_writer", parquet_writer_spy)
    pairs_df = pair_counts(
        spark.createDataFrame(rows, "group long, item long"),
        3,
        PartitionLimits(tile=500),
    )
    assert count_shuffled_rows(pairs_df) + sum(shuffled_row_counts) < 20 * len(rows)
    assert pairs_df.collect() == [(1, 2, 3)]
