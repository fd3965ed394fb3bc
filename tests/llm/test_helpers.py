"""Tests for word hashing, prefix sums and tiling against naive reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from reelreach.llm import arrays, frames
from reelreach.llm.frames import with_prefix_sum
from reelreach.llm.tiles import find_local_roots, map_tiles, get_tile_sides
from reelreach.session import session_settings
from tests.comparing import sorted_rows


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"A", b"\0", b" ", b"\n", b"abcdefgh", b"\xc3\x89"])
        ),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(fragment_lists):
    texts = [b"".join(fragments) for fragments in fragment_lists]
    words = arrays.split_words(
        texts, arrays.build_translation_table(arrays.WHITE_SPACE, lower_case=True)
    )
    expected = [word for text in texts for word in text.lower().split()]
    hashes = arrays.hash_words(words).tolist()
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_chunking_does_not_split_texts():
    chunks = list(
        arrays.iter_chunks(pa.array(["abc", None, "x" * 50, "", "é"]), limit=5)
    )
    assert chunks == [
        (slice(0, 2), [b"abc", b""]),
        (slice(2, 3), [b"x" * 50]),
        (slice(3, 5), [b"", "é".encode()]),
    ]


@pytest.mark.parametrize(
    "max_tied_rows", [1000, 5], ids=["whole ties", "ties in blocks"]
)
def test_prefix_sum_handles_skewed_groups_and_ties(spark, monkeypatch, max_tied_rows):
    monkeypatch.setattr(frames, "_MAX_TIED_ROWS", max_tied_rows)
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), rng.choice([None, *range(300)]))
        for _ in range(2000)
    ]
    df = spark.createDataFrame(rows, "team string, turn int")
    result_df = with_prefix_sum(
        df, "before", coalesce("turn", lit(7)), col("team"), [col("turn")]
    )
    running_totals = Counter()
    actual = sorted_rows(result_df)
    for team, turn, prefix_sum in actual:
        assert prefix_sum == running_totals[team]
        running_totals[team] += 7 if turn is None else turn
    assert len(actual) == len(rows)


def test_prefix_sum_distributes_tied_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "_MAX_TIED_ROWS", 50)
    df = spark.range(6000).select(
        lit(None).cast("string").alias("team"), lit(1).alias("turn")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_prefix_sum(df, "before", lit(1), col("team"), [col("turn")])
        row_numbers, partition_ids = zip(
            *sorted_rows(numbered_df.select("before", spark_partition_id())),
            strict=True,
        )
    assert list(row_numbers) == list(range(6000))
    assert max(Counter(partition_ids).values()) < 2400


@pytest.mark.parametrize("part_weight", [8, 1], ids=["full parts", "some empty parts"])
def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(spark, part_weight):
    members = [
        (cell, 100 * cell + n, n % 3 == 0, 1, cell == 0)
        for cell in (0, 1)
        for n in range(90)
    ]

    def list_pairs(tile: pa.Table) -> pa.Table:
        left, right, pair_mask = get_tile_sides(tile)
        left_idx, right_idx = np.nonzero(pair_mask)
        a = tile["node"].to_numpy()[left[left_idx]]
        b = tile["node"].to_numpy()[right[right_idx]]
        return pa.table(
            {
                "a": np.minimum(a, b),
                "b": np.maximum(a, b),
                "size": np.full(len(a), len(tile)),
            }
        )

    members_df = spark.createDataFrame(
        members, "cell long, node long, guest boolean, weight long, among_hosts boolean"
    )
    actual = sorted_rows(
        map_tiles(
            members_df,
            members_df.select("node"),
            part_weight,
            list_pairs,
            "a long, b long, size long",
        )
    )
    expected = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[2] != b[2] or a[4] and not a[2])
    ]
    assert [row[:2] for row in actual] == expected
    assert max(row[2] for row in actual) < 32


def test_find_local_roots_resolves_transitive_links():
    nodes = np.random.default_rng(0).permutation(200)
    left = np.delete(np.arange(199), 99)
    assert (
        find_local_roots(nodes, left, left + 1).tolist()
        == [nodes[:100].min()] * 100 + [nodes[100:].min()] * 100
    )
