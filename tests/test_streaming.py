"""Test failure recovery and late-data handling in streaming tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from reelreach.sources.shop import Shop
from reelreach.streaming import tables
from reelreach.streaming.feed import read_rental_stream
from reelreach.streaming.sinks import STATE_STORE_SETTINGS
from tests import shops
from tests.comparing import assert_matches_sql, sorted_rows


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def write_feed_file(feed_dir, rows):
    """Stage a rental file outside the feed directory, then move it in, since feed files must appear atomically."""
    staging_path = feed_dir.parent / f"delivery-{len(list(feed_dir.iterdir()))}.parquet"
    shops.write_table(staging_path, "rental", rows)
    staging_path.rename(feed_dir / staging_path.name)


def shuffled_halves():
    rows = shops.make_messy_tables(seed=1)["rental"]
    random.Random(0).shuffle(rows)
    return rows[::2], rows[1::2]


@pytest.mark.parametrize(
    ("live_table", "statement"),
    [
        (tables.movie_table, "movie_table"),
        (tables.distinct_rentals, "stream_rental_dedup"),
    ],
)
def test_replaying_uncommitted_batch_does_not_append_duplicates(
    spark, messy_shop, feed, tmp_path, live_table, statement
):
    table = live_table(
        read_rental_stream(Shop(spark, messy_shop), str(feed)), str(tmp_path / "live")
    )
    first_batch, second_batch = shuffled_halves()
    write_feed_file(feed, first_batch)
    table.catch_up()
    for commit_file in (tmp_path / "live/checkpoint/commits").iterdir():
        commit_file.unlink()
    write_feed_file(feed, second_batch)
    table.catch_up()
    assert_matches_sql(table.read(), statement, messy_shop)


def test_running_stream_updates_table_after_each_input_file(
    spark, corner_shop, feed, tmp_path
):
    table = tables.top_category(
        read_rental_stream(Shop(spark, corner_shop), str(feed)), str(tmp_path / "live")
    )
    query = table.start(every="100 milliseconds")
    try:
        write_feed_file(feed, shops.make_rental_rows((1, 101, None)))
        query.processAllAvailable()
        assert sorted_rows(table.read()) == [(1, "Classics", 1, 1)]
        write_feed_file(feed, shops.make_rental_rows((1, 108, None), (1, 108, None)))
        query.processAllAvailable()
        assert sorted_rows(table.read()) == [(1, "Comedy", 2, 2), (1, "Sports", 2, 1)]
    finally:
        query.stop()


def test_late_rental_merges_two_activity_sessions(spark, empty_shop, feed, tmp_path):
    start = datetime(2025, 3, 1)
    gap = timedelta(days=30)
    after_gap = start + 3 * gap + timedelta(microseconds=1)
    table = tables.activity_spells(
        read_rental_stream(Shop(spark, empty_shop), str(feed)), str(tmp_path / "live")
    )

    write_feed_file(
        feed,
        shops.make_rental_rows(
            (1, None, start), (1, None, start + 2 * gap), (1, None, after_gap)
        ),
    )
    table.catch_up()
    assert table.read().count() == 3
    write_feed_file(feed, shops.make_rental_rows((1, None, start + gap)))
    table.catch_up()
    assert sorted_rows(table.read()) == [
        (1, start, start + 2 * gap, 3),
        (1, after_gap, after_gap, 1),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_top_actors_does_not_resume_from_counts_without_history(
    spark, empty_shop, feed, tmp_path
):
    (tmp_path / "live/tallies").mkdir(parents=True)
    with pytest.raises(ValueError, match="new folder"):
        tables.top_actors(
            read_rental_stream(Shop(spark, empty_shop), str(feed)),
            str(tmp_path / "live"),
        )
