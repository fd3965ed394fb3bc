"""Tests for the CLI, run in-process with the test Spark session."""

from __future__ import annotations

from datetime import datetime

import pytest

from reelreach.cli import main
from reelreach.jobs import JOBS
from tests import shops
from tests.comparing import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*arguments, **options):
    flags = [
        token
        for name, value in options.items()
        for token in (f"--{name.replace('_', '-')}", str(value))
    ]
    return main([*arguments, *flags])


def test_list_prints_all_jobs(capsys):
    assert run_cli("list") == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_rebuild_preview_and_stream_conversions(spark, corner_shop, tmp_path, capsys):
    campaign_dir = tmp_path / "campaign"
    feed_dir = tmp_path / "feed"
    stream_dir = tmp_path / "live"
    assert (
        run_cli(
            "rebuild",
            source=corner_shop,
            target=campaign_dir,
            run_id="june",
            shop_name="Reel Deal",
        )
        == 0
    )
    assert run_cli("preview", "final_output", target=campaign_dir, rows=1) == 0
    assert "Pia Grove" in capsys.readouterr().out

    feed_dir.mkdir()
    shops.write_table(
        feed_dir / "first.parquet",
        "rental",
        shops.make_rental_rows((5, 106, datetime(2025, 6, 2))),
    )
    options = {"source": corner_shop, "feed": feed_dir, "target": stream_dir}
    assert run_cli("stream", "offer_conversions", **options) == 1
    assert (
        run_cli(
            "stream",
            "offer_conversions",
            campaign=campaign_dir,
            campaign_date="2025-06-01",
            **options,
        )
        == 0
    )
    assert spark.read.parquet(f"{stream_dir}/table/snapshot=0").drop(
        "converted_at"
    ).collect() == [(5, 6, "actor")]


def test_run_writes_job_output(spark, corner_shop, tmp_path):
    assert (
        run_cli("run", "genre_average", source=corner_shop, output=tmp_path / "out")
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), "genre_average", corner_shop
    )


def test_load_maintains_three_tables(corner_shop, tmp_path):
    assert (
        run_cli(
            "load",
            source=corner_shop,
            target=tmp_path,
            batch=f"{corner_shop}/rental.parquet",
            batch_id=0,
        )
        == 0
    )
    assert {table_dir.name for table_dir in tmp_path.iterdir()} == {
        "current_rentals",
        "genre_counts",
        "movie_table_by_month",
    }


def test_missing_source_exits_with_error_message(tmp_path, capsys):
    assert (
        run_cli(
            "rebuild",
            source=tmp_path / "nowhere",
            target=tmp_path / "campaign",
            run_id="june",
        )
        == 1
    )
    assert "table rental is missing" in capsys.readouterr().err
