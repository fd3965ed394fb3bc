"""Test that incremental jobs are idempotent and pick up new source rows."""

from __future__ import annotations

import pytest
from reelreach.plans.maintenance.genre_counts import genre_count_merge
from reelreach.plans.maintenance.monthly_facts import movie_table_backfill
from reelreach.plans.maintenance.rentals import rental_upsert
from tests import shops
from tests.comparing import assert_matches_sql


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.mark.parametrize(
    "job", [rental_upsert, genre_count_merge, movie_table_backfill]
)
def test_reapplying_batches_is_idempotent(spark, messy_shop, tmp_path, job):
    job(spark, messy_shop, str(tmp_path))
    assert_matches_sql(job(spark, messy_shop, str(tmp_path)), job.__name__, messy_shop)


@pytest.fixture
def earlier_shop(tmp_path):
    """Write an earlier snapshot of the messy dataset with only its first 700 rentals."""
    tables = shops.make_messy_tables(seed=1)
    return shops.write_shop(
        tmp_path / "earlier", **{**tables, "rental": tables["rental"][:700]}
    )


@pytest.mark.parametrize("job", [rental_upsert, movie_table_backfill])
def test_existing_target_picks_up_new_source_rows(
    spark, earlier_shop, messy_shop, tmp_path, job
):
    job(spark, earlier_shop, str(tmp_path / "target"))
    assert_matches_sql(
        job(spark, messy_shop, str(tmp_path / "target")), job.__name__, messy_shop
    )
