"""Test that message text is rendered after the shuffles and that genres are ranked only once."""

from __future__ import annotations

import pytest

from reelreach.plans.campaign import jobs
from reelreach.sources.table_store import TableStore
from tests.volumes import get_shuffled_columns


@pytest.fixture(scope="module")
def message(spark, corner_shop):
    """Capture the lazy ``final_output`` DataFrame that the preview job writes."""
    captured_dfs = {}
    original_write = TableStore.write
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            TableStore,
            "write",
            lambda store, name, df: original_write(
                store, name, captured_dfs.setdefault(name, df)
            ),
        )
        jobs.final_output_preview(spark, corner_shop)
    return captured_dfs["final_output"]


def test_message_text_is_not_shuffled(message):
    shuffled_columns = get_shuffled_columns(message)
    assert "customer_id" in shuffled_columns
    assert not shuffled_columns & {
        "insight_genre_1",
        "insight_genre_2",
        "insight_actor",
    }


def test_genre_ranking_is_not_recomputed(message, capsys):
    message.explain()
    rank_lines = [
        line for line in capsys.readouterr().out.splitlines() if "dense_rank" in line
    ]
    assert rank_lines and not any("movie_genre" in line for line in rank_lines)
