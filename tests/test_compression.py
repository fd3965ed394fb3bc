"""Test that tables are written with zstd compression unless the session configures a codec."""

from __future__ import annotations

import pytest

from reelreach.session import session_settings
from reelreach.sources.table_store import TableStore


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "gzip"}, "gz")],
)
def test_table_store_uses_expected_codec(spark, tmp_path, settings, codec):
    with session_settings(spark, settings):
        TableStore(spark, str(tmp_path)).write("numbers", spark.range(3))
    assert {file.suffixes[-2] for file in (tmp_path / "numbers").glob("*.parquet")} == {
        f".{codec}"
    }
