"""Test source tables, scratch storage, merged tables and CSV I/O."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelreach.jobs import JOBS
from reelreach.sources.csv_files import read_csv, write_csv
from reelreach.sources.scratch import (
    materialize,
    release_materialized,
    make_scratch_folder,
)
from reelreach.sources.shop import Shop, SourceError
from tests import shops
from tests.comparing import assert_same_rows, sorted_rows


def test_schema_check_reports_all_errors(spark, tmp_path):
    for name in ("rental", "inventory", "film_category", "film_actor"):
        shops.write_table(tmp_path / f"{name}.parquet", name, [])
    pq.write_table(pa.table({"film_id": ["1"]}), tmp_path / "film.parquet")
    (tmp_path / "category.parquet").mkdir()
    with pytest.raises(SourceError) as exc_info:
        Shop(spark, str(tmp_path)).check_schemas()
    for message in (
        "column film.film_id is string, expected bigint",
        "column film.title is missing",
        "table category cannot be read",
        "table actor is missing",
    ):
        assert message in str(exc_info.value)


@pytest.mark.parametrize("name", JOBS)
def test_job_fails_on_missing_column_before_writing(spark, tmp_path, monkeypatch, name):
    source = shops.write_shop(tmp_path)
    rental_path = tmp_path / "rental.parquet"
    pq.write_table(
        pq.read_table(rental_path).rename_columns({"customer_id": "client_id"}),
        rental_path,
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: pytest.fail("a table was written")
    )
    with pytest.raises(SourceError, match="rental.customer_id is missing"):
        JOBS[name](spark, source)


def test_shop_accepts_dataframes_as_sources(spark):
    film_df = spark.createDataFrame([(1, "BETA")], "film_id long, title string")
    shop = Shop(spark, film=film_df)
    shop.check_schemas(["film"])
    assert shop.film is film_df
    with pytest.raises(SourceError, match="actor was not given"):
        shop.table("actor")
    with pytest.raises(SourceError, match="unknown source tables: films"):
        Shop(spark, films=film_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_release_materialized_deletes_only_scratch_tables(spark, corner_shop):
    scratch_df = materialize(spark.range(3), "numbers")
    source_df = Shop(spark, corner_shop).film
    paths = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (scratch_df, source_df)
    ]
    release_materialized(scratch_df, source_df)
    assert [path.exists() for path in paths] == [False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_folder(fake_spark, "tables")


def sum_amounts_by_key(df):
    return df.groupBy("key").agg(F.sum("amount").alias("amount"))


def make_amounts_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, amount long")


# Synthetic strings that CSV writers and readers are likely to mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "null",
    '""',
    '"',
    'a"b',
    "a,b",
    "\\",
    '\\"',
    "\\N",
    "#note",
    "tab\t",
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "a\0b",
    "﻿mark",
    "É🎬",
    "../up",
    "Noir",
    "noir",
    "Noir ",
    "x" * 30_000,
]


def test_csv_round_trips_strings_and_overwrites_previous_export(spark, tmp_path):
    schema = "id long, genre string, text string"
    path = str(tmp_path / "export")
    write_csv(
        spark.createDataFrame([(-1, "outdated", "")], schema), path, folder_by="genre"
    )
    df = spark.createDataFrame(
        [(n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)], schema
    )
    write_csv(df, path, folder_by="genre")

    assert_same_rows(read_csv(spark, path, df.schema), df)
    assert len({folder.name.lower() for folder in Path(path).glob("folder=*")}) == len(
        EDGE_CASE_TEXTS
    )
    for csv_path in Path(path).glob("*/*.csv"):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            (record,) = csv.DictReader(csv_file)
        assert record["text"] == (EDGE_CASE_TEXTS[int(record["id"])] or "")
