"""Intermediate tables materialized in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics, so it is broadcast only when it really is small.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelreach.session import run_concurrently
from reelreach.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Maps each DataFrame returned by `materialize` to its backing folder.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the Spark application exits."""
    path = f"{_get_scratch_root(spark)}/reelreach-{label}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path = make_scratch_folder(spark, label)
    files.parquet_writer(rows).mode("append").parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _SCRATCH_FOLDERS[table] = path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables from `materialize` that will not be read again; other DataFrames are ignored."""
    for table in tables:
        if path := _SCRATCH_FOLDERS.pop(table, None):
            files.remove_folder(table.sparkSession, path)


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently, using each keyword as the label."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *[partial(materialize, df, label) for label, df in tables.items()]
    )
