"""File and folder utilities for any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def publish_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Atomically create a folder containing an empty marker file by renaming a staging folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    staging_path = f"{folder}.{uuid.uuid4().hex}"
    touch(spark, f"{staging_path}/{name}")
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit; ``path`` must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with min/max statistics disabled for string and binary columns.

    No table is sorted by these columns, so their statistics do not help with data skipping.
    Compression defaults to Zstandard unless the session configures a codec.
    """
    unsorted_cols = [
        name for name, data_type in rows.dtypes if data_type in ("string", "binary")
    ]
    stats_options = {
        f"parquet.column.statistics.enabled#{name}": False for name in unsorted_cols
    }
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return rows.write.options(compression=codec, **stats_options)
