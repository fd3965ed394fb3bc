"""Storage for derived Parquet tables, with one subfolder per table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from reelreach.sources import files
from reelreach.sources.scratch import make_scratch_folder


class TableStore:
    """Reads and writes tables under a target folder, which defaults to a scratch folder.

    A table can be tagged with a run id (``stamp``), recorded as a marker file inside the table's
    folder. The marker is created after the write commits and is overwritten along with the data,
    so its presence guarantees that the table is complete and was written by that run.
    """

    def __init__(self, spark: SparkSession, target: str | None = None) -> None:
        self.spark = spark
        self.target = target or make_scratch_folder(spark, "tables")

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.target}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        stamp: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads from it."""
        writer = (
            files.parquet_writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*partition_by).parquet(self.path(name))
        if stamp is not None:
            files.touch(self.spark, self._marker(name, stamp))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        return self.spark.read.parquet(self.path(name))

    def has(self, name: str, stamp: str) -> bool:
        """Return whether the table has a completion marker for the run identified by ``stamp``."""
        return files.exists(self.spark, self._marker(name, stamp))

    def preview(self, name: str, order_by: list[str], limit: int) -> DataFrame:
        """Return the first ``limit`` rows of a table, breaking ties deterministically on the remaining columns."""
        table = self.read(name)
        return table.orderBy(
            *order_by, *[column for column in table.columns if column not in order_by]
        ).limit(limit)

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return ``table_name, row_count`` for the given tables, counted from their stored files."""
        empty_schema_reader = self.spark.read.schema(StructType())
        counts = [
            empty_schema_reader.parquet(self.path(name)).agg(lit(name), count("*"))
            for name in names
        ]
        return reduce(DataFrame.union, counts).toDF("table_name", "row_count")

    def _marker(self, name: str, stamp: str) -> str:
        return (
            f"{self.path(name)}/_RUN_{hashlib.sha256(stamp.encode()).hexdigest()[:32]}"
        )
