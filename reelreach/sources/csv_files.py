"""Lossless CSV exports for external systems.

Fields are quoted as in RFC 4180, with doubled quotes and no backslash escapes. Null is written as an empty
field and an empty string as ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, left, lit, md5, regexp_replace
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LABEL_LENGTH = 40


def _safe_folder_name(value: Column) -> Column:
    """Build an ASCII slug plus a hash that keeps ``Noir``, ``noir`` and ``Noir `` distinct on any file system."""
    slug = left(regexp_replace(value, "[^0-9A-Za-z]+", "-"), lit(_LABEL_LENGTH))
    return concat(slug, lit("_"), md5(value))


def write_csv(df: DataFrame, path: str, folder_by: str) -> None:
    """Overwrite the export at ``path``, with one partition folder per value of ``folder_by``.

    The column itself stays in the files, so readers do not need to parse folder names. Rebalancing
    writes a small partition as one file and splits a large one across tasks.
    """
    rebalanced = df.withColumn("folder", _safe_folder_name(col(folder_by))).hint(
        "rebalance", "folder"
    )
    writer = rebalanced.write.mode("overwrite").options(
        partitionOverwriteMode="static", **_CSV_OPTIONS
    )
    writer.partitionBy("folder").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by `write_csv`."""
    # Spark parses an empty field as nullValue, then converts nullValue to null. Use a random sentinel
    # because the default, an empty string, would turn a quoted "" into null as well.
    options = {
        "multiLine": True,
        "recursiveFileLookup": True,
        "nullValue": uuid.uuid4().hex,
        **_CSV_OPTIONS,
    }
    return spark.read.schema(schema).options(mode="FAILFAST", **options).csv(path)
