"""Lazy loading and schema validation for a rental shop's seven source tables."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from reelreach.session import run_concurrently, enable_skew_join
from reelreach.sources import files
from reelreach.sources.schemas import SCHEMAS


class SourceError(ValueError):
    """Raised when a source table is missing or does not match its declared schema."""


def _source_table(name: str) -> property:
    return property(lambda shop: shop.table(name), doc=f"The ``{name}`` table.")


class Shop:
    """Source tables, loaded lazily from ``<folder>/<table>.parquet`` with their declared schemas.

    A DataFrame passed by keyword overrides that table's file, which lets a job run on a catalog table,
    a subset of the history or a stream of rentals.

    Reading Parquet with an explicit schema silently fills missing columns with nulls. The first file access
    therefore validates all tables in the folder, so a job raises `SourceError` before it writes.
    """

    rental = _source_table("rental")
    inventory = _source_table("inventory")
    film = _source_table("film")
    film_category = _source_table("film_category")
    category = _source_table("category")
    film_actor = _source_table("film_actor")
    actor = _source_table("actor")

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ) -> None:
        if unknown := sorted(set(tables) - set(SCHEMAS)):
            raise SourceError(f"unknown source tables: {', '.join(unknown)}")
        self.spark = spark
        self.folder = folder
        self._given = tables
        self._opened: dict[str, DataFrame] = dict(tables)
        self._sound_files: set[str] = set()
        self._lock = threading.Lock()
        enable_skew_join(spark)

    def table(self, name: str) -> DataFrame:
        """Return the named source table, loading it on first access."""
        with self._lock:
            if name not in self._opened:
                if name not in self._sound_files:
                    file_tables = [
                        table for table in SCHEMAS if table not in self._given
                    ]
                    self.check_schemas(
                        [
                            table
                            for table in file_tables
                            if table == name or self._has_file(table)
                        ]
                    )
                self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                    self._path(name)
                )
            return self._opened[name]

    def replace(self, **tables: DataFrame) -> Shop:
        """Return a copy of the shop with the given tables replaced."""
        shop = Shop(self.spark, self.folder, **{**self._given, **tables})
        shop._sound_files = self._sound_files
        return shop

    def where_rentals(self, condition: Column) -> Shop:
        """Return a copy of the shop with its rentals filtered by ``condition``."""
        return self.replace(rental=self.rental.filter(condition))

    def check_schemas(self, names: Sequence[str] = tuple(SCHEMAS)) -> None:
        """Raise one `SourceError` that lists every missing table, missing column and type mismatch."""
        results = run_concurrently(
            self.spark, *[partial(self._schema_problems, name) for name in names]
        )
        if problems := [
            problem for table_problems in results for problem in table_problems
        ]:
            raise SourceError("; ".join(problems))
        self._sound_files.update(set(names) - set(self._given))

    def _has_file(self, name: str) -> bool:
        return self.folder is not None and files.exists(self.spark, self._path(name))

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise SourceError(
                f"table {name} was not given and there is no source folder"
            )
        return f"{self.folder}/{name}.parquet"

    def _schema_problems(self, name: str) -> list[str]:
        if name in self._given:
            actual_types = dict(self._given[name].dtypes)
        elif not files.exists(self.spark, self._path(name)):
            return [f"table {name} is missing at {self._path(name)}"]
        else:
            try:
                actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
            except AnalysisException as error:
                return [f"table {name} cannot be read: {error.getMessage()}"]
        problems = []
        for field in SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                problems.append(f"column {name}.{field.name} is missing")
            elif actual_types[field.name] != expected_type:
                problems.append(
                    f"column {name}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
                )
        return problems
