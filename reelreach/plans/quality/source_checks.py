"""Data quality checks for source table issues that would affect the campaign."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from reelreach.functions.text import fill_template, normalize_name
from reelreach.operators.joins import allow_skew_split
from reelreach.plans import relations
from reelreach.sources.schemas import FOREIGN_KEYS, SCHEMAS
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop
from reelreach.sources.table_store import TableStore


def source_validation(spark: SparkSession, source: str) -> DataFrame:
    """Report nulls, duplicates and orphaned foreign keys for every source column.

    Raises `SourceError` first if a table or column is missing or has the wrong type.
    """
    shop = Shop(spark, source)
    shop.check_schemas()
    return reduce(
        DataFrame.unionByName, [_profile_table(shop, name) for name in SCHEMAS]
    )


def _profile_table(shop: Shop, name: str) -> DataFrame:
    """Compute a table's quality metrics in a single scan, returning one row per column."""
    columns = SCHEMAS[name].names
    foreign_keys = FOREIGN_KEYS.get(name, {})
    row_counts = shop.table(name).groupBy(columns).count()
    for column, parent_table in foreign_keys.items():
        parent_keys = (
            shop.table(parent_table)
            .select(column, lit(True).alias(f"{column}_found"))
            .distinct()
        )
        row_counts = row_counts.join(allow_skew_split(parent_keys), column, "left")

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_metrics(column: str) -> Column:
        total_rows = count_where(lit(True))
        is_orphan = col(column).isNotNull() & col(f"{column}_found").isNull()
        return struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            total_rows.alias("row_count"),
            (total_rows - count("*")).alias("repeated_rows"),
            count_where(col(column).isNull()).alias("null_rows"),
            count_distinct(column).alias("distinct_values"),
            (
                count_where(is_orphan)
                if column in foreign_keys
                else lit(None).cast("long")
            ).alias("orphan_rows"),
        )

    return row_counts.agg(array(*map(build_metrics, columns)).alias("columns")).select(
        inline("columns")
    )


def check_rentals(shop: Shop) -> DataFrame:
    """Return every rental with a ``reason`` column naming its first failed check, or null if it is valid."""

    def flag_films(df: DataFrame, flag: str) -> DataFrame:
        return df.select("film_id", lit(True).alias(flag)).distinct()

    film_flags = (
        shop.film.select("film_id", lit(True).alias("film"))
        .join(
            flag_films(
                relations.genre_links(shop).dropna(subset="movie_genre"), "genre"
            ),
            "film_id",
            "left",
        )
        .join(
            flag_films(relations.cast_links(shop).dropna(subset="actor_id"), "actor"),
            "film_id",
            "left",
        )
    )
    copy_flags = shop.inventory.withColumn("copy", lit(True)).join(
        film_flags, "film_id", "left"
    )
    required_cols = {
        "no_customer": "customer_id",
        "no_date": "rental_date",
        "no_copy": "copy",
        "no_film": "film",
        "no_genre": "genre",
        "no_actor": "actor",
    }
    reason = coalesce(
        *[when(col(column).isNull(), label) for label, column in required_cols.items()]
    )
    return shop.rental.join(copy_flags, "inventory_id", "left").select(
        *shop.rental.columns, reason.alias("reason")
    )


def rental_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the rentals partitioned by validation status and return the quarantined rows with their reason.

    Both partitions are written in one pass, to ``checked_rentals/status=accepted`` and ``status=quarantined``.
    """
    status = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    checked = check_rentals(Shop(spark, source)).withColumn("status", status)
    stored = TableStore(spark, target).write(
        "checked_rentals", checked, partition_by=["status"]
    )
    return stored.filter(col("status") == "quarantined").drop("status")


def catalog_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate film titles and actor names, ignoring case and whitespace; they cause tied offers."""
    shop = Shop(spark, source)
    films = shop.film.select(lit("film"), "film_id", normalize_name("title"))
    actors = shop.actor.select(
        lit("actor"),
        "actor_id",
        normalize_name(fill_template("{first_name} {last_name}")),
    )
    entries = (
        films.union(actors)
        .toDF("kind", "id", "normal_name")
        .filter(col("normal_name") != "")
    )
    groups = entries.groupBy("kind", "normal_name").agg(
        F.min("id").alias("first_id"), count("*").alias("group_size")
    )
    # A window would send all rows of a hot key (e.g. a placeholder name) to one task; a skewed join can be split.
    duplicates = materialize(groups.filter(col("group_size") > 1), "shared-names")
    return entries.join(duplicates, ["kind", "normal_name"]).select(
        *entries.columns, "first_id", "group_size"
    )
