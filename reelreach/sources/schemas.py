"""Schemas and foreign keys of the seven source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "rental": _build_schema(
        rental_id=_ID,
        customer_id=_ID,
        inventory_id=_ID,
        rental_date=_TIME,
        last_update=_TIME,
    ),
    "inventory": _build_schema(inventory_id=_ID, film_id=_ID),
    "film": _build_schema(film_id=_ID, title=_TEXT),
    "film_category": _build_schema(film_id=_ID, category_id=_ID),
    "category": _build_schema(category_id=_ID, name=_TEXT),
    "film_actor": _build_schema(film_id=_ID, actor_id=_ID),
    "actor": _build_schema(actor_id=_ID, first_name=_TEXT, last_name=_TEXT),
}

# Table -> {foreign key column: parent table}. The key column has the same name in the parent table.
FOREIGN_KEYS = {
    "rental": {"inventory_id": "inventory"},
    "inventory": {"film_id": "film"},
    "film_category": {"film_id": "film", "category_id": "category"},
    "film_actor": {"film_id": "film", "actor_id": "actor"},
}
