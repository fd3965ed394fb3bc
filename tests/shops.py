"""Small shop datasets for tests. All titles, names and rentals are synthetic; malformed values are intentional."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelreach.sources.schemas import SCHEMAS

_CAMPAIGN_LOG_SCHEMA = pa.schema(
    {
        "message_id": "int64",
        "customer_id": "int64",
        "campaign_date": "date32",
        "in_control": "bool",
    }
)
_ARROW_SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()},
    "campaign_log": _CAMPAIGN_LOG_SCHEMA,
}


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write the rows of a source table to a single Parquet file."""
    schema = _ARROW_SCHEMAS[name]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_shop(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all seven source tables and the campaign log (empty by default) and return the output directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in _ARROW_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(output_dir)


def make_rental_rows(
    *rows: tuple[int | None, int | None, datetime | None]
) -> list[tuple]:
    """Build rental rows from ``(customer_id, inventory_id, rental_date)`` tuples, with no ingestion delay."""
    return [
        (rental_id, customer_id, inventory_id, ts, ts)
        for rental_id, (customer_id, inventory_id, ts) in enumerate(rows, 1)
    ]


_CORNER_CASE_TITLES = [
    "ACORN DERBY",
    "DON'T LOOK",
    "X-RAY 3RD",
    "ALPHA ONE",
    "ALPHA ONE",
    "BETA",
    "GAMMA",
    "DELTA",
    "UNRENTED",
    "NO ACTOR",
    "OMEGA",
]
_CORNER_CASE_RENTALS = {
    1: [(101, 1), (102, 2), (106, 3)],
    2: [(101, 1), (106, 4), (107, 5)],
    3: [(103, 1), (103, 6), (107, 7)],
    4: [(110, 1)],
    5: [(104, 1), (105, 2), (108, 3)],
    6: [(555, 1), (199, 2), (101, 3)],
    7: [(102, 2), (102, 9), (110, 3)],
    8: [(111, 1), (111, 2), (111, 3), (111, 4)],
    None: [(106, 1)],
}

# Small enough to verify by hand. Inventory ID 100 + n maps to film n. Films 4 and 5 share a title, actors 2 and 3
# share a name, film 8 has two genres, film 10 has no cast, and customer 6 has rentals with dangling foreign keys.
CORNER_CASE_TABLES = {
    "film": list(enumerate(_CORNER_CASE_TITLES, 1)),
    "category": [(1, "Classics"), (2, "Comedy"), (3, "Sports")],
    "film_category": [(film, 1) for film in (1, 2, 3, 4, 5, 9, 11)]
    + [(film, 2) for film in (6, 7, 8, 10)]
    + [(8, 3)],
    "actor": [
        (1, "PIA", "GROVE"),
        (2, "SAM", "DALE"),
        (3, "SAM", "DALE"),
        (4, "NOR", "O'KELL"),
    ],
    "film_actor": [(film, 1) for film in (1, 6, 7, 8, 9)]
    + [(film, 2) for film in (1, 2, 4, 11)]
    + [(film, 3) for film in (1, 2, 5)]
    + [(film, 4) for film in (3, 6, 7)],
    "inventory": [(100 + film, film) for film in (*range(1, 12), 99)],
    "rental": make_rental_rows(
        *[
            (customer_id, inventory_id, datetime(2025, 5, day))
            for customer_id, rows in _CORNER_CASE_RENTALS.items()
            for inventory_id, day in rows
        ]
    ),
}

_MESSY_TITLES = [
    None,
    "",
    " ",
    "TWIN",
    "TWIN",
    "twin ",
    "Twin\tPeak",
    "twin  peak",
    'SAY "HI", O\'VEL',
    "BACK\\SLASH\\",
    "LINE\nBREAK",
    "CR\r\nLF\r",
    "ÉTÉ CHAUD",
    "ЗИМА-2",
    "カタカナ",
    "￮",
    "🎬 4TH_CUT",
    "LONG " * 2000,
]
_MESSY_GENRES = ["Noir", "Noir ", "noir", "Heist", "Heist", None, "Épopée/2", ""]
_MESSY_NAMES = [None, "", "ANN", "ANN", "ann ", "O'VEL", "ÉLI-JO"]
# Boundary values for the campaign date, last load and conversion window, plus a time in some zones' DST gap.
_MESSY_TIMESTAMPS = [
    None,
    datetime(2025, 9, 30, 23, 59, 59, 999999),
    datetime(2025, 10, 1),
    datetime(2025, 10, 31),
    datetime(2025, 11, 30, 0, 0, 0, 1),
    datetime(2025, 12, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(1969, 12, 31, 23, 0),
]


def make_messy_tables(seed: int, rental_count: int = 900) -> dict[str, list[tuple]]:
    """Generate random tables with nulls, dangling foreign keys, duplicates, ties and extreme IDs.

    Rentals are skewed so that one customer accounts for about a third of the rows.
    """
    rng = random.Random(seed)

    def make_ids(count: int) -> list[int]:
        return [-(2**63), -1, 0, 2**63 - 1, 2**63 - 2, *range(1, count - 4)]

    def sample_foreign_key(valid_ids: Sequence[int]) -> int | None:
        return (
            rng.choice([None, 777_777])
            if rng.random() < 0.06
            else rng.choice(valid_ids)
        )

    def sample_timestamp() -> datetime | None:
        if rng.random() < 0.15:
            return rng.choice(_MESSY_TIMESTAMPS)
        return datetime(2025, 1, 1) + timedelta(days=rng.randrange(0, 365, 6))

    film_ids = make_ids(60)
    inventory_ids = make_ids(110)
    actor_ids = make_ids(30)
    customer_ids = make_ids(45)
    category_ids = make_ids(len(_MESSY_GENRES))
    rental = []
    while len(rental) < rental_count:
        customer_id = (
            customer_ids[0]
            if rng.random() < 1 / 3
            else sample_foreign_key(customer_ids)
        )
        rental_date = sample_timestamp()
        inventory_pool = inventory_ids[:8] if rng.random() < 0.3 else inventory_ids
        for _ in range(rng.choice([1, 1, 2, 4])):
            rental.append(
                (
                    rng.randrange(4 * rental_count),
                    customer_id,
                    sample_foreign_key(inventory_pool),
                    rental_date,
                    sample_timestamp(),
                )
            )
    rental += [
        (1, 5001, None, None, None),
        (2, 5002, inventory_ids[9], datetime(2025, 12, 9), datetime(2025, 12, 9)),
    ]
    film_category = [
        (sample_foreign_key(film_ids), sample_foreign_key(category_ids))
        for _ in range(120)
    ]
    film_actor = [
        (sample_foreign_key(film_ids), sample_foreign_key(actor_ids[:-2]))
        for _ in range(170)
    ]
    campaign_dates = [
        None,
        date(2025, 3, 9),
        date(2025, 10, 1),
        date(2025, 10, 15),
        date(2025, 12, 1),
    ]
    return {
        "rental": rental + rng.sample(rental, rental_count // 30),
        "inventory": [
            (inventory_id, sample_foreign_key(film_ids))
            for inventory_id in inventory_ids
        ],
        "film": [
            (film_id, rng.choice([*_MESSY_TITLES, *[f"FILM {film_id}"] * 9]))
            for film_id in film_ids
        ],
        "film_category": film_category + film_category[:5],
        "category": list(zip(category_ids, _MESSY_GENRES, strict=True)),
        "film_actor": film_actor + film_actor[:5],
        "actor": [
            (actor_id, rng.choice(_MESSY_NAMES), rng.choice(_MESSY_NAMES[:3]))
            for actor_id in actor_ids
        ],
        "campaign_log": [
            (
                message_id,
                sample_foreign_key(customer_ids),
                rng.choice(campaign_dates),
                rng.choice([None, True, False, False]),
            )
            for message_id in make_ids(200)
        ],
    }
