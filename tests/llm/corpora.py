"""Small test corpora. All text is synthetic, including the deliberately toxic and garbled samples."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelreach import plain_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": "sk vor rin dal ul tek mo gra fen is".split(),
    "south": "la mi po zu ña ba qui re so ché".split(),
    "east": "жа ко ли му то ше да ни ру пе".split(),
}
# Names of the operators' internal columns, including case variants, plus one name that needs quoting.
CONFLICTING_COLUMNS = """_key _KEY_ __key _before _part_0 _Part_3 _best _score _step _start _source _copies _identity _stratum
    _limits key value count node digest draw label row weight size a.b""".split()


def prose(draw: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate sentences of random words in a synthetic language."""
    words = [
        "".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + draw.choice(["", "", "", "", "", "", "", ",", "."]) for word in words
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, extreme IDs, and duplicate IDs and rows."""
    rng = random.Random(99)
    normal_text = prose(rng, 60)
    return [
        (-1, None, "north", "web"),
        (-2, "", "north", "web"),
        (-3, " \t\r\n\x0b\x0c", None, None),
        (-4, "12 + 34 = 46", "north", "web"),
        (-5, prose(rng, 40_000), "north", "web"),
        (-6, "x" * 20_000, "south", "books"),
        (-7, "🎬 \0 a b É", "", ""),
        (-8, normal_text, "north", "web"),
        (-8, normal_text, "north", "web"),
        (-8, prose(rng, 30), None, "web"),
        (None, normal_text, "north", None),
        (None, None, None, None),
        (2**63 - 1, prose(rng, 25), "north", "web"),
        (-(2**63), prose(rng, 25), "north", "web"),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``doc_id, text, lang, source`` tuples; missing trailing values are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
    )


def make_labels_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``doc_id, label`` tuples, using each label for both quality and toxicity."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    records = [
        {"doc_id": doc_id, "quality": label, "toxic": label} for doc_id, label in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns, each containing its own name as a literal."""
    return df.withColumns(
        {
            name: lit(name)
            for name in [*CONFLICTING_COLUMNS, *extra_columns]
            if name not in df.columns
        }
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> pa.Table:
    """Assert that the default columns from `add_conflicting_columns` are unchanged, then drop them."""
    table = df.toArrow()
    for name in CONFLICTING_COLUMNS:
        assert set(table[name].to_pylist()) <= {name}
    return table.drop_columns(CONFLICTING_COLUMNS)


def connect_corpus_db(source: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with views for the corpus tables and the given Spark results."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
    for name, result_df in results.items():
        connection.register(name, result_df.toArrow())
    return connection


def run_reference_sql(source: str, statement_name: str) -> pa.Table:
    """Run the named reference SQL statement against the corpus and return its result."""
    return (
        connect_corpus_db(source)
        .sql(plain_sql.build_statement(statement_name))
        .to_arrow_table()
    )
