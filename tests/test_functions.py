"""Tests for text, numeric and date column expressions."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reelreach.functions.dates import epoch_day, month_start
from reelreach.functions.numbers import percent, format_decimal
from reelreach.functions.text import (
    collation_key,
    fill_template,
    normalize_name,
    title_case,
)


def evaluate_expression(spark, expression, values, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


TITLE_CASES = {
    "ACORN DERBY": "Acorn Derby",
    "DON'T LOOK": "Don'T Look",
    "JEAN-LUC 3RD a.b": "Jean-Luc 3rd A.B",
    "3D FILM_x": "3d Film_X",
    "  two  sp ": "  Two  Sp ",
    "éCLAIR über": "Éclair Über",
    "L’ÉTÉ CHAUD\tFIN\nOK\n": "L’été chaud\tFin\nOk\n",
    "🎬CUT 🎬": "🎬cut 🎬",
    "ﬀ X": "FF X",
    "": "",
    None: None,
}


def test_title_case(spark):
    assert evaluate_expression(spark, title_case("value"), TITLE_CASES) == list(
        TITLE_CASES.values()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x7F) | st.sampled_from("éÉЖж🎬’ ")),
        min_size=30,
    )
)
def test_title_case_matches_reference_implementation(spark, texts):
    def reference_title_case(text):
        starts_word = [
            ord(prev_char) < 127 and not prev_char.isalnum() for prev_char in " " + text
        ]
        return "".join(
            c.upper() if is_start else c.lower()
            for c, is_start in zip(text, starts_word, strict=False)
        )

    assert evaluate_expression(spark, title_case("value"), texts) == [
        reference_title_case(text) for text in texts
    ]


def test_fill_template_renders_nulls_as_empty_and_values_verbatim(spark):
    expression = fill_template("{count} of {name}, 100% {shop}!", shop=lit("{ours}"))
    rendered = evaluate_expression(
        spark, expression, [(-3, "%s"), (None, None)], "count long, name string"
    )
    assert rendered == ["-3 of %s, 100% {ours}!", " of , 100% {ours}!"]


def test_collation_key_and_normalize_name(spark):
    assert evaluate_expression(
        spark, collation_key("value"), [" NOIR  ", "É\t", None]
    ) == [" noir", "é\t", None]
    assert evaluate_expression(spark, normalize_name("value"), ["\tA \r\n B C "]) == [
        "a b c"
    ]


@pytest.mark.parametrize("decimals", [0, 2])
def test_percent_rounds_half_up(spark, decimals):
    ratios = [
        (part, total)
        for total in (3, 8, 200, 20_000)
        for part in range(min(total, 200) + 1)
    ]
    unit = Decimal(1).scaleb(-decimals)
    expected = [
        float((Decimal(100 * part) / total).quantize(unit, ROUND_HALF_UP))
        for part, total in ratios
    ]
    assert (
        evaluate_expression(
            spark, percent(col("a"), col("b"), decimals), ratios, "a long, b long"
        )
        == expected
    )


def test_format_decimal_strips_only_trailing_fractional_zeros(spark):
    numbers = [25.0, 12.5, 33.33, 0.5, 0.01, 0.0, 100.0, 10.1, None]
    expected = ["25", "12.5", "33.33", "0.5", "0.01", "0", "100", "10.1", None]
    assert (
        evaluate_expression(spark, format_decimal("value"), numbers, "value double")
        == expected
    )


def test_date_functions_ignore_session_time_zone(spark):
    timestamps_df = spark.sql(
        "VALUES (TIMESTAMP_NTZ '1969-12-31 23:59:59'), (TIMESTAMP_NTZ '1970-02-01 00:00:00') AS t(time)"
    )
    assert timestamps_df.select(month_start("time"), epoch_day("time")).collect() == [
        (date(1969, 12, 1), -1),
        (date(1970, 2, 1), 31),
    ]
