"""Column expressions for formatting and normalizing campaign text."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    initcap,
    left,
    lit,
    lower,
    regexp_replace,
    rlike,
    rtrim,
    split,
    substr,
    transform,
    trim,
    upper,
    when,
)

# Matches the position after a separator: any non-alphanumeric character below code point 127.
_AFTER_SEPARATOR = r"(?<=[\x00-/:-@\[-`{-~])"
# Matches text containing only ASCII letters and spaces, which can safely use the faster ``initcap``.
_LETTERS_AND_SPACES = r"\A[A-Za-z ]*+\z"


def title_case(text: Column | str) -> Column:
    """Convert text to title case, starting a new word after each separator: ``Don'T Look``, ``X-Ray 3rd``.

    Unlike ``initcap``, which splits only on spaces, this also treats apostrophes, hyphens and dots as separators.
    """
    words = split(lower(text), _AFTER_SEPARATOR)
    capitalised = transform(
        words, lambda word: concat(upper(left(word, lit(1))), substr(word, lit(2)))
    )
    return when(rlike(text, lit(_LETTERS_AND_SPACES)), initcap(text)).otherwise(
        array_join(capitalised, "")
    )


def fill_template(template: str, **values: Column) -> Column:
    """Fill a template's ``{placeholders}``. Nulls render as empty strings, so the result is never null.

    A placeholder with no matching keyword argument defaults to the column of the same name.
    """
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if placeholder is not None:
            parts.append(values.get(placeholder, col(placeholder)).cast("string"))
    return concat_ws("", *parts)


def collation_key(text: Column | str) -> Column:
    """Return a comparison key that emulates a database collation ignoring case and trailing spaces."""
    return lower(rtrim(text))


def normalize_name(text: Column | str) -> Column:
    """Lowercase and trim text, collapsing runs of spaces, tabs and line breaks into a single space."""
    return trim(regexp_replace(lower(text), r"[ \t\n\r]+", " "))
