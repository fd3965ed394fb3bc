"""Date expressions for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc, unix_date


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal comparable to ``timestamp_ntz`` columns without a cast."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(col(timestamp_col).cast("date"), "month")


def epoch_day(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole days since 1970-01-01."""
    return unix_date(col(timestamp_col).cast("date"))
