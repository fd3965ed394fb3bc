"""Column expressions for exact ratios of counts and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, regexp_replace


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two counts using integer division, with no floating-point conversion."""
    return call_function("div", dividend, divisor)


def percent(part: Column, total: Column, decimals: int = 0) -> Column:
    """Return ``100 * part / total`` as a double, rounded half up.

    Rounding uses integer arithmetic: in floating point, 29 out of 200 gives 14.4999... and would round down.
    """
    scale = 10**decimals
    return integer_divide(part.cast("long") * (200 * scale) + total, total * 2) / scale


def format_decimal(number: Column | str) -> Column:
    """Format a number with up to two decimal places and no trailing zeros: ``25``, ``12.5``, ``33.33``."""
    value = col(number) if isinstance(number, str) else number
    return regexp_replace(value.cast("decimal(38,2)").cast("string"), r"(\.00|0)$", "")
