"""Ratios with deterministic HALF_UP rounding (ties round away from zero).

Sums of doubles depend on task completion order, so a value near a tie could round differently
between runs. These functions use integer and decimal arithmetic until the final cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Divide a number by a count and round to ``scale`` decimal places; null if the count is 0.

    The numerator must be below 1e20 with at most two decimal places. The quotient has 18 decimal
    places, enough to distinguish an exact tie from a near tie for a trillion requests.
    """
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(22, 2)), bigint({denominator}))"
    return expr(f"double(round({quotient}, {scale}))")


def percent(numerator: str, denominator: str, scale: int = 1) -> Column:
    """Return one count as a percentage of another, or null if the denominator is 0."""
    return ratio(f"100 * ({numerator})", denominator, scale)


def percent_change(current: str, previous: str) -> Column:
    """Return a count's percent change to one decimal place; null if ``previous`` is 0 or null."""
    return percent(f"({current}) - ({previous})", previous)


def unweighted_mean(column: str) -> Column:
    """Average values that have at most two decimal places, rounding to one decimal place."""
    return ratio(f"sum(CAST({column} AS DECIMAL(18, 2)))", f"count({column})", 1)
