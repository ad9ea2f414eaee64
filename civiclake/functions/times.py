"""Durations and calendar labels that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from civiclake.functions.sql import literal, sql_in
from civiclake.vocabulary import DAY_NAMES, DURATION_BUCKETS, MONTH_NAMES, SEASONS


def elapsed_hours(start: str, end: str) -> Column:
    """Return the wall-clock hours between two timestamps, truncated to whole seconds."""
    return expr(f"CAST({end} - {start} AS BIGINT) / 3600")


def duration_bucket(hours: str) -> Column:
    """Return the label of the first bucket that covers ``hours``, or null for null input."""
    cases = " ".join(
        f"WHEN {hours} {'IS NOT NULL' if limit is None else f'<= {limit}'} THEN {literal(name)}"
        for name, limit in DURATION_BUCKETS.items()
    )
    return expr(f"CASE {cases} END")


def month_label(year: str = "created_year", month: str = "created_month") -> Column:
    """Format a year and month as YYYY-MM."""
    return expr(f"format_string('%04d-%02d', {year}, {month})")


def day_name(weekday: str) -> Column:
    """Return the English name of a weekday (0 = Monday)."""
    return expr(f"elt({weekday} + 1, {', '.join(map(literal, DAY_NAMES))})")


def month_name(month: str) -> Column:
    """Return the English name of a month (1 = January)."""
    return expr(f"elt({month}, {', '.join(map(literal, MONTH_NAMES))})")


def season(month: str) -> Column:
    """Return the season for a month number."""
    cases = " ".join(
        f"WHEN {sql_in(month, months)} THEN {literal(name)}"
        for name, months in SEASONS.items()
    )
    return expr(f"CASE {cases} END")
