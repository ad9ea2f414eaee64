"""Aggregations and column expressions shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from civiclake.functions.numbers import percent, unweighted_mean
from civiclake.functions.sql import aliased_exprs
from civiclake.functions.times import month_label


def month_column() -> Column:
    """Return a report's ``month`` column, formatted as YYYY-MM."""
    return month_label().alias("month")


def sum_requests_by(mart_df: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Roll up a mart's ``total_requests`` to the grain of ``group_keys``."""
    return mart_df.groupBy(*group_keys).agg(
        *aliased_exprs(total_requests="sum(total_requests)")
    )


def average_metrics_by(
    mart_df: DataFrame,
    group_keys: Sequence[str | Column],
    metrics: Sequence[str],
    **extra_aggs: str
) -> DataFrame:
    """Average a mart's metrics by ``group_keys``, without weighting rows by request volume."""
    return mart_df.groupBy(*group_keys).agg(
        *aliased_exprs(
            **{name: unweighted_mean(name) for name in metrics}, **extra_aggs
        )
    )


def open_rate() -> Column:
    """Return the percentage of open requests for a response profile row."""
    return percent("total_requests - closed_requests", "total_requests")
