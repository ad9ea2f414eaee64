"""Volume and response-time metrics per group, shared by dimensions, marts and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from civiclake.functions.numbers import ratio
from civiclake.functions.sql import literal, aliased_exprs
from civiclake.operators.percentiles import with_percentiles
from civiclake.vocabulary import PERFORMANCE_TIERS

SECONDS_PER_HOUR = 3600

# Convert response_hours back to integer seconds so that sums and percentiles are exact.
RESPONSE_SECONDS = f"bigint(rint(response_hours * {SECONDS_PER_HOUR}))"


def build_response_profile(
    requests: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (),
    **conditions: str,
) -> DataFrame:
    """Aggregate requests by ``keys``, or globally if ``keys`` is empty.

    The result has ``total_requests``, ``closed_requests``, response-time statistics for closed
    requests (``total_seconds``, ``min_hours``, ``max_hours`` and percentiles in seconds, such as
    ``p50``), and a count of matching requests for each named condition.
    """
    summary_df = requests.groupBy(*keys).agg(
        *aliased_exprs(
            total_requests="count(*)",
            closed_requests="count(response_hours)",
            # Sum as a decimal because a trillion requests could overflow a long.
            total_seconds=f"sum(CAST({RESPONSE_SECONDS} AS DECIMAL(18, 0)))",
            min_hours="min(response_hours)",
            max_hours="max(response_hours)",
            **{
                name: f"count_if({condition})" for name, condition in conditions.items()
            },
        )
    )
    return (
        with_response_percentiles(summary_df, requests, keys, percentiles)
        if percentiles
        else summary_df
    )


def with_response_percentiles(
    summary_df: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Add exact response-time percentiles, in seconds, for each group's closed requests."""
    return with_percentiles(
        summary_df,
        requests,
        keys,
        RESPONSE_SECONDS,
        percentiles,
        band_width=SECONDS_PER_HOUR,
    )


def mean_hours(digits: int = 1) -> Column:
    """Return the mean response time of a response profile row, in hours."""
    return ratio("total_seconds", f"closed_requests * {SECONDS_PER_HOUR}", digits)


def percentile_hours(percentile: int, digits: int = 1) -> Column:
    """Return the given percentile of a response profile row, in hours."""
    return ratio(f"p{percentile}", str(SECONDS_PER_HOUR), digits)


def performance_tier(closure_rate: str = "closure_rate_pct") -> Column:
    """Map a closure rate percentage to its performance tier."""
    when_clauses = " ".join(
        f"WHEN {closure_rate} >= {threshold} THEN {literal(tier)}"
        for tier, threshold in PERFORMANCE_TIERS.items()
    )
    return expr(f"CASE {when_clauses} END")
