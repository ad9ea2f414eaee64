"""Borough page reports: metrics compared across boroughs and community boards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from civiclake.functions.numbers import percent
from civiclake.functions.sql import aliased_exprs
from civiclake.gold.marts import SERIES_KEYS
from civiclake.gold.response import (
    mean_hours,
    percentile_hours,
    build_response_profile,
    with_response_percentiles,
)
from civiclake.gold.star import Gold
from civiclake.reports.shapes import (
    month_column,
    average_metrics_by,
    open_rate,
    sum_requests_by,
)

TOP_BOARDS = 20
SCORECARD_INPUT_COLUMNS = (
    "borough",
    "complaint_type_key",
    "has_null_complaint_type",
    "status",
    "response_hours",
)


def borough_scorecard(gold: Gold) -> DataFrame:
    """Return each borough's volume, response time, open/closure rates and complaint type count."""
    return score_boroughs(gold.fact_requests)


def score_boroughs(fact_df: DataFrame) -> DataFrame:
    """Compute the borough scorecard from fact rows, scanning ``SCORECARD_INPUT_COLUMNS`` twice."""
    requests_df = fact_df.filter("borough IS NOT NULL")
    group_keys = ["borough", "complaint_type_key", "has_null_complaint_type"]
    by_type_df = build_response_profile(
        requests_df, group_keys, marked_closed="status = 'CLOSED'"
    )
    sum_columns = (
        "total_requests",
        "closed_requests",
        "total_seconds",
        "marked_closed",
    )
    boroughs_df = by_type_df.groupBy("borough").agg(
        *aliased_exprs(**{name: f"sum({name})" for name in sum_columns}),
        *aliased_exprs(unique_complaint_types="count_if(NOT has_null_complaint_type)"),
    )
    return (
        with_response_percentiles(boroughs_df, requests_df, ["borough"], [50])
        .select(
            "borough",
            "total_requests",
            *aliased_exprs(
                avg_response_hours=mean_hours(),
                median_response_hours=percentile_hours(50),
                open_rate_pct=open_rate(),
                closure_rate_pct=percent("marked_closed", "total_requests"),
            ),
            "unique_complaint_types",
        )
        .orderBy(desc("total_requests"), "borough")
    )


def borough_monthly(gold: Gold) -> DataFrame:
    """Return monthly request counts per borough."""
    monthly_df = sum_requests_by(gold.mart_complaint_trends, "borough", month_column())
    return monthly_df.orderBy("borough", "month")


def borough_categories(gold: Gold) -> DataFrame:
    """Return request counts by borough and complaint category."""
    return sum_requests_by(gold.mart_complaint_trends, *SERIES_KEYS)


def response_heatmap(gold: Gold) -> DataFrame:
    """Return the average monthly response time for each borough and category."""
    heatmap_df = average_metrics_by(
        gold.mart_response_time, SERIES_KEYS, ["avg_response_hours"]
    )
    return heatmap_df.orderBy(
        "borough", desc("avg_response_hours"), "complaint_category"
    )


def top_community_boards(gold: Gold) -> DataFrame:
    """Return the community boards with the most requests."""
    return (
        gold.dim_location.select(
            "borough",
            "community_board",
            "total_requests",
            "avg_response_hours",
            "open_ticket_rate_pct",
            "top_complaint_type",
        )
        .orderBy(desc("total_requests"), "borough", asc_nulls_last("community_board"))
        .limit(TOP_BOARDS)
    )
