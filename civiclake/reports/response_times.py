"""Response-time page reports: time to close and SLA breach rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from civiclake.functions.numbers import percent
from civiclake.functions.sql import aliased_exprs
from civiclake.gold.marts import SERIES_KEYS
from civiclake.gold.response import mean_hours, percentile_hours, build_response_profile
from civiclake.gold.star import Gold
from civiclake.reports.shapes import month_column, average_metrics_by
from civiclake.vocabulary import DURATION_BUCKETS, SERVICE_LEVEL_HOURS

SLOWEST_CATEGORIES = 15


def response_overall(gold: Gold) -> DataFrame:
    """Return exact citywide response-time statistics over all closed requests."""
    citywide_df = build_response_profile(
        gold.fact_requests,
        [],
        (25, 50, 75, 95),
        same_day=f"response_hours <= {DURATION_BUCKETS['SAME_DAY']}",
        breaches=f"response_hours > {SERVICE_LEVEL_HOURS}",
    )
    return citywide_df.select(
        *aliased_exprs(
            mean_hours=mean_hours(),
            median_hours=percentile_hours(50),
            p25_hours=percentile_hours(25),
            p75_hours=percentile_hours(75),
            p95_hours=percentile_hours(95),
            same_day_pct=percent("same_day", "closed_requests"),
            sla_breach_pct=percent("breaches", "closed_requests"),
        )
    )


def response_by_borough(gold: Gold) -> DataFrame:
    """Average the monthly response-time statistics for each borough."""
    metrics = (
        "median_response_hours",
        "avg_response_hours",
        "p95_response_hours",
        "sla_breach_rate_pct",
    )
    boroughs_df = average_metrics_by(gold.mart_response_time, ["borough"], metrics)
    return boroughs_df.orderBy("median_response_hours", "borough")


def sla_by_borough_category(gold: Gold) -> DataFrame:
    """Return the average SLA breach rate by borough and category, highest first."""
    return average_metrics_by(
        gold.mart_response_time,
        SERIES_KEYS,
        ["sla_breach_rate_pct"],
        total_requests="sum(total_closed_requests)",
    ).orderBy(desc("sla_breach_rate_pct"), *SERIES_KEYS)


def response_monthly(gold: Gold) -> DataFrame:
    """Return citywide response times and the SLA breach rate by month."""
    metrics = ("median_response_hours", "avg_response_hours", "sla_breach_rate_pct")
    return average_metrics_by(
        gold.mart_response_time, [month_column()], metrics
    ).orderBy("month")


def slowest_categories(gold: Gold) -> DataFrame:
    """Return the complaint categories with the longest average response time."""
    categories_df = average_metrics_by(
        gold.mart_response_time,
        ["complaint_category"],
        ("avg_response_hours", "p95_response_hours", "sla_breach_rate_pct"),
        total_requests="sum(total_closed_requests)",
    )
    sorted_df = categories_df.orderBy(desc("avg_response_hours"), "complaint_category")
    return sorted_df.limit(SLOWEST_CATEGORIES)
