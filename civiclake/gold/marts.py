"""Data marts that aggregate requests by month, location, category, agency and time of day.

The aggregations take one row per request with the fact table's columns and, where they group by
them, ``complaint_category`` or ``agency``. A monthly mart is built in two steps.
``aggregate_monthly_*`` computes the metrics that depend on a single month, so only changed months
need reaggregating. The second step adds cross-month metrics to that small result.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame

from civiclake.functions.keys import surrogate_key
from civiclake.functions.numbers import percent, percent_change, ratio
from civiclake.functions.sql import literal, aliased_exprs
from civiclake.functions.times import day_name, month_name, season
from civiclake.gold.response import (
    mean_hours,
    percentile_hours,
    performance_tier,
    build_response_profile,
)
from civiclake.schemas import MONTH_COLUMNS
from civiclake.vocabulary import DURATION_BUCKETS, SERVICE_LEVEL_HOURS

SERIES_KEYS = ("borough", "complaint_category")
TIME_OF_WEEK_KEYS = ("complaint_category", "created_hour", "created_dow")
HAS_SERIES_KEYS = "borough IS NOT NULL AND complaint_category IS NOT NULL"

# The Silver columns required by each monthly mart.
RESPONSE_INPUTS = (
    *MONTH_COLUMNS,
    "borough",
    "complaint_type",
    "is_open_ticket",
    "response_hours",
)
TREND_INPUTS = (
    *MONTH_COLUMNS,
    "borough",
    "complaint_type",
    "is_open_ticket",
    "is_weekend",
    "is_after_hours",
    "open_data_channel_type",
)
SCORECARD_INPUTS = (
    *MONTH_COLUMNS,
    "agency",
    "agency_name",
    "is_open_ticket",
    "due_date",
    "response_hours",
)

# The response-time mart's count columns, in the order of the duration buckets.
BUCKET_COLUMNS = (
    "bucket_same_day",
    "bucket_3_days",
    "bucket_1_week",
    "bucket_1_month",
    "bucket_over_1_month",
)

TREND_COUNTS = {
    "total_requests": "count(*)",
    "open_requests": "count_if(is_open_ticket)",
    "closed_requests": "count_if(NOT is_open_ticket)",
    "weekend_requests": "count_if(is_weekend)",
    "after_hours_requests": "count_if(is_after_hours)",
    "phone_requests": "count_if(open_data_channel_type = 'PHONE')",
    "online_requests": "count_if(open_data_channel_type = 'ONLINE')",
    "mobile_requests": "count_if(open_data_channel_type = 'MOBILE')",
}


def aggregate_monthly_response_times(requests: DataFrame) -> DataFrame:
    """Compute response-time statistics for closed requests per month, borough and category."""
    bounds = [-1, *(limit or "double('inf')" for limit in DURATION_BUCKETS.values())]
    bucket_conditions = {
        column: f"response_hours > {lower} AND response_hours <= {upper}"
        for column, (lower, upper) in zip(BUCKET_COLUMNS, pairwise(bounds), strict=True)
    }
    profile_df = build_response_profile(
        requests.filter(f"{HAS_SERIES_KEYS} AND NOT is_open_ticket"),
        [*MONTH_COLUMNS, *SERIES_KEYS],
        (25, 50, 75, 95),
        breaches=f"response_hours > {SERVICE_LEVEL_HOURS}",
        **bucket_conditions,
    )
    return profile_df.select(
        *MONTH_COLUMNS,
        *SERIES_KEYS,
        *aliased_exprs(
            surrogate_key=surrogate_key(*MONTH_COLUMNS, *SERIES_KEYS),
            total_closed_requests="closed_requests",
            avg_response_hours=mean_hours(2),
            median_response_hours=percentile_hours(50, 2),
            p25_response_hours=percentile_hours(25, 2),
            p75_response_hours=percentile_hours(75, 2),
            p95_response_hours=percentile_hours(95, 2),
            min_response_hours="min_hours",
            max_response_hours="max_hours",
            sla_breach_rate_pct=percent("breaches", "closed_requests"),
        ),
        *BUCKET_COLUMNS,
    )


def aggregate_monthly_complaints(requests: DataFrame) -> DataFrame:
    """Count requests per month, borough and category."""
    return (
        requests.filter(HAS_SERIES_KEYS)
        .groupBy(*MONTH_COLUMNS, *SERIES_KEYS)
        .agg(*aliased_exprs(**TREND_COUNTS))
    )


def complaint_trends(months: DataFrame) -> DataFrame:
    """Add month-over-month and year-over-year changes and a rolling average to monthly counts.

    The windows are row-based, so a month without requests shifts the comparison. See
    ``analysis.trends.compute_calendar_changes`` for the calendar-based equivalent.
    """
    window_spec = (
        f"PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY {', '.join(MONTH_COLUMNS)}"
    )
    rolling_window = f"OVER ({window_spec} ROWS 2 PRECEDING)"
    windowed_df = months.select(
        "*",
        *aliased_exprs(
            one_back=f"lag(total_requests) OVER ({window_spec})",
            twelve_back=f"lag(total_requests, 12) OVER ({window_spec})",
            recent_requests=f"sum(total_requests) {rolling_window}",
            recent_months=f"count(*) {rolling_window}",
        ),
    )
    return windowed_df.select(
        *MONTH_COLUMNS,
        *SERIES_KEYS,
        *aliased_exprs(surrogate_key=surrogate_key(*MONTH_COLUMNS, *SERIES_KEYS)),
        *TREND_COUNTS,
        *aliased_exprs(
            open_rate_pct=percent("open_requests", "total_requests"),
            mom_change_pct=percent_change("total_requests", "one_back"),
            yoy_change_pct=percent_change("total_requests", "twelve_back"),
            rolling_3m_avg=ratio("recent_requests", "recent_months", 1),
        ),
    )


def aggregate_monthly_agency_metrics(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compute counts and response times per month and agency; ``as_of`` is the overdue cutoff."""
    profile_df = build_response_profile(
        requests.filter("agency IS NOT NULL"),
        [*MONTH_COLUMNS, "agency"],
        (50, 95),
        overdue_requests=f"is_open_ticket AND due_date < {literal(as_of)}",
    )
    return profile_df.select(
        *MONTH_COLUMNS,
        "agency",
        "total_requests",
        *aliased_exprs(open_requests="total_requests - closed_requests"),
        "closed_requests",
        "overdue_requests",
        *aliased_exprs(
            avg_response_hours=mean_hours(),
            median_response_hours=percentile_hours(50),
            p95_response_hours=percentile_hours(95),
        ),
    )


def build_agency_performance(months: DataFrame, agencies: DataFrame) -> DataFrame:
    """Add rates, volume change, performance tier and each agency's current name and category."""
    labels_df = agencies.select("agency", "agency_name", "agency_category")
    previous_total = f"lag(total_requests) OVER (PARTITION BY agency ORDER BY {', '.join(MONTH_COLUMNS)})"
    return (
        months.select("*", *aliased_exprs(one_back=previous_total))
        .join(labels_df, "agency", "left")
        .select(
            *MONTH_COLUMNS,
            "agency",
            *aliased_exprs(
                surrogate_key=surrogate_key(*MONTH_COLUMNS, "agency"),
                agency_key=surrogate_key("agency"),
            ),
            "agency_name",
            "agency_category",
            "total_requests",
            "open_requests",
            "closed_requests",
            "overdue_requests",
            "avg_response_hours",
            "median_response_hours",
            "p95_response_hours",
            *aliased_exprs(
                closure_rate_pct=percent("closed_requests", "total_requests"),
                overdue_rate_pct=percent("overdue_requests", "open_requests"),
                mom_volume_change_pct=percent_change("total_requests", "one_back"),
            ),
        )
        .withColumn("performance_tier", performance_tier())
    )


def build_seasonal_patterns(requests: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate request volume by category, hour, weekday and month across all years.

    An ``hourly_index`` of 100 equals the average volume of the rows with the same category and
    weekday. Each input row counts as ``weight`` requests.
    """
    grain = (*TIME_OF_WEEK_KEYS, "created_month")
    weekday_window = "OVER (PARTITION BY complaint_category, created_dow)"
    counts_df = (
        requests.filter("complaint_category IS NOT NULL")
        .groupBy(*grain)
        .agg(*aliased_exprs(total_requests=f"sum({weight})"))
        .select(
            "*",
            *aliased_exprs(
                in_category="sum(total_requests) OVER (PARTITION BY complaint_category)"
            ),
        )
        .select(
            "*",
            *aliased_exprs(
                on_weekday=f"sum(total_requests) {weekday_window}",
                peers=f"count(*) {weekday_window}",
            ),
        )
    )
    return counts_df.select(
        *grain,
        *aliased_exprs(
            surrogate_key=surrogate_key(*grain),
            day_name=day_name("created_dow"),
            month_name=month_name("created_month"),
            season=season("created_month"),
        ),
        "total_requests",
        *aliased_exprs(
            pct_of_category=percent("total_requests", "in_category", 3),
            hourly_index=percent("total_requests * peers", "on_weekday"),
        ),
    )


def build_neighborhood_heat_map(requests: DataFrame) -> DataFrame:
    """Count requests per community board and council district, with their share of the borough total."""
    borough_total = "sum(total_requests) OVER (PARTITION BY borough)"
    return (
        requests.filter("borough IS NOT NULL")
        .groupBy("borough", "community_board", "council_district")
        .agg(*aliased_exprs(total_requests="count(*)"))
        .select(
            "*",
            *aliased_exprs(pct_of_borough=f"100 * total_requests / {borough_total}"),
        )
    )
