"""Overview page reports: headline KPIs and high-level summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, desc, lit

from civiclake.functions.numbers import percent, ratio
from civiclake.functions.sql import aliased_exprs, sql_position
from civiclake.gold.response import mean_hours, build_response_profile
from civiclake.gold.star import Gold
from civiclake.reports.shapes import month_column, open_rate, sum_requests_by
from civiclake.vocabulary import DURATION_BUCKETS

TOP_CATEGORIES = 10


def total_kpis(gold: Gold) -> DataFrame:
    """Return the four headline KPIs, formatted for display."""

    def format_with_unit(metric: Column, unit: str) -> Column:
        return concat(metric.cast("decimal(20, 1)"), lit(unit))

    totals_df = build_response_profile(
        gold.fact_requests, [], marked_closed="status = 'CLOSED'"
    )
    return totals_df.select(
        *aliased_exprs(
            total_requests="format_number(total_requests, 0)",
            open_tickets="format_number(total_requests - closed_requests, 0)",
            avg_response_hours=format_with_unit(mean_hours(), "h"),
            closure_rate=format_with_unit(
                percent("marked_closed", "total_requests"), "%"
            ),
        )
    )


def monthly_volume(gold: Gold) -> DataFrame:
    """Return citywide request counts per month."""
    return sum_requests_by(gold.mart_complaint_trends, month_column()).orderBy("month")


def borough_totals(gold: Gold) -> DataFrame:
    """Return each borough's volume, mean response time and open rate."""
    boroughs_df = build_response_profile(
        gold.fact_requests.filter("borough IS NOT NULL"), ["borough"]
    )
    return boroughs_df.select(
        "borough",
        "total_requests",
        *aliased_exprs(avg_response_hours=mean_hours(), open_rate_pct=open_rate()),
    ).orderBy(desc("total_requests"), "borough")


def top_categories(gold: Gold) -> DataFrame:
    """Return the top categories by request count, with their mean volume per month and borough."""
    categories_df = gold.mart_complaint_trends.groupBy("complaint_category").agg(
        *aliased_exprs(
            total_requests="sum(total_requests)",
            avg_monthly_volume=ratio("sum(total_requests)", "count(*)", 0),
        )
    )
    return categories_df.orderBy(desc("total_requests"), "complaint_category").limit(
        TOP_CATEGORIES
    )


def response_buckets(gold: Gold) -> DataFrame:
    """Return the distribution of closed requests across response-time buckets."""
    return (
        gold.fact_requests.filter("NOT is_open_ticket")
        .groupBy("response_time_bucket")
        .agg(*aliased_exprs(requests="count(*)"))
        .select("*", *aliased_exprs(all_closed="sum(requests) OVER ()"))
        .select(
            "response_time_bucket",
            *aliased_exprs(
                sort_order=sql_position("response_time_bucket", DURATION_BUCKETS)
            ),
            "requests",
            *aliased_exprs(pct=percent("requests", "all_closed")),
        )
        .orderBy("sort_order")
    )


def data_coverage(gold: Gold) -> DataFrame:
    """Return the fact table's date range, row count and last refresh time."""
    return gold.fact_requests.select(
        *aliased_exprs(
            data_from="date(min(created_date))",
            data_through="date(max(created_date))",
            total_fact_rows="count(*)",
            last_refreshed_at="max(refreshed_at)",
        )
    )
