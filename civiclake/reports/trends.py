"""Trends page reports: request volume over time by category and channel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from civiclake.functions.numbers import percent, percent_change
from civiclake.functions.sql import aliased_exprs, sql_position
from civiclake.gold.star import Gold
from civiclake.reports.shapes import month_column, sum_requests_by
from civiclake.vocabulary import SEASONS


def category_year_change(gold: Gold) -> DataFrame:
    """Return each category's year-over-year volume change for the latest year, even if partial."""
    yearly_df = sum_requests_by(
        gold.mart_complaint_trends, "complaint_category", "created_year"
    )
    return (
        yearly_df.select(
            "*", *aliased_exprs(years_back="max(created_year) OVER () - created_year")
        )
        .groupBy("complaint_category")
        .agg(
            *aliased_exprs(
                current_year_total="sum(if(years_back = 0, total_requests, 0))",
                prior_year_total="sum(if(years_back = 1, total_requests, 0))",
            )
        )
        .withColumn(
            "yoy_change_pct", percent_change("current_year_total", "prior_year_total")
        )
        .orderBy(desc_nulls_last("yoy_change_pct"), "complaint_category")
    )


def category_monthly(gold: Gold) -> DataFrame:
    """Return monthly request counts per category."""
    monthly_df = sum_requests_by(
        gold.mart_complaint_trends, month_column(), "complaint_category"
    )
    return monthly_df.orderBy("month", "complaint_category")


def hourly_patterns(gold: Gold) -> DataFrame:
    """Return request counts by category and hour of day."""
    hour_column = col("created_hour").alias("hour")
    hourly_df = sum_requests_by(
        gold.mart_seasonal_patterns, "complaint_category", hour_column
    )
    return hourly_df.orderBy("complaint_category", "hour")


def seasonal_volume(gold: Gold) -> DataFrame:
    """Return request counts by season and category."""
    group_keys = (
        "season",
        "complaint_category",
        *aliased_exprs(sort_order=sql_position("season", SEASONS)),
    )
    return sum_requests_by(gold.mart_seasonal_patterns, *group_keys).orderBy(
        "sort_order", "complaint_category"
    )


def channel_trends(gold: Gold) -> DataFrame:
    """Return monthly request counts for the phone, online and mobile channels."""
    channel_aggs = {
        channel: f"sum({channel}_requests)" for channel in ("phone", "online", "mobile")
    }
    return (
        gold.mart_complaint_trends.groupBy(month_column())
        .agg(*aliased_exprs(**channel_aggs))
        .orderBy("month")
    )


def weekend_share(gold: Gold) -> DataFrame:
    """Compare weekend and weekday volume for each category."""
    categories_df = gold.mart_complaint_trends.groupBy("complaint_category").agg(
        *aliased_exprs(
            weekend_total="sum(weekend_requests)",
            weekday_total="sum(total_requests - weekend_requests)",
            weekend_pct=percent("sum(weekend_requests)", "sum(total_requests)"),
        )
    )
    return categories_df.orderBy(desc("weekend_pct"), "complaint_category")
