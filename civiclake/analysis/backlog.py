"""Daily backlog and aging metrics for open tickets."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.functions.times import duration_bucket, elapsed_hours
from civiclake.operators.series import fill_gaps


def compute_daily_backlog(
    silver_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily opened and closed counts and the end-of-day backlog per agency.

    Each request is unpivoted into open and close events instead of one row per day it was open.
    Events outside the date range are clamped to the adjacent days, which gives the opening balance.
    """
    start_sql = literal(first_day)
    end_sql = literal(last_day)
    events_df = silver_df.filter("agency IS NOT NULL").selectExpr(
        "agency", "stack(2, created_date, true, closed_date, false) AS (time, opens)"
    )
    clamped_day_expr = f"least(greatest(date(time), {start_sql} - 1), {end_sql} + 1)"
    daily_counts_df = (
        events_df.filter("time IS NOT NULL")
        .groupBy("agency", *aliased_exprs(calendar_day=clamped_day_expr))
        .agg(
            *aliased_exprs(
                opened_requests="count_if(opens)", closed_requests="count_if(NOT opens)"
            )
        )
    )
    cumulative_window = "OVER (PARTITION BY agency ORDER BY calendar_day)"
    return (
        fill_gaps(daily_counts_df, ["agency"], "calendar_day", start_sql, end_sql)
        .select(
            "*",
            *aliased_exprs(
                open_backlog=f"sum(opened_requests - closed_requests) {cumulative_window}"
            ),
        )
        .filter(f"calendar_day BETWEEN {start_sql} AND {end_sql}")
    )


def compute_ticket_aging(silver_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return open and overdue counts and the oldest ticket by agency and age bucket at ``as_of``."""
    as_of_sql = literal(as_of)
    oldest_expr = "min(struct(created_date, unique_key))"
    return (
        silver_df.filter(
            f"is_open_ticket AND agency IS NOT NULL AND created_date <= {as_of_sql}"
        )
        .withColumn("age", elapsed_hours("created_date", as_of_sql))
        .groupBy("agency", *aliased_exprs(age_bucket=duration_bucket("age")))
        .agg(
            *aliased_exprs(
                open_requests="count(*)",
                overdue_requests=f"count_if(due_date < {as_of_sql})",
                no_deadline_requests="count_if(due_date IS NULL)",
                oldest_created=f"{oldest_expr}.created_date",
                oldest_key=f"{oldest_expr}.unique_key",
            )
        )
    )
