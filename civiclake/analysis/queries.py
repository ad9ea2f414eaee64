"""Named queries that analyse the requests in ``service_requests``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.analysis import backlog, estimates, incidents, lateness, service, trends
from civiclake.dataset import Dataset

# Default as-of timestamp for computing the age of open tickets.
LAST_LOAD = datetime(2025, 12, 24, 6)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per load day that a creation-time cursor with a one-hour overlap would miss."""
    return lateness.audit_late_arrivals(
        Dataset(spark, data_dir).table("service_requests")
    )


def unresolved_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank community boards by open request rate."""
    return service.rank_boards_by_open_rate(Dataset(spark, data_dir).silver())


def response_time_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each complaint type's response times per borough with its citywide median."""
    return service.compute_response_times_by_type(Dataset(spark, data_dir).silver())


def agency_time_to_close(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_LOAD
) -> DataFrame:
    """Estimate time to close per agency, slowest first, accounting for tickets still open."""
    return service.estimate_time_to_close(Dataset(spark, data_dir).silver(), as_of)


def agency_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closures, reopenings, reclassifications and reassignments per agency."""
    dataset = Dataset(spark, data_dir)
    return service.compute_rework_metrics(
        dataset.table("service_requests"), dataset.rules
    )


def category_trend_slopes(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2025
) -> DataFrame:
    """Compute the request volume trend for each borough and complaint category."""
    monthly_df = Dataset(spark, data_dir).gold().mart_complaint_trends
    return trends.compute_trend_slopes(monthly_df, first_year, last_year)


def trends_calendar_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes, treating missing months as zero."""
    return trends.compute_calendar_changes(
        Dataset(spark, data_dir).gold().mart_complaint_trends
    )


def daily_open_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Count each agency's open tickets at the end of every day."""
    return backlog.compute_daily_backlog(
        Dataset(spark, data_dir).silver(), first_day, last_day
    )


def overdue_ticket_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_LOAD
) -> DataFrame:
    """Count open and overdue tickets by agency and age bucket."""
    return backlog.compute_ticket_aging(Dataset(spark, data_dir).silver(), as_of)


def repeat_request_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of repeated complaints with the same type and tax lot."""
    return incidents.find_repeat_episodes(Dataset(spark, data_dir).silver(also=["bbl"]))


def duplicate_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests that report the same incident, matching on type, time and location."""
    return incidents.assign_incident_groups(
        Dataset(spark, data_dir).silver(also=["bbl"])
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-volume grid cells into regions for the heat map."""
    return incidents.find_hotspots(Dataset(spark, data_dir).silver())


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-time percentiles per agency and citywide."""
    return estimates.estimate_response_percentiles(Dataset(spark, data_dir).silver())


def approx_distinct_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tax lots and complaint types per borough, by year and overall."""
    return estimates.distinct_lots(Dataset(spark, data_dir).silver(also=["bbl"]))
