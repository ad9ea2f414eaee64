"""Named queries that refresh the full dashboard or compute a single report directly from Bronze."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.dataset import Dataset
from civiclake.gold.dimensions import AGENCY_INPUTS, LOCATION_INPUTS
from civiclake.reports import agencies, boroughs, overview, response_times, trends
from civiclake.reports.dashboard import refresh_dashboard
from civiclake.session import create_small_df
from civiclake.storage.scratch import materialize


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, publish all reports from the stored tables, and return their row counts."""
    dataset = Dataset(spark, data_dir)
    dataset.store_gold()
    row_counts = refresh_dashboard(dataset.warehouse)
    return create_small_df(
        spark, row_counts.items(), "report_name string, row_count bigint"
    )


def report_total_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPIs, formatted for display."""
    return overview.total_kpis(Dataset(spark, data_dir).gold())


def report_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide request counts per month."""
    return overview.monthly_volume(Dataset(spark, data_dir).gold())


def report_borough_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's volume, mean response time and open rate."""
    return overview.borough_totals(Dataset(spark, data_dir).gold())


def report_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top categories by request count, with their mean volume per month and borough."""
    return overview.top_categories(Dataset(spark, data_dir).gold())


def report_response_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of closed requests across response-time buckets."""
    return overview.response_buckets(Dataset(spark, data_dir).gold())


def report_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's date range, row count and last refresh time."""
    return overview.data_coverage(Dataset(spark, data_dir).gold())


def report_agency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's volume, closure rate, response times and tier."""
    return agencies.agency_summary(Dataset(spark, data_dir).gold(saving=AGENCY_INPUTS))


def report_agency_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agencies with the highest closure rate."""
    return agencies.agency_closure_rates(Dataset(spark, data_dir).gold())


def report_fastest_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agencies with the shortest median response time."""
    return agencies.fastest_agencies(Dataset(spark, data_dir).gold())


def report_agency_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's monthly volume, closure rate, response time and overdue tickets."""
    return agencies.agency_monthly(Dataset(spark, data_dir).gold())


def report_agency_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize agency categories using unweighted averages of their agencies' metrics."""
    return agencies.agency_categories(
        Dataset(spark, data_dir).gold(saving=AGENCY_INPUTS)
    )


def report_borough_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's volume, response time, open/closure rates and complaint type count."""
    fact_df = (
        Dataset(spark, data_dir)
        .gold()
        .fact_requests.select(*boroughs.SCORECARD_INPUT_COLUMNS)
    )
    return boroughs.score_boroughs(materialize(fact_df).rows)


def report_borough_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly request counts per borough."""
    return boroughs.borough_monthly(Dataset(spark, data_dir).gold())


def report_borough_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by borough and complaint category."""
    return boroughs.borough_categories(Dataset(spark, data_dir).gold())


def report_response_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average monthly response time for each borough and category."""
    return boroughs.response_heatmap(Dataset(spark, data_dir).gold())


def report_top_community_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community boards with the most requests."""
    return boroughs.top_community_boards(
        Dataset(spark, data_dir).gold(saving=LOCATION_INPUTS)
    )


def report_response_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact citywide response-time statistics over all closed requests."""
    return response_times.response_overall(Dataset(spark, data_dir).gold())


def report_response_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the monthly response-time statistics for each borough."""
    return response_times.response_by_borough(Dataset(spark, data_dir).gold())


def report_sla_by_borough_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average SLA breach rate by borough and category, highest first."""
    return response_times.sla_by_borough_category(Dataset(spark, data_dir).gold())


def report_response_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide response times and the SLA breach rate by month."""
    return response_times.response_monthly(Dataset(spark, data_dir).gold())


def report_slowest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint categories with the longest average response time."""
    return response_times.slowest_categories(Dataset(spark, data_dir).gold())


def report_category_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's year-over-year volume change for the latest year, even if partial."""
    return trends.category_year_change(Dataset(spark, data_dir).gold())


def report_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly request counts per category."""
    return trends.category_monthly(Dataset(spark, data_dir).gold())


def report_hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by category and hour of day."""
    return trends.hourly_patterns(Dataset(spark, data_dir).gold())


def report_seasonal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by season and category."""
    return trends.seasonal_volume(Dataset(spark, data_dir).gold())


def report_channel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly request counts for the phone, online and mobile channels."""
    return trends.channel_trends(Dataset(spark, data_dir).gold())


def report_weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday volume for each category."""
    return trends.weekend_share(Dataset(spark, data_dir).gold())
