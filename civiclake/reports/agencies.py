"""Agency page reports: request volume, closure rates and response times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from civiclake.functions.numbers import unweighted_mean
from civiclake.functions.sql import aliased_exprs
from civiclake.gold.star import Gold
from civiclake.reports.shapes import month_column

TOP_AGENCIES = 20


def agency_summary(gold: Gold) -> DataFrame:
    """Return each agency's volume, closure rate, response times and tier."""
    return gold.dim_agency.drop("agency_key").orderBy(desc("total_requests"), "agency")


def agency_closure_rates(gold: Gold) -> DataFrame:
    """Return the agencies with the highest closure rate."""
    rates_df = gold.dim_agency.select("agency", "agency_category", "closure_rate_pct")
    return rates_df.orderBy(desc("closure_rate_pct"), "agency").limit(TOP_AGENCIES)


def fastest_agencies(gold: Gold) -> DataFrame:
    """Return the agencies with the shortest median response time, excluding any with no closures."""
    return (
        gold.dim_agency.filter("avg_response_hours IS NOT NULL")
        .select(
            "agency", "agency_category", "median_response_hours", "p95_response_hours"
        )
        .orderBy("median_response_hours", "agency")
        .limit(TOP_AGENCIES)
    )


def agency_monthly(gold: Gold) -> DataFrame:
    """Return each agency's monthly volume, closure rate, response time and overdue tickets."""
    return gold.mart_agency_performance.select(
        "agency",
        month_column(),
        "total_requests",
        "closure_rate_pct",
        "avg_response_hours",
        "overdue_requests",
        "performance_tier",
    ).orderBy("agency", "month")


def agency_categories(gold: Gold) -> DataFrame:
    """Summarize agency categories using unweighted averages of their agencies' metrics."""
    categories_df = gold.dim_agency.groupBy("agency_category").agg(
        *aliased_exprs(
            avg_closure_rate=unweighted_mean("closure_rate_pct"),
            avg_response_hours=unweighted_mean("avg_response_hours"),
            median_response_hours=unweighted_mean("median_response_hours"),
            total_requests="sum(total_requests)",
            agency_count="count(*)",
        )
    )
    return categories_df.orderBy(desc("avg_closure_rate"), "agency_category")
