"""Publish all dashboard datasets from a single stored Gold build."""

from functools import partial

from civiclake.gold.star import StoredGold
from civiclake.reports import agencies, boroughs, overview, response_times, trends
from civiclake.session import run_concurrently
from civiclake.storage.table import Draft
from civiclake.storage.warehouse import Warehouse

REPORTS = {
    "report_total_kpis": overview.total_kpis,
    "report_monthly_volume": overview.monthly_volume,
    "report_borough_totals": overview.borough_totals,
    "report_top_categories": overview.top_categories,
    "report_response_buckets": overview.response_buckets,
    "report_data_coverage": overview.data_coverage,
    "report_agency_summary": agencies.agency_summary,
    "report_agency_closure_rates": agencies.agency_closure_rates,
    "report_fastest_agencies": agencies.fastest_agencies,
    "report_agency_monthly": agencies.agency_monthly,
    "report_agency_categories": agencies.agency_categories,
    "report_borough_scorecard": boroughs.borough_scorecard,
    "report_borough_monthly": boroughs.borough_monthly,
    "report_borough_categories": boroughs.borough_categories,
    "report_response_heatmap": boroughs.response_heatmap,
    "report_top_community_boards": boroughs.top_community_boards,
    "report_response_overall": response_times.response_overall,
    "report_response_by_borough": response_times.response_by_borough,
    "report_sla_by_borough_category": response_times.sla_by_borough_category,
    "report_response_monthly": response_times.response_monthly,
    "report_slowest_categories": response_times.slowest_categories,
    "report_category_year_change": trends.category_year_change,
    "report_category_monthly": trends.category_monthly,
    "report_hourly_patterns": trends.hourly_patterns,
    "report_seasonal_volume": trends.seasonal_volume,
    "report_channel_trends": trends.channel_trends,
    "report_weekend_share": trends.weekend_share,
}


def refresh_dashboard(warehouse: Warehouse) -> dict[str, int]:
    """Overwrite all dashboard datasets and return their row counts.

    All datasets are staged before any is published, so a failed write leaves the dashboard intact.
    """
    gold = StoredGold.read(warehouse)

    def stage_report(name: str) -> Draft:
        return warehouse.report(name).draft(REPORTS[name](gold))

    drafts = run_concurrently(
        warehouse.spark, [partial(stage_report, name) for name in REPORTS]
    )
    for draft in drafts:
        draft.replace()
    return {name: draft.count for name, draft in zip(REPORTS, drafts, strict=True)}
