"""Test dimensions, marts, reports and analyses on six synthetic requests with hand-computed results.

key  created           agency  type     borough  hours to close   channel
a    Mon 2024-01-01    DOT     Pothole  Queens   10               phone
b    Sat 2024-01-06    DOT     Pothole  Queens   20               online
c    Mon 2024-01-08    DOT     Pothole  Queens   90               phone
d    Mon 2024-03-04    DOT     Pothole  Queens   open, overdue    mobile
e    Mon 2024-03-04    DEP     Noise    Bronx    200              phone
f    Mon 2023-03-06    DEP     Noise    Bronx    open, status says closed
"""

from datetime import date, timedelta

import pytest

from civiclake.analysis import backlog, service, trends
from civiclake.analysis.lateness import audit_late_arrivals
from civiclake.gold.build import build_gold
from civiclake.reports.dashboard import REPORTS
from civiclake.schemas import INPUT_TABLES, to_ddl
from civiclake.session import create_small_df
from civiclake.silver.load import rebuild
from civiclake.sources.rules import Rules
from civiclake.storage.warehouse import Warehouse
from tests.support import at, delivery, make_input_df, collect_tuples

AS_OF = at("2024-03-06 10:00")
ROADS = ("QUEENS", "Roads")
NOISE = ("BRONX", "Other")
KEYS = ("surrogate_key", "complaint_type_key", "agency_key", "location_key")


def request(
    key: str, created: str, hours: int | None, channel: str | None, **fields
) -> dict:
    closed = {
        "closed_date": at(created) + timedelta(hours=hours or 0),
        "status": "Closed",
    }
    defaults = {"community_board": "07 QUEENS", "open_data_channel_type": channel}
    return delivery(
        key, created_date=created, **defaults | (closed if hours else {}) | fields
    )


IN_BRONX = {
    "agency": "DEP",
    "complaint_type": "Noise",
    "borough": "Bronx",
    "community_board": "x",
}
REQUESTS = [
    request("a", "2024-01-01 10:00", 10, "PHONE", latitude=40.5, longitude=-74.0),
    request("b", "2024-01-06 20:00", 20, "ONLINE", latitude=40.75, longitude=-73.75),
    request("c", "2024-01-08 10:00", 90, "PHONE", agency_name="Transport"),
    request("d", "2024-03-04 10:00", None, "MOBILE", due_date="2024-03-05"),
    request("e", "2024-03-04 10:00", 200, "PHONE", **IN_BRONX),
    request("f", "2023-03-06 10:00", None, None, status="Closed", **IN_BRONX),
]

DEP = ("DEP", "DEP", "Other", 2, 100.0, 200.0, 200.0, 200.0, "EXCELLENT")
DOT = ("DOT", "Transport", "Streets", 4, 75.0, 40.0, 20.0, 83.0, "FAIR")

EXPECTED_TABLES = {
    "dim_complaint_type": [
        ("NOISE", "noise", "Other", 2, False),
        ("POTHOLE", "pothole", "Roads", 4, True),
    ],
    "dim_agency": [DEP, DOT],
    "dim_location": [
        ("BRONX", "x", None, 2, 1, 200.0, 50.0, "NOISE", None, None),
        ("QUEENS", "07 QUEENS", 7, 4, 1, 40.0, 25.0, "POTHOLE", 40.625, -73.875),
    ],
    "mart_response_time": [
        (
            2024,
            1,
            *ROADS,
            3,
            40.0,
            20.0,
            15.0,
            55.0,
            83.0,
            10.0,
            90.0,
            33.3,
            2,
            0,
            1,
            0,
            0,
        ),
        (2024, 3, *NOISE, 1, *[200.0] * 7, 100.0, 0, 0, 0, 1, 0),
    ],
    "mart_complaint_trends": [
        (2023, 3, *NOISE, 1, 1, 0, 0, 0, 0, 0, 0, 100.0, None, None, 1.0),
        (2024, 1, *ROADS, 3, 0, 3, 1, 1, 2, 1, 0, 0.0, None, None, 3.0),
        (2024, 3, *NOISE, 1, 0, 1, 0, 0, 1, 0, 0, 0.0, 0.0, None, 1.0),
        (2024, 3, *ROADS, 1, 1, 0, 0, 0, 0, 0, 1, 100.0, -66.7, None, 2.0),
    ],
    "mart_seasonal_patterns": [
        ("Other", 10, 0, 3, "Monday", "March", "Spring", 2, 100.0, 100.0),
        ("Roads", 10, 0, 1, "Monday", "January", "Winter", 2, 50.0, 133.3),
        ("Roads", 10, 0, 3, "Monday", "March", "Spring", 1, 25.0, 66.7),
        ("Roads", 20, 5, 1, "Saturday", "January", "Winter", 1, 25.0, 100.0),
    ],
}

EXPECTED_REPORTS = {
    "total_kpis": [("6", "2", "80.0h", "83.3%")],
    "monthly_volume": [("2023-03", 1), ("2024-01", 3), ("2024-03", 2)],
    "borough_totals": [("BRONX", 2, 200.0, 50.0), ("QUEENS", 4, 40.0, 25.0)],
    "top_categories": [("Other", 2, 1.0), ("Roads", 4, 2.0)],
    "response_buckets": [
        ("SAME_DAY", 1, 2, 50.0),
        ("WITHIN_1_MONTH", 4, 1, 25.0),
        ("WITHIN_1_WEEK", 3, 1, 25.0),
    ],
    "data_coverage": [(date(2023, 3, 6), date(2024, 3, 4), 6)],
    "agency_summary": [DEP, DOT],
    "agency_closure_rates": [("DEP", "Other", 100.0), ("DOT", "Streets", 75.0)],
    "fastest_agencies": [
        ("DEP", "Other", 200.0, 200.0),
        ("DOT", "Streets", 20.0, 83.0),
    ],
    "agency_monthly": [
        ("DEP", "2023-03", 1, 0.0, None, 0, "NEEDS_IMPROVEMENT"),
        ("DEP", "2024-03", 1, 100.0, 200.0, 0, "EXCELLENT"),
        ("DOT", "2024-01", 3, 100.0, 40.0, 0, "EXCELLENT"),
        ("DOT", "2024-03", 1, 0.0, None, 1, "NEEDS_IMPROVEMENT"),
    ],
    "agency_categories": [
        ("Other", 100.0, 200.0, 200.0, 2, 1),
        ("Streets", 75.0, 40.0, 20.0, 4, 1),
    ],
    "borough_scorecard": [
        ("BRONX", 2, 200.0, 200.0, 50.0, 100.0, 1),
        ("QUEENS", 4, 40.0, 20.0, 25.0, 75.0, 1),
    ],
    "borough_monthly": [
        ("BRONX", "2023-03", 1),
        ("BRONX", "2024-03", 1),
        ("QUEENS", "2024-01", 3),
        ("QUEENS", "2024-03", 1),
    ],
    "borough_categories": [(*NOISE, 2), (*ROADS, 4)],
    "response_heatmap": [(*NOISE, 200.0), (*ROADS, 40.0)],
    "top_community_boards": [
        ("BRONX", "x", 2, 200.0, 50.0, "NOISE"),
        ("QUEENS", "07 QUEENS", 4, 40.0, 25.0, "POTHOLE"),
    ],
    "response_overall": [(80.0, 55.0, 17.5, 117.5, 183.5, 50.0, 50.0)],
    "response_by_borough": [
        ("BRONX", 200.0, 200.0, 200.0, 100.0),
        ("QUEENS", 20.0, 40.0, 83.0, 33.3),
    ],
    "sla_by_borough_category": [(*NOISE, 100.0, 1), (*ROADS, 33.3, 3)],
    "response_monthly": [
        ("2024-01", 20.0, 40.0, 33.3),
        ("2024-03", 200.0, 200.0, 100.0),
    ],
    "slowest_categories": [
        ("Other", 200.0, 200.0, 100.0, 1),
        ("Roads", 40.0, 83.0, 33.3, 3),
    ],
    "category_year_change": [("Other", 1, 1, 0.0), ("Roads", 4, 0, None)],
    "category_monthly": [
        ("2023-03", "Other", 1),
        ("2024-01", "Roads", 3),
        ("2024-03", "Other", 1),
        ("2024-03", "Roads", 1),
    ],
    "hourly_patterns": [("Other", 10, 2), ("Roads", 10, 3), ("Roads", 20, 1)],
    "seasonal_volume": [
        ("Spring", "Other", 1, 2),
        ("Spring", "Roads", 1, 1),
        ("Winter", "Roads", 4, 3),
    ],
    "channel_trends": [
        ("2023-03", 0, 0, 0),
        ("2024-01", 2, 1, 0),
        ("2024-03", 1, 0, 1),
    ],
    "weekend_share": [("Other", 0, 2, 0.0), ("Roads", 1, 3, 25.0)],
}


@pytest.fixture(scope="module")
def built(spark):
    rows = {
        "category_rules": [(1, "HOLE", "Roads")],
        "agency_groups": [("DOT", "Streets")],
    }
    tables = {
        name: create_small_df(spark, rows.get(name, []), to_ddl(columns))
        for name, columns in INPUT_TABLES.items()
    }
    warehouse = Warehouse.scratch(spark)
    rules = Rules.of(spark, tables)
    rebuild(warehouse.silver, make_input_df(spark, REQUESTS), rules)
    return warehouse.silver.read(), build_gold(warehouse, rules, AS_OF)


@pytest.mark.parametrize("name", EXPECTED_TABLES)
def test_gold_table_matches_expected_rows(built, name):
    assert (
        collect_tuples(getattr(built[1], name).drop(*KEYS, "refreshed_at"))
        == EXPECTED_TABLES[name]
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_expected_rows(built, name):
    report_df = REPORTS[name](built[1]).drop("last_refreshed_at")
    assert collect_tuples(report_df) == EXPECTED_REPORTS[name.removeprefix("report_")]


def test_backlog_includes_tickets_opened_before_start_date(built):
    backlog_df = backlog.compute_daily_backlog(
        built[0], date(2024, 1, 6), date(2024, 1, 8)
    )
    expected = [("DEP", 6, 0, 0, 1), ("DEP", 7, 0, 0, 1), ("DEP", 8, 0, 0, 1)]
    expected += [("DOT", 6, 1, 0, 1), ("DOT", 7, 0, 1, 0), ("DOT", 8, 1, 0, 1)]
    assert collect_tuples(backlog_df) == [
        (agency, date(2024, 1, day), *counts) for agency, day, *counts in expected
    ]


def test_open_tickets_are_bucketed_by_age(built):
    assert collect_tuples(backlog.compute_ticket_aging(built[0], AS_OF)) == [
        ("DEP", "OVER_1_MONTH", 1, 0, 1, at("2023-03-06 10:00"), "f"),
        ("DOT", "WITHIN_3_DAYS", 1, 1, 0, at("2024-03-04 10:00"), "d"),
    ]


def test_trend_slopes_treat_missing_months_as_zero(built):
    # January and March are 5.5 and 3.5 months before mid-year; all 12 squared offsets sum to 143.
    noise_slope = -3.5 / 143
    roads_slope = (-5.5 * 3 - 3.5) / 143
    assert collect_tuples(
        trends.compute_trend_slopes(built[1].mart_complaint_trends, 2024, 2024)
    ) == [
        (
            *NOISE,
            1,
            pytest.approx(noise_slope),
            pytest.approx(1200 * noise_slope / (1 / 12)),
            "down",
        ),
        (
            *ROADS,
            4,
            pytest.approx(roads_slope),
            pytest.approx(1200 * roads_slope / (4 / 12)),
            "down",
        ),
    ]


def test_late_arrival_audit_uses_cursor_from_previous_days(spark):
    times = {
        "late": "08:59",
        "edge": "09:00",
        "equal": "10:00",
        "new": "10:01",
        "first": "07:00",
    }
    second_batch = [
        delivery(key, created_date=f"2024-03-04 {time}", loaded_at="2024-06-02")
        for key, time in times.items()
    ]
    assert collect_tuples(
        audit_late_arrivals(
            make_input_df(spark, [delivery("first"), *second_batch, second_batch[0]])
        )
    ) == [
        (date(2024, 6, 1), None, 1, 1, 0, 0, 0),
        (date(2024, 6, 2), at("2024-03-04 10:00"), 5, 1, 2, 2, 1),
    ]


def test_rework_counts_first_closures_and_changes_to_and_from_null(spark, rules):
    closed = {"closed_date": "2024-03-05"}
    closed_before_created = {"closed_date": "2024-03-01"}
    rows = [
        delivery("closed from the start", **closed),
        delivery("closed from the start", closed_date="2024-03-06"),
        delivery("never really closed"),
        delivery("never really closed", **closed_before_created),
        delivery("back and forth", **closed),
        delivery("back and forth", complaint_type=None),
        delivery("back and forth", agency="DEP", **closed),
        delivery("back and forth", agency=None, **closed),
    ]
    assert collect_tuples(
        service.compute_rework_metrics(make_input_df(spark, rows), rules)
    ) == [
        ("DEP", 1, 0, 0, 1),
        ("DOT", 2, 1, 2, 1),
    ]
