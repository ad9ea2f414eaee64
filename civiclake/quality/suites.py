"""Data quality suites that define each layer's contract with the next."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from civiclake.gold.star import GOLD_TABLES
from civiclake.quality.checks import Check
from civiclake.vocabulary import (
    BOROUGHS,
    DURATION_BUCKETS,
    HISTORY_START,
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    OTHER_CATEGORY,
    SOURCE_BOROUGHS,
    STATUSES,
)

# Minimum fraction of rows that must have a populated, valid field and a known borough, respectively.
MIN_NON_NULL_RATIO = 0.99
MIN_VALID_LOCATION_RATIO = 0.95

EXPECTED_YEARS = range(2020, 2027)
MIN_FACT_ROWS = 1000
MAX_RESPONSE_HOURS = 20 * 365 * 24
EARLIEST_FACT_DATE = datetime(2019, 12, 31)

BRONZE_SUITE = (
    Check("row_count", low=1),
    *(
        Check("exists", column)
        for column in (
            "unique_key",
            "created_date",
            "complaint_type",
            "agency",
            "borough",
            "status",
        )
    ),
    Check("not_null", "unique_key"),
    Check("not_null", "created_date", mostly=MIN_NON_NULL_RATIO),
    Check("not_null", "complaint_type", mostly=MIN_NON_NULL_RATIO),
    Check("not_null", "agency", mostly=MIN_NON_NULL_RATIO),
    Check("unique", "unique_key", mostly=MIN_NON_NULL_RATIO),
    Check("length", "unique_key", 1, 50),
    Check("in_set", "borough", values=SOURCE_BOROUGHS, mostly=MIN_VALID_LOCATION_RATIO),
)

SILVER_SUITE = (
    Check("row_count", low=1),
    *(
        Check("not_null", column)
        for column in (
            "unique_key",
            "created_date",
            "is_open_ticket",
            "has_valid_geo",
            "cleaned_at",
        )
    ),
    Check("not_null", "borough", mostly=MIN_VALID_LOCATION_RATIO),
    Check("not_null", "agency", mostly=MIN_NON_NULL_RATIO),
    Check("not_null", "complaint_type", mostly=MIN_NON_NULL_RATIO),
    Check("unique", "unique_key"),
    Check("between", "created_date", low=HISTORY_START, mostly=MIN_NON_NULL_RATIO),
    Check("between", "latitude", *LATITUDE_RANGE, mostly=MIN_NON_NULL_RATIO),
    Check("between", "longitude", *LONGITUDE_RANGE, mostly=MIN_NON_NULL_RATIO),
    Check("between", "response_hours", low=0),
    Check("between", "created_month", 1, 12),
    Check("between", "created_dow", 0, 6),
    Check("in_set", "borough", values=BOROUGHS, mostly=MIN_VALID_LOCATION_RATIO),
    Check("in_set", "status", values=STATUSES, mostly=MIN_NON_NULL_RATIO),
    Check("in_set", "created_year", values=EXPECTED_YEARS),
)

_GOLD_CHECKS = (
    Check("row_count", low=MIN_FACT_ROWS),
    *(
        Check("not_null", column)
        for column in ("fact_key", "unique_key", "refreshed_at")
    ),
    Check("not_null", "complaint_type_key", mostly=MIN_NON_NULL_RATIO),
    Check("not_null", "agency_key", mostly=MIN_NON_NULL_RATIO),
    Check("unique", "fact_key"),
    Check("unique", "unique_key"),
    Check("between", "response_hours", 0, MAX_RESPONSE_HOURS),
    Check("in_set", "response_time_bucket", values=tuple(DURATION_BUCKETS)),
)

# Gold has no downstream layer to protect, so its checks only warn.
GOLD_SUITE = tuple(replace(check, blocking=False) for check in _GOLD_CHECKS)

# Checks keyed by layer. Runs accept custom suites for sources that need different thresholds.
type Suites = Mapping[str, Sequence[Check]]

LAYER_SUITES: Suites = {
    "bronze": BRONZE_SUITE,
    "silver": SILVER_SUITE,
    "gold": GOLD_SUITE,
}

# When the source redelivers updated requests, duplicate keys in Bronze are expected and only warn.
LATE_CHANGE_SUITES: Suites = {
    **LAYER_SUITES,
    "bronze": [
        replace(check, blocking=check.kind != "unique") for check in BRONZE_SUITE
    ],
}

# Invariants that consumers of a completed build rely on, besides referential integrity.
INVARIANT_CHECKS = {
    "silver": [Check("not_before", "closed_date", other="created_date")],
    **{
        name: [Check("row_count", low=1)]
        for name in GOLD_TABLES
        if name.startswith("mart_")
    },
}


def model_tests(categories: list[str], as_of: datetime) -> dict[str, list[Check]]:
    """Return the key, value and range tests for Silver and each Gold table."""

    def build_key_checks(*columns: str) -> list[Check]:
        return [
            Check(kind, column) for column in columns for kind in ("not_null", "unique")
        ]

    created_date_check = Check("not_null", "created_date")
    borough_warning = Check("in_set", "borough", values=BOROUGHS, blocking=False)
    closure_rate_check = Check("between", "closure_rate_pct", 0, 100)
    return {
        "silver": [
            *build_key_checks("unique_key"),
            created_date_check,
            borough_warning,
        ],
        "fact_requests": [
            *build_key_checks("fact_key", "unique_key"),
            created_date_check,
            borough_warning,
            Check("not_null", "status"),
            Check("in_set", "status", values=STATUSES),
            Check("between", "created_date", EARLIEST_FACT_DATE, as_of),
            Check("between", "response_hours", low=0),
        ],
        "dim_complaint_type": [
            *build_key_checks("complaint_type_key", "complaint_type"),
            Check("not_null", "complaint_category"),
            Check("in_set", "complaint_category", values=(*categories, OTHER_CATEGORY)),
        ],
        "dim_agency": [*build_key_checks("agency_key", "agency"), closure_rate_check],
        "dim_location": [
            *build_key_checks("location_key"),
            Check("not_null", "borough"),
            Check("in_set", "borough", values=BOROUGHS),
        ],
        "mart_response_time": [
            *build_key_checks("surrogate_key"),
            Check("between", "avg_response_hours", low=0),
            Check("between", "sla_breach_rate_pct", 0, 100),
        ],
        "mart_complaint_trends": [
            *build_key_checks("surrogate_key"),
            Check("between", "total_requests", 1),
        ],
        "mart_agency_performance": [
            *build_key_checks("surrogate_key"),
            closure_rate_check,
        ],
        "mart_seasonal_patterns": build_key_checks("surrogate_key"),
    }
