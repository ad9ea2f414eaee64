"""Tests for the cleaning rules, using hand-written cases, and the Silver load jobs."""

import math

from civiclake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from civiclake.silver import load
from civiclake.silver.clean import clean_requests
from civiclake.silver.history import build_version_history
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    at,
    delivery,
    collect_dicts,
    make_input_df,
    stopped_before_publishing,
    collect_tuples,
)

# (Input overrides, expected Silver values). The base record is created Monday 2024-03-04 at 10:00.
CLEANING_CASES = [
    ({"borough": "Unspecified"}, {"borough": None, "has_unknown_borough": True}),
    (
        {"borough": " staten  island"},
        {"borough": "STATEN ISLAND", "has_unknown_borough": False},
    ),
    (
        {"complaint_type": "Noise Residential"},
        {"complaint_type": "NOISE - RESIDENTIAL"},
    ),
    (
        {"complaint_type": " "},
        {"complaint_type": None, "has_null_complaint_type": True},
    ),
    ({"status": "Started"}, {"status": "IN_PROGRESS"}),
    ({"status": "Cancel"}, {"status": "CANCEL"}),
    ({"city": " Old  Town ", "bbl": " 1 "}, {"city": "Old  Town", "bbl": " 1 "}),
    (
        {"closed_date": "2024-03-04 10:00"},
        {"response_hours": 0.0, "is_open_ticket": False},
    ),
    (
        {"closed_date": "2024-03-04 09:00"},
        {
            "closed_date": None,
            "is_open_ticket": True,
            "has_negative_response_time": True,
        },
    ),
    (
        {},
        {"created_dow": 0, "response_hours": None, "has_negative_response_time": False},
    ),
    (
        {"created_date": "2024-01-05 07:59"},
        {"is_weekend": False, "is_after_hours": True},
    ),
    (
        {"created_date": "2024-01-06 08:00"},
        {"is_weekend": True, "is_after_hours": False},
    ),
    ({"created_date": "2024-01-07 17:59"}, {"created_dow": 6, "is_after_hours": False}),
    (
        {"created_date": "2024-01-08 18:00"},
        {"is_weekend": False, "is_after_hours": True},
    ),
    ({"latitude": 40.4, "longitude": -74.3}, {"latitude": 40.4, "has_valid_geo": True}),
    ({"latitude": 40.7}, {"latitude": None, "has_valid_geo": False}),
    (
        {"latitude": math.nan, "longitude": -74.0},
        {"longitude": None, "has_valid_geo": False},
    ),
]


def test_cleaning_rules(spark, rules):
    rows = [
        delivery(str(i), **overrides) for i, (overrides, _) in enumerate(CLEANING_CASES)
    ]
    cleaned_by_key = {
        int(row["unique_key"]): row
        for row in collect_dicts(clean_requests(make_input_df(spark, rows), rules))
    }
    for i, (overrides, expected) in enumerate(CLEANING_CASES):
        assert {
            column: cleaned_by_key[i][column] for column in expected
        } == expected, overrides


def test_cleaning_is_idempotent(spark, rules):
    bronze_df = make_input_df(
        spark, odd_rows.generate_edge_case_tables()["service_requests"]
    )
    cleaned_df = clean_requests(bronze_df, rules).select(*BRONZE_SCHEMA)
    assert collect_tuples(
        clean_requests(cleaned_df, rules), *BRONZE_SCHEMA
    ) == collect_tuples(cleaned_df)


def test_deduplication_keeps_latest_record_and_breaks_ties_by_id(spark, rules):
    load_times = {"A": "2024-01-01", "B": "2024-01-03", "C": "2024-01-03", "D": None}
    rows = [
        delivery("key", agency=agency, loaded_at=ts)
        for agency, ts in load_times.items()
    ]
    cleaned_df = clean_requests(make_input_df(spark, [*rows, delivery("key ")]), rules)
    assert collect_tuples(cleaned_df, "unique_key", "agency") == [
        ("key", "C"),
        ("key ", "DOT"),
    ]


def test_cleaning_parses_string_timestamps_and_skips_missing_columns(spark, rules):
    bronze_df = make_input_df(spark, [delivery("a")]).drop(
        "closed_date", "descriptor", "city"
    )
    cleaned_df = clean_requests(
        bronze_df.selectExpr("*", "'2024-03-04T12:30:00' AS closed_date"), rules
    )
    assert collect_tuples(cleaned_df, "response_hours") == [(2.5,)]


def test_rebuild_sets_cleaned_at_reports_counts_and_never_empties_silver(
    spark, warehouse, rules
):
    silver = warehouse.silver
    empty_result = load.rebuild(silver, warehouse.bronze.read(), rules)
    assert (
        empty_result == load.SilverRun(empty_result.cleaned_at, 0, 0, 0)
        and not silver.exists()
    )

    result = load.rebuild(silver, make_input_df(spark, map(delivery, "aab")), rules)
    assert (
        result == load.SilverRun(result.cleaned_at, 3, 2, 2)
        and result.dropped_rows == 1
    )
    load.rebuild(silver, make_input_df(spark, []), rules)
    with stopped_before_publishing(silver):
        load.rebuild(silver, make_input_df(spark, [delivery("c")]), rules)
    assert collect_tuples(silver.read(), "unique_key", "cleaned_at") == [
        (k, result.cleaned_at) for k in "ab"
    ]
    assert silver.read().dtypes == list(SILVER_SCHEMA.items())


def test_catch_up_loads_updates_missed_by_high_water_mark(spark, warehouse, rules):
    bronze = warehouse.bronze
    silver = warehouse.silver
    bronze.append(make_input_df(spark, [delivery("a")]))
    load.catch_up(silver, bronze, rules)
    second_batch = [
        delivery("a", status="Closed"),
        delivery("b", created_date="2024-04-01"),
    ]
    bronze.append(make_input_df(spark, second_batch))

    assert load.load_new_requests(silver, bronze.read(), rules).input_rows == 1
    assert collect_tuples(silver.read(), "unique_key", "status") == [
        ("a", "OPEN"),
        ("b", "OPEN"),
    ]
    version = silver.manifest().version
    assert load.load_new_requests(silver, bronze.read(), rules).input_rows == 0
    assert silver.manifest().version == version

    assert load.catch_up(silver, bronze, rules).input_rows == 2
    assert collect_tuples(silver.read(), "unique_key", "status") == [
        ("a", "CLOSED"),
        ("b", "OPEN"),
    ]
    assert load.catch_up(silver, bronze, rules).input_rows == 0


def test_merging_out_of_order_and_replayed_batches_matches_rebuild(
    spark, warehouse, rules
):
    rows = odd_rows.deliveries(odd_rows.STORED_TIMES, 200, seed=5)
    for batch in (rows[150:], rows[:70], rows[60:150], rows[:70]):
        load.merge_changes(warehouse.silver, make_input_df(spark, batch), rules)
    merged_df = warehouse.silver.read().drop("cleaned_at")
    assert_same_rows(
        collect_dicts(merged_df),
        collect_dicts(clean_requests(make_input_df(spark, rows), rules)),
    )


def test_merges_records_from_different_loaders(spark, warehouse, rules):
    load.rebuild(warehouse.silver, make_input_df(spark, map(delivery, "ab")), rules)
    update_df = make_input_df(
        spark, [delivery("a", status="Closed", loaded_at="2025-01-01")]
    )
    api_update_df = update_df.drop("row_id").selectExpr(
        "*", "7L AS page_id", "1 AS record_no"
    )
    load.merge_changes(warehouse.silver, api_update_df, rules)
    merged_rows = collect_tuples(
        warehouse.silver.read(), "unique_key", "status", "page_id"
    )
    assert merged_rows == [("a", "CLOSED", 7), ("b", "OPEN", None)]


def test_history_adds_version_only_when_normalized_values_change(spark, rules):
    status_updates = {
        None: "Open",
        "2024-01-02": " OPEN",
        "2024-01-03": "Closed",
        "2024-01-04": "open",
    }
    rows = [
        delivery("a", loaded_at=ts, status=status)
        for ts, status in status_updates.items()
    ]
    history_df = build_version_history(make_input_df(spark, rows + rows), rules)
    columns = (
        "version_no",
        "status",
        "deliveries",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert collect_tuples(history_df, *columns) == [
        (1, "OPEN", 2, None, at("2024-01-03"), False),
        (2, "CLOSED", 1, at("2024-01-03"), at("2024-01-04"), False),
        (3, "OPEN", 1, at("2024-01-04"), None, True),
    ]
