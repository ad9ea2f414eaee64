"""Tests for the query plan properties required to run at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from civiclake.bronze.records import parse_records
from civiclake.catalog import discover_queries
from civiclake.gold.dimensions import build_locations
from civiclake.gold.queries import fact_lookback_refresh
from civiclake.operators.merge import partition_filter_sql
from civiclake.schemas import MONTH_COLUMNS
from civiclake.silver.load import rebuild
from civiclake.sources.landed import parse_page_records
from civiclake.sources.tables import read_table
from tests.support import delivery, make_input_df, count_shuffled_rows


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_final_plan(
        discover_queries()[name](spark, str(data_root / "sf0.001"))
    )


def test_reports_prune_columns_and_partially_deduplicate_before_shuffle(plan_of):
    plan = plan_of("report_borough_totals")
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == [
        "row_id",
        "unique_key",
        "created_date",
        "closed_date",
        "borough",
        "loaded_at",
    ]
    assert re.search(
        r"Exchange hashpartitioning\(unique_key.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "report_response_overall",
        "report_response_by_borough",
        "report_fastest_agencies",
        "response_time_by_type",
        "daily_open_backlog",
        "repeat_request_episodes",
    ],
)
def test_query_scans_once_and_avoids_expensive_operators(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert not re.search(
        r"Cartesian|NestedLoop|percentile\(|collect_list|EvalPython", plan
    )


def test_joins_for_unused_percentiles_and_names_are_eliminated(plan_of):
    assert "Join" not in plan_of("report_agency_monthly")


def test_filter_does_not_duplicate_json_parsing(spark, data_root):
    pages_df = read_table(spark, str(data_root / "sf0.001"), "api_pages")
    loaded_df = parse_records(parse_page_records(pages_df)).filter("outcome = 'loaded'")
    assert get_final_plan(loaded_df).count("from_json") == 1


def test_month_filters_prune_partitions(spark, warehouse, rules):
    rows = [
        delivery(str(month), created_date=f"2024-0{month}-01") for month in (1, 2, 3)
    ]
    rebuild(warehouse.silver, make_input_df(spark, rows), rules)
    filtered_df = warehouse.silver.read().filter(
        partition_filter_sql(MONTH_COLUMNS, {(2024, 1), (2024, 3)})
    )
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[.*created_year",
        get_final_plan(filtered_df),
    )


def test_board_centres_shuffle_each_coordinate_count_once(spark, warehouse, rules):
    rows = [
        delivery(str(n), latitude=40.5 + n / 1000, longitude=-74 + n / 1000)
        for n in range(50)
    ]
    rebuild(warehouse.silver, make_input_df(spark, rows), rules)
    assert (
        count_shuffled_rows(build_locations(warehouse.silver.read()), "copies") == 100
    )


def test_fact_refresh_reads_only_recent_silver_partitions(spark, data_root):
    with patch("civiclake.gold.fact.upsert") as mock_upsert:
        fact_lookback_refresh(spark, str(data_root / "sf0.001"))
    updates_df = mock_upsert.call_args.args[1]
    assert all("/silver/requests/" in file for file in updates_df.inputFiles())
    plan = get_final_plan(updates_df)
    assert (
        re.search(r"PartitionFilters: \[.*created_year", plan)
        and "Exchange" not in plan
    )


def test_scorecard_does_not_rescan_bronze(spark, data_root):
    scorecard_df = discover_queries()["report_borough_scorecard"](
        spark, str(data_root / "sf0.001")
    )
    assert not any("service_requests" in file for file in scorecard_df.inputFiles())
