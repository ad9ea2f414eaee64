"""Tests for Gold tables, model tests and dashboard reports, sharing one persisted Gold build."""

from unittest.mock import patch

import pytest

from civiclake.dataset import AS_OF, Dataset
from civiclake.gold.build import stage
from civiclake.gold.marts import BUCKET_COLUMNS
from civiclake.gold.star import GOLD_TABLES, StoredGold
from civiclake.quality.gates import run_model_tests
from civiclake.reports.dashboard import REPORTS, refresh_dashboard
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    write_inputs,
)


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory) -> Dataset:
    folder = tmp_path_factory.mktemp("built")
    dataset = Dataset(
        spark,
        write_inputs(
            folder, data_root / "sf0.001", True, **odd_rows.generate_edge_case_tables()
        ),
    )
    dataset.store_gold()
    return dataset


@pytest.fixture(scope="module")
def sizes(built) -> dict[str, int]:
    return refresh_dashboard(built.warehouse)


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_stored_table_matches_reference_sql(built, name):
    stored_df = built.warehouse.gold(name).read().drop("cleaned_at", "refreshed_at")
    assert_same_rows(collect_dicts(stored_df), run_reference_sql(built.data_dir, name))


def test_gold_is_built_from_full_silver_schema(built):
    silver_df = built.warehouse.silver.read()
    assert (len(silver_df.columns), len(stage(silver_df).columns)) == (55, 41)


def test_mart_breakdowns_reconcile_with_totals(built):
    gold = StoredGold.read(built.warehouse)
    bucket_sum = " + ".join(BUCKET_COLUMNS)
    assert gold.mart_response_time.filter(
        f"{bucket_sum} != total_closed_requests"
    ).isEmpty()
    for mart_df in (gold.mart_complaint_trends, gold.mart_agency_performance):
        assert mart_df.filter(
            "open_requests + closed_requests != total_requests"
        ).isEmpty()
    pct_totals_df = gold.mart_seasonal_patterns.groupBy("complaint_category").sum(
        "pct_of_category"
    )
    assert all(
        total == pytest.approx(100, abs=0.5) for _, total in pct_totals_df.collect()
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("report_monthly_volume", "month", False),
        ("report_borough_totals", "total_requests", True),
        ("report_response_buckets", "sort_order", False),
        ("report_fastest_agencies", "median_response_hours", False),
        ("report_weekend_share", "weekend_pct", True),
    ],
)
def test_reports_are_sorted_in_display_order(built, name, column, descending):
    values = [
        row[column] for row in REPORTS[name](StoredGold.read(built.warehouse)).collect()
    ]
    assert values == sorted(values, reverse=descending)


def test_failed_refresh_leaves_reports_unchanged(built, sizes):
    name = "report_monthly_volume"
    table = built.warehouse.report(name)
    with patch.dict(REPORTS, {name: REPORTS[name]}, clear=True):
        refresh_dashboard(built.warehouse)
        version = table.manifest().version
        REPORTS["report_broken"] = lambda gold: gold.dim_agency.select("no_such_column")
        with pytest.raises(Exception, match="no_such_column"):
            refresh_dashboard(built.warehouse)
    assert len(sizes) == 27
    assert (table.manifest().version, table.read().count()) == (version, sizes[name])


def test_model_tests_record_results_and_fail_on_invalid_input(built):
    results = run_model_tests(built.warehouse, built.rules, AS_OF)
    assert [result.table_name for result in results if not result.passed] == [
        "fact_requests"
    ]
    check_results_df = built.warehouse.check_results.read()
    assert (
        check_results_df.select("table_name", "rule_kind", "column_name")
        .distinct()
        .count()
        == 41
    )
