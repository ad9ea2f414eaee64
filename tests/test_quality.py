"""Tests for data quality checks, gates and audits, using deliberately invalid rows."""

import math
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from civiclake.dataset import AS_OF
from civiclake.gold.build import build_gold
from civiclake.gold.star import GOLD_TABLES, DerivedGold
from civiclake.quality import gates
from civiclake.quality.checks import CHECKS_PER_SCAN, Check, CheckResult, evaluate
from civiclake.quality.consistency import reconcile
from civiclake.quality.queries import (
    layer_column_profile,
    quality_bronze_suite,
    quality_rule_table,
)
from civiclake.quality.suite_files import read_suites, write_suites
from civiclake.quality.suites import LAYER_SUITES
from civiclake.schemas import BRONZE_SCHEMA, SOURCE_FIELDS
from civiclake.session import get_run_timestamp, create_small_df
from civiclake.silver.load import silver_rows
from tests import odd_rows
from tests.support import (
    make_arrow_table,
    at,
    run_reference_sql,
    delivery,
    make_input_df,
    collect_tuples,
    write_inputs,
)


def test_each_check_kind_counts_violations(spark):
    rows = [
        ("a", 1.0, at("2024-01-02"), at("2024-01-01"), None),
        ("a", math.nan, at("2024-01-02"), at("2024-01-02"), None),
        ("😀😀", math.nan, at("2020-01-01"), None, None),
        (None, 5.0, None, at("2024-01-01"), None),
    ]
    schema = "`the text` string, number double, opened timestamp_ntz, closed timestamp_ntz, blank int"
    expected = [
        (Check("row_count", low=4, high=4), 1, 0),
        (Check("row_count", low=5), 1, 1),
        (Check("exists", "number"), 1, 0),
        (Check("exists", "NUMBER"), 1, 1),
        (Check("not_null", "the text"), 4, 1),
        (Check("unique", "the text"), 3, 2),
        (Check("unique", "number"), 4, 2),
        (Check("between", "number", 1, 5), 4, 2),
        (Check("between", "number", low=2), 4, 3),
        (Check("between", "opened", low=at("2024-01-02")), 3, 1),
        (Check("between", "blank", 1, 2), 0, 0),
        (Check("length", "the text", 2, 2), 3, 2),
        (Check("in_set", "the text", values=["a", "A"]), 3, 1),
        (Check("in_set", "the text"), 3, 3),
        (Check("not_before", "closed", other="opened"), 3, 1),
        (Check("not_null", "missing"), None, None),
        (Check("between", "the text", 1, 2), None, None),
        (Check("in_set", "number", values=["a"]), None, None),
        (Check("rhymes", "the text"), None, None),
    ]
    results = evaluate(
        create_small_df(spark, rows, schema), [check for check, *_ in expected]
    )
    assert results == [CheckResult(*entry) for entry in expected]


def test_evaluates_all_checks_when_suite_spans_multiple_scans(spark):
    checks = [Check("between", "id", low=low) for low in range(2 * CHECKS_PER_SCAN + 1)]
    results = evaluate(spark.range(100), checks)
    assert [result.failed for result in results] == [check.low for check in checks]


def test_pass_rate_threshold_is_inclusive():
    check = Check("not_null", "a", mostly=0.93)
    assert CheckResult(check, 100, 7).passed and CheckResult(check, 0, 0).passed
    assert not CheckResult(check, 100, 8).passed and not CheckResult(check).passed


def test_warnings_do_not_fail_suite():
    warning, error = (
        CheckResult(Check("unique", "a", blocking=blocking), 2, 2)
        for blocking in (False, True)
    )
    assert gates.Verdict("suite", "table", [warning]).passed
    assert not gates.Verdict("suite", "table", [warning, error]).passed


def test_missing_table_fails_and_fail_fast_skips_remaining_layers(spark, warehouse):
    warehouse.bronze.append(make_input_df(spark, [delivery("a")]))
    fail_fast_results = gates.check_stored_layers(warehouse, fail_fast=True)
    assert {layer: result.passed for layer, result in fail_fast_results.items()} == {
        "bronze": True,
        "silver": False,
    }
    assert len(gates.check_stored_layers(warehouse)) == 3
    result_counts_df = warehouse.check_results.read().groupBy("suite").count()
    assert collect_tuples(result_counts_df) == [
        ("bronze", 2 * 14),
        ("gold", 10),
        ("silver", 2 * 19),
    ]


def test_bronze_suite_fails_on_missing_table_or_column(spark, tmp_path):
    assert (
        collect_tuples(quality_bronze_suite(spark, str(tmp_path)), "passed")
        == [(False,)] * 14
    )
    bronze = make_arrow_table("service_requests", [delivery("a")]).drop_columns(
        "status"
    )
    pq.write_table(bronze, tmp_path / "service_requests.parquet")
    failures_df = quality_bronze_suite(spark, str(tmp_path)).filter("NOT passed")
    assert collect_tuples(failures_df) == [("exists", "status", 1, 1, False)]


def reference_rule_result(rule: dict, rows: list[dict]) -> tuple:
    kind = rule["rule_kind"]
    column = rule["column_name"]
    supported_types = {
        "between": {"bigint", "double"},
        "length": {"string"},
        "in_set": {"string"},
    }
    supported_types |= dict.fromkeys(
        ["not_null", "unique"], set(BRONZE_SCHEMA.values())
    )
    if BRONZE_SCHEMA.get(column) not in supported_types.get(kind, ()):
        return None, None, "invalid"
    values = [
        row[column] for row in rows if row[column] is not None or kind == "not_null"
    ]
    value_counts = Counter(value if value == value else "NaN" for value in values)
    low = -math.inf if rule["min_value"] is None else rule["min_value"]
    high = math.inf if rule["max_value"] is None else rule["max_value"]
    is_valid = {
        "not_null": lambda value: value is not None,
        "unique": lambda value: value_counts[value if value == value else "NaN"] == 1,
        "between": lambda value: low <= value <= high,
        "length": lambda value: low <= len(value) <= high,
        "in_set": lambda value: value in (rule["allowed_values"] or ()),
    }[kind]
    valid_count = sum(map(is_valid, values))
    passed = not values or valid_count / len(values) >= (
        1 if rule["mostly"] is None else rule["mostly"]
    )
    return len(values), len(values) - valid_count, "passed" if passed else "failed"


def test_rule_table_matches_brute_force(spark, data_root, tmp_path):
    extra_rules = [
        {"rule_kind": "unique", "column_name": "latitude"},
        {"rule_kind": "between", "column_name": "latitude"},
        {"rule_kind": "between", "column_name": "created_date"},
        {
            "rule_kind": "in_set",
            "column_name": "status",
            "allowed_values": ["Open", None],
        },
        {"rule_kind": "in_set", "column_name": "status", "mostly": 0.0},
        {"rule_kind": "in_set", "column_name": "row_id"},
        {"rule_kind": "exists", "column_name": "status"},
        {"rule_kind": "not_null", "column_name": "Status"},
    ]
    data_dir = write_inputs(
        tmp_path,
        data_root / "sf0.001",
        keep_base_rows=True,
        quality_rules=[
            rule | {"rule_id": rule_id}
            for rule_id, rule in enumerate(extra_rules, start=1000)
        ],
        service_requests=odd_rows.generate_edge_case_tables()["service_requests"],
    )
    rows = pq.read_table(tmp_path / "service_requests.parquet").to_pylist()
    rule_rows = pq.read_table(tmp_path / "quality_rules.parquet").to_pylist()
    actual = collect_tuples(
        quality_rule_table(spark, data_dir), "rule_id", "evaluated", "failed", "status"
    )
    assert actual == sorted(
        (rule["rule_id"], *reference_rule_result(rule, rows)) for rule in rule_rows
    )


def test_reconciliation_detects_missing_fact_row(spark, rules):
    bronze_df = make_input_df(
        spark, [*map(delivery, "aab"), delivery("c", created_date="2024-04-01")]
    )
    silver_df = silver_rows(bronze_df, rules, get_run_timestamp())
    valid_gold = DerivedGold(silver_df, rules, AS_OF)
    gold = SimpleNamespace(
        **{name: getattr(valid_gold, name) for name in GOLD_TABLES if "mart" in name}
    )
    gold.fact_requests = valid_gold.fact_requests.filter("unique_key != 'b'")
    columns = (
        "created_month",
        "bronze_rows",
        "silver_rows",
        "fact_rows",
        "is_balanced",
    )
    assert collect_tuples(reconcile(bronze_df, silver_df, gold), *columns) == [
        (3, 3, 2, 1, False),
        (4, 1, 1, 1, True),
    ]


def test_suites_and_invariants_detect_invalid_stored_rows(spark, warehouse, rules):
    def get_failed_checks(suite_result: gates.Verdict) -> set[tuple[str, str]]:
        return {
            (result.check.kind, result.check.column) for result in suite_result.failures
        }

    silver = warehouse.silver
    fact_table = warehouse.gold("fact_requests")
    silver.replace(
        silver_rows(make_input_df(spark, [delivery("a")]), rules, get_run_timestamp())
    )
    build_gold(warehouse, rules, AS_OF)
    invalid_value_exprs = (
        "TIMESTAMP_NTZ '2020-01-01' AS closed_date",
        "CAST(NULL AS timestamp_ntz) cleaned_at",
    )
    silver.append(
        silver.read()
        .drop("closed_date", "cleaned_at")
        .selectExpr("*", *invalid_value_exprs)
    )
    fact_table.append(
        fact_table.read().drop("agency_key").selectExpr("*", "'unknown' AS agency_key")
    )

    layer_results = gates.check_stored_layers(warehouse)
    assert get_failed_checks(layer_results["silver"]) == {
        ("unique", "unique_key"),
        ("not_null", "cleaned_at"),
    }
    assert get_failed_checks(layer_results["gold"]) > {
        ("unique", "unique_key"),
        ("unique", "fact_key"),
    }
    assert (layer_results["silver"].status, layer_results["gold"].status) == (
        "failed",
        "warned",
    )
    assert (
        warehouse.check_results.read().filter("suite = 'gold' AND blocking").isEmpty()
    )
    failed_suites = [
        result for result in gates.check_invariants(warehouse) if not result.passed
    ]
    assert {
        result.table_name: get_failed_checks(result) for result in failed_suites
    } == {
        "silver": {("not_before", "closed_date")},
        "mart_response_time": {("row_count", "*")},
        "fact_requests": {("in_dimension", "agency_key")},
    }


def test_suites_round_trip_through_files(spark, tmp_path):
    def normalize_checks(suites) -> list[Check]:
        checks = [check for checks in suites.values() for check in checks]
        return [replace(check, values=list(check.values)) for check in checks]

    with pytest.raises(FileNotFoundError):
        read_suites(spark, str(tmp_path))
    write_suites(spark, str(tmp_path))
    assert normalize_checks(read_suites(spark, str(tmp_path))) == normalize_checks(
        LAYER_SUITES
    )


@pytest.mark.parametrize(
    "rows",
    [odd_rows.generate_edge_case_tables()["service_requests"], []],
    ids=["odd", "none"],
)
def test_column_profiles_match_reference(spark, data_root, tmp_path, rows):
    def compute_expected_profile(values: list, dtype: str) -> tuple:
        non_null = [value for value in values if value is not None]
        value_counts = Counter(
            value for value in non_null if value == value and str(value).strip()
        )
        strings, numbers, timestamps = (
            list(value_counts) if dtype in dtypes else []
            for dtypes in (["string"], ["bigint", "double"], ["timestamp_ntz"])
        )
        min_max_inputs = (
            list(map(len, strings)),
            list(map(float, numbers)),
            timestamps,
        )
        return (
            *(
                len(values),
                len(values) - len(non_null),
                len(non_null) - value_counts.total(),
                len(value_counts),
            ),
            max(value_counts.values(), default=0),
            min(strings, key=lambda text: (-value_counts[text], text), default=None),
            *(
                agg_func(inputs, default=None)
                for inputs in min_max_inputs
                for agg_func in (min, max)
            ),
        )

    signed_zero_rows = [
        delivery("zero", latitude=zero, city="\u2003\n") for zero in (0.0, -0.0) if rows
    ]
    data_dir = write_inputs(
        tmp_path, data_root / "sf0.001", False, service_requests=rows + signed_zero_rows
    )
    layer_queries = {"bronze": "deliveries", "silver": "silver_full_refresh"}
    assert {
        row[:2]: row[2:] for row in layer_column_profile(spark, data_dir).collect()
    } == {
        (layer, column): compute_expected_profile(
            [row[column] for row in layer_rows], dtype
        )
        for layer, query_name in layer_queries.items()
        for layer_rows in [run_reference_sql(data_dir, query_name)]
        for column, dtype in SOURCE_FIELDS.items()
    }
