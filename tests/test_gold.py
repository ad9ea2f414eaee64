"""Tests for full builds and incremental refreshes of the Gold layer."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from civiclake.dataset import AS_OF, Dataset
from civiclake.gold import fact, refresh
from civiclake.gold.build import STAGING_VIEW, build_gold
from civiclake.gold.dimensions import build_agency_labels
from civiclake.gold.star import (
    GOLD_TABLES,
    DerivedGold,
    StoredGold,
    IncompleteBuildError,
    register_sql_views,
)
from civiclake.operators.lookup import ExactRules, SubstringRules
from civiclake.plans.runs import run_restatement
from civiclake.session import get_run_timestamp, run_concurrently, create_small_df
from civiclake.silver.load import merge_changes, rebuild, silver_rows
from civiclake.sources.rules import Rules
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


@pytest.fixture
def deliver(spark, warehouse, rules):
    return lambda *rows: merge_changes(
        warehouse.silver, make_input_df(spark, rows), rules
    )


def assert_matches_full_build(warehouse, silver_df, rules) -> None:
    stored = StoredGold.read(warehouse)
    derived = DerivedGold(silver_df, rules, AS_OF)
    pairs = [(getattr(stored, name), getattr(derived, name)) for name in GOLD_TABLES]

    def assert_pair_equal(pair: tuple) -> None:
        assert_same_rows(
            *(collect_dicts(df.drop("cleaned_at", "refreshed_at")) for df in pair)
        )

    pairs.append((warehouse.silver.read(), silver_df))
    run_concurrently(
        warehouse.spark, [lambda pair=pair: assert_pair_equal(pair) for pair in pairs]
    )


def test_categorize_uses_first_substring_match(spark, rules):
    expected = {
        "ILLEGAL PARKING": "Traffic & Parking",
        "PARK ISSUE": "Parks & Trees",
        "STREET SIGN": "Parks & Trees",
        "THEATER": "Housing - Heat & Water",
        "WATER MAIN": "Infrastructure - Water/Sewer",
        "TAXI": "Other",
    }
    types_df = create_small_df(spark, zip([*expected, None]), "complaint_type string")
    assert dict(collect_tuples(rules.categorize(types_df))) == expected


def test_built_in_rules_match_rule_tables(spark, rules, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    columns = (
        "unique_key",
        "complaint_type",
        "status",
        "complaint_category",
        "agency_category",
    )
    results = []
    for dataset.rules in (rules, Rules.read(spark, dataset.data_dir)):
        categorized_df = dataset.rules.with_agency_category(
            dataset.rules.with_complaint_category(dataset.silver())
        )
        results.append(collect_tuples(categorized_df, *columns))
    assert results[0] == results[1]


def test_interrupted_incremental_build_matches_full_build_after_retry(
    spark, warehouse, rules, deliver
):
    tables = odd_rows.generate_edge_case_tables()
    unchanged_row = delivery("quiet", created_date="2021-01-01")
    deliver(
        *tables["service_requests"],
        unchanged_row,
        delivery("lone", created_date="2022-02-02"),
    )
    build_gold(warehouse, rules, at("2025-12-01"))
    assert len(spark.table(STAGING_VIEW).columns) == 41

    deliver(*tables["request_batch"], delivery("lone", created_date="2023-03-03"))
    with stopped_before_publishing(warehouse.gold("mart_complaint_trends")):
        build_gold(warehouse, rules, AS_OF)
    with pytest.raises(IncompleteBuildError):
        StoredGold.read(warehouse)
    build_gold(warehouse, rules, AS_OF)
    assert_matches_full_build(warehouse, warehouse.silver.read(), rules)
    assert (2021, 1) not in warehouse.gold("fact_requests").changed_partitions(1, 3)


def test_build_skips_unchanged_silver_and_sql_views_reflect_updates(
    spark, warehouse, rules, deliver
):
    deliver(delivery("a"))
    register_sql_views(warehouse)
    build_gold(warehouse, rules, AS_OF)
    tables = [
        *map(warehouse.gold, GOLD_TABLES[:4]),
        warehouse.monthly_counts("times_of_week"),
    ]
    folders_before = [table.manifest().folders for table in tables]
    with patch("civiclake.gold.build.dimensions") as mock_dimensions:
        build_gold(warehouse, rules, AS_OF)
    assert not mock_dimensions.mock_calls
    assert [table.manifest().folders for table in tables] == folders_before

    query = """SELECT agency, fact.status FROM fact_requests AS fact
                  JOIN dim_agency USING (agency_key) JOIN silver_requests USING (agency)"""
    assert spark.sql(query).collect() == [("DOT", "OPEN")]
    deliver(delivery("a", agency="DEP", status="Closed"))
    build_gold(warehouse, rules, AS_OF)
    assert spark.sql(query).collect() == [("DEP", "CLOSED")]


def test_restatement_matches_full_build_and_is_reversible(spark, warehouse, rules):
    def make_exact_rules(*pairs: tuple[str, str]) -> ExactRules:
        return ExactRules(create_small_df(spark, pairs, "value string, result string"))

    rows = [
        delivery("alias lost", complaint_type="Heating", loaded_at=None),
        delivery("alias gained", complaint_type="Rats"),
        delivery("superseded", complaint_type="Rats"),
        delivery("superseded"),
        delivery("quiet", created_date="2021-01-01"),
    ]
    bronze_df = make_input_df(spark, rows + rows[:2])
    silver = warehouse.silver
    rebuild(silver, bronze_df, rules)
    warehouse.bronze.replace(
        bronze_df.union(make_input_df(spark, [delivery("not yet merged")]))
    )
    build_gold(warehouse, rules, AS_OF)
    updated_rules = replace(
        rules,
        type_aliases=make_exact_rules(("RATS", "RODENT")),
        agency_groups=make_exact_rules(("DOT", "Roads")),
    )
    with stopped_before_publishing(warehouse.gold("dim_agency")):
        run_restatement(warehouse, updated_rules, AS_OF)
    for target_rules in (updated_rules, rules):
        run_restatement(warehouse, target_rules, AS_OF)
        assert_matches_full_build(
            warehouse,
            silver_rows(bronze_df, target_rules, get_run_timestamp()),
            target_rules,
        )
    assert silver.changed_partitions(1, silver.manifest().version) == {(2024, 3)}


def test_mart_refresh_upserts_and_deletes_only_changed_rows(warehouse, rules, deliver):
    mart = warehouse.gold("mart_complaint_trends")
    months = {"a": 1, "b": 2, "c": 3, "d": 3}
    deliver(
        *(
            delivery(key, created_date=f"2024-0{month}-01")
            for key, month in months.items()
        )
    )
    refresh.refresh_complaint_trends(mart, warehouse.silver, rules)
    cutoff_ts = get_run_timestamp()
    deliver(delivery("b", created_date="2024-04-01"))
    refresh.refresh_complaint_trends(mart, warehouse.silver, rules)
    rows = collect_tuples(
        mart.read(), "created_month", "total_requests", "rolling_3m_avg", "refreshed_at"
    )
    assert [(*row[:3], row[3] > cutoff_ts) for row in rows] == [
        (1, 1, 1.0, False),
        (3, 2, 1.5, True),
        (4, 1, 1.3, True),
    ]


def test_category_rule_change_rebuilds_mart(spark, warehouse, rules, deliver):
    mart = warehouse.gold("mart_complaint_trends")
    deliver(delivery("a"))
    refresh.refresh_complaint_trends(mart, warehouse.silver, rules)
    rules_df = create_small_df(
        spark, [(1, "HOLE", "Holes")], "a bigint, b string, c string"
    )
    updated_rules = replace(rules, category_rules=SubstringRules(rules_df))
    refresh.refresh_complaint_trends(mart, warehouse.silver, updated_rules)
    assert collect_tuples(mart.read(), "complaint_category") == [("Holes",)]


def test_refresh_updates_overdue_counts_in_unchanged_months(warehouse, rules, deliver):
    mart = warehouse.gold("mart_agency_performance")
    deliver(delivery("a", due_date="2024-05-01"))
    agencies_df = build_agency_labels(warehouse.silver.read(), rules)
    for as_of, expected_overdue in (("2024-05-01", 0), ("2024-05-02", 1)):
        refresh.refresh_agency_performance(
            mart, warehouse.silver, agencies_df, at(as_of)
        )
        assert collect_tuples(mart.read(), "overdue_requests") == [(expected_overdue,)]


def test_monthly_backfill_applies_changes_outside_lookback_window(
    spark, warehouse, rules, deliver
):
    def make_rows(status: str, **days: str) -> list[dict]:
        return [
            delivery(key, created_date=f"2024-{day}", status=status)
            for key, day in days.items()
        ]

    silver = warehouse.silver
    fact_table = warehouse.gold("fact_requests")
    initial_rows = make_rows(
        "Open", old="01-05", leaves="02-05", enters="01-06", recent="03-01"
    )
    rebuild(silver, make_input_df(spark, initial_rows), rules)
    fact_table.replace(fact.fact_rows(silver.read(), get_run_timestamp()))
    deliver(
        *make_rows(
            "Closed", old="01-05", leaves="01-07", enters="03-06", recent="04-07"
        )
    )

    def read_fact_rows() -> list[tuple]:
        return collect_tuples(
            fact_table.read(), "unique_key", "created_month", "status"
        )

    fact.refresh_lookback(fact_table, silver.read(), at("2024-04-10"))
    rows_outside_backfill = [("old", 1, "OPEN"), ("recent", 4, "CLOSED")]
    assert read_fact_rows() == [
        ("enters", 1, "OPEN"),
        ("leaves", 2, "OPEN"),
        *rows_outside_backfill,
    ]
    for month in (2, 3, 2):
        fact.backfill(fact_table, silver.read(), (2024, month), (2024, month))
    assert read_fact_rows() == [
        ("enters", 3, "CLOSED"),
        ("leaves", 1, "CLOSED"),
        *rows_outside_backfill,
    ]
