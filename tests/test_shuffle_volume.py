"""Tests that full rows are shuffled only for the keys that require it. All data is synthetic."""

import pytest

from civiclake.dataset import AS_OF
from civiclake.operators import merge
from civiclake.operators.sieve import split_by_bloom_filter
from civiclake.plans.runs import run_gated_rebuild
from civiclake.quality.checks import Check
from civiclake.session import get_run_timestamp, create_small_df
from civiclake.silver import load
from civiclake.sources.rules import Rules
from civiclake.storage.table import Table
from civiclake.storage.warehouse import Warehouse
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    delivery,
    collect_dicts,
    make_input_df,
    shuffled_by_writes,
    collect_tuples,
)


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(load, "FEW_DELIVERIES", 0)
    monkeypatch.setattr(merge, "FEW_KEYS", 0)


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_split_preserves_rows_without_false_negatives_even_if_saturated(
    spark, words
):
    keys = [None, *map(str, range(300))]
    filter_keys = [None, *map(str, range(40))]
    df, keys_df = (
        create_small_df(spark, zip(values), "key string")
        for values in (keys * 2, filter_keys)
    )
    matched, unmatched = (
        [key for key, in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys_df, "key", words)
    )
    assert sorted(matched + unmatched, key=str) == sorted(keys * 2, key=str)
    assert unmatched and not set(unmatched) & set(filter_keys)


@pytest.mark.parametrize(("repeats", "shuffled"), [(0, 0), (3, 9)])
def test_rebuild_shuffles_only_duplicate_requests(
    spark, warehouse, rules, as_if_large, repeats, shuffled
):
    for row_count in (200, repeats):
        warehouse.bronze.append(
            make_input_df(spark, map(delivery, map(str, range(row_count)))).coalesce(1)
        )
    with shuffled_by_writes("incident_address") as shuffle_counts:
        result = load.rebuild(warehouse.silver, warehouse.bronze.read(), rules)
    assert (
        result.written_rows == 200
        and len(shuffle_counts) == 1
        and shuffle_counts[0] <= shuffled
    )


def test_initial_catch_up_shuffles_no_more_than_rebuild(
    spark, warehouse, rules, as_if_large
):
    warehouse.bronze.append(make_input_df(spark, map(delivery, "abc")))
    with shuffled_by_writes("incident_address") as shuffle_counts:
        result = load.catch_up(warehouse.silver, warehouse.bronze, rules)
    assert result == load.SilverRun(result.cleaned_at, 3, 3, 3) and shuffle_counts == [
        0
    ]
    assert warehouse.silver.manifest().notes == {"bronze_version": 1}


def test_gated_rebuild_does_not_shuffle_unique_requests(
    spark, warehouse, rules, as_if_large
):
    warehouse.bronze.append(make_input_df(spark, map(delivery, "abc")))
    suites = dict.fromkeys(("silver", "gold"), [Check("row_count", low=4)])
    with shuffled_by_writes("incident_address") as shuffle_counts:
        result = run_gated_rebuild(
            warehouse, rules, AS_OF, suites | {"bronze": [Check("row_count")]}
        )
    assert result.failed_layer == "silver" and shuffle_counts == [0]
    assert collect_tuples(warehouse.silver.read(), "unique_key") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_large_rebuild_matches_direct_transformation(
    spark, warehouse, rules, as_if_large
):
    rows = [
        *odd_rows.generate_edge_case_tables()["service_requests"],
        delivery(None),
        delivery(None),
        delivery("one"),
    ]
    bronze_df = make_input_df(spark, rows).selectExpr("*", "row_id AS `new.field`")
    cleaned_at = get_run_timestamp()
    load.replace_requests(warehouse.silver, bronze_df, rules, cleaned_at)
    expected_df = load.silver_rows(bronze_df, rules, cleaned_at)
    assert warehouse.silver.read().dtypes == expected_df.dtypes
    assert_same_rows(collect_dicts(warehouse.silver.read()), collect_dicts(expected_df))


def test_rebuild_writes_one_file_per_month_for_unsorted_input(
    spark, warehouse, rules, as_if_large
):
    rows = [
        delivery(str(n), created_date=f"2024-{n % 12 + 1:02d}-01") for n in range(240)
    ]
    load.rebuild(
        warehouse.silver,
        make_input_df(spark, rows).repartition(10, "unique_key"),
        rules,
    )
    assert warehouse.silver.read().count() == 240
    assert len(warehouse.silver.read().inputFiles()) == 12


def test_restatement_shuffles_only_stale_requests(unbroadcast, tmp_path):
    silver = Warehouse(unbroadcast, str(tmp_path)).silver
    rules = Rules.default(unbroadcast)
    rows = [delivery(str(i)) for i in range(200)]
    load.rebuild(
        silver,
        make_input_df(unbroadcast, [rows[0] | {"status": "Outdated"}, *rows[1:]]),
        rules,
    )
    with shuffled_by_writes("incident_address") as shuffle_counts:
        result = load.restate(silver, make_input_df(unbroadcast, rows), rules)
    assert collect_tuples(silver.read().groupBy("status").count()) == [("OPEN", 200)]
    assert result.input_rows == 1 and 0 < sum(shuffle_counts) <= 5


def test_large_upsert_copies_unchanged_rows_without_shuffle(
    unbroadcast, tmp_path, as_if_large
):
    def make_versioned_df(version: int, row_count: int):
        return unbroadcast.range(row_count).selectExpr(
            "id", f"{version} AS version", "id % 2 AS part"
        )

    table = Table(unbroadcast, str(tmp_path), ["part"])
    table.replace(make_versioned_df(1, 500))
    with shuffled_by_writes("version") as shuffle_counts:
        merge.upsert(table, make_versioned_df(2, 10), "id")
    assert collect_tuples(table.read().groupBy("version").count()) == [
        (1, 490),
        (2, 10),
    ]
    # The 10 old and 10 new rows are shuffled by key, then the new rows again by partition column.
    assert sum(shuffle_counts) == 30
