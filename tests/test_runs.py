"""Tests for end-to-end pipeline runs, their quality gates and the CLI."""

import json
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from civiclake.cli import main
from civiclake.dataset import AS_OF
from civiclake.plans.queries import (
    daily_gated_run,
    daily_late_changes_run,
    editable_gates_run,
)
from civiclake.plans.runs import StageResult, run_daily, run_full_refresh
from civiclake.quality.checks import Check
from civiclake.sources import landed
from civiclake.storage.table import MissingTableError
from tests.support import (
    make_arrow_table,
    at,
    run_reference_sql,
    delivery,
    make_input_df,
    page,
    record,
    stopped_before_publishing,
    collect_tuples,
    write_inputs,
)

BLOCKED_GOLD = [StageResult("gold", "blocked"), StageResult("gold_check", "blocked")]


@pytest.fixture
def pull(spark):
    return lambda page_id, records: make_input_df(
        spark, [page(page_id, records)], "api_pages"
    )


@pytest.fixture
def run(warehouse):
    """Run a CLI command against the test warehouse and return its exit code."""
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def reference_daily_runs(base_dir: Path, work_dir: Path) -> list[tuple]:
    """Simulate two daily runs in Python, validating each layer with its suite's reference SQL."""
    records = sorted(
        run_reference_sql(base_dir, "loadable_records"),
        key=itemgetter("page_id", "record_no"),
    )
    records = [row | {"row_id": row_id} for row_id, row in enumerate(records)]
    bronze, silver, stages = [], {}, []
    for run_no in (1, 2):
        lookback_times = [row["created_date"] - timedelta(hours=1) for row in bronze]
        start_time = max(lookback_times, default=at("2020-01-01"))
        batch = [
            row
            for row in records
            if (row["loaded_at"] < at("2025-12-25")) == (run_no == 1)
        ]
        bronze += [row for row in batch if row["created_date"] >= start_time]
        status = "ok"
        for layer in ("bronze", "silver", "gold"):
            if status == "failed":
                stages += [
                    (run_no, name, "blocked", None, None)
                    for name in (layer, f"{layer}_check")
                ]
                continue
            if layer == "silver":
                watermark = max(
                    (row["created_date"] for row in silver.values()),
                    default=datetime.min,
                )
                sorted_rows = sorted(bronze, key=itemgetter("loaded_at", "row_id"))
                silver |= {
                    row["unique_key"]: row
                    for row in sorted_rows
                    if row["created_date"] > watermark
                }
            rows = bronze if layer == "bronze" else list(silver.values())
            checks = run_reference_sql(
                write_inputs(work_dir, base_dir, False, service_requests=rows),
                f"quality_{layer}_suite",
            )
            failure_count = sum(not check["passed"] for check in checks)
            status = (
                "ok" if not failure_count else "warned" if layer == "gold" else "failed"
            )
            stages.append((run_no, layer, "ok", len(rows), None))
            stages.append((run_no, f"{layer}_check", status, len(rows), failure_count))
    return stages


def test_daily_runs_match_reference_on_sample_data(spark, data_root, tmp_path):
    base_dir = data_root / "sf0.01"
    assert daily_gated_run(spark, str(base_dir)).collect() == reference_daily_runs(
        base_dir, tmp_path
    )


def test_failed_bronze_check_blocks_downstream_stages(warehouse, rules, pull):
    stages = run_daily(warehouse, pull(1, [record("twice")] * 2), rules, AS_OF).stages
    assert stages == [
        StageResult("bronze", "ok", 2),
        StageResult("bronze_check", "failed", 2, 1),
        StageResult("silver", "blocked"),
        StageResult("silver_check", "blocked"),
        *BLOCKED_GOLD,
    ]
    assert not warehouse.silver.exists()


def test_pages_are_parsed_once_for_load_and_raw_timestamp_check(warehouse, rules, pull):
    skipped = record("old", "2019-01-01T00:00:00")
    rejected = record("bad", "yesterday")
    pages_df = pull(1, [record("a", borough="Nowhere"), skipped, rejected])
    changes_df = (
        pull(1, [record("a", "2024-03-04 10:00:00")])
        .union(pull(2, []))
        .union(pull(3, "["))
    )
    with patch.object(landed, "json_value", wraps=landed.json_value) as parse_spy:
        result = run_daily(warehouse, pages_df, rules, AS_OF, change_pages=changes_df)
    (created_check,) = (
        r for r in result.raw_times.results if r.check.column == "created_date"
    )
    assert (created_check.evaluated, created_check.failed) == (4, 2)
    assert collect_tuples(warehouse.bronze.read(), "unique_key") == [("a",), ("a",)]
    assert collect_tuples(warehouse.quarantine.read(), "outcome") == [
        ("malformed",),
        ("rejected",),
    ]
    assert parse_spy.call_count == 2


def test_custom_suites_determine_blocked_stages(warehouse, rules, pull):
    suites = {"bronze": [], "silver": [Check("row_count", low=2)], "gold": []}
    pages_df = pull(1, [record("twice")] * 2)
    stages = run_daily(warehouse, pages_df, rules, AS_OF, suites=suites).stages
    assert [stage.status for stage in stages] == [
        "ok",
        "ok",
        "ok",
        "failed",
        "blocked",
        "blocked",
    ]


def test_failed_silver_check_blocks_gold(warehouse, rules, pull):
    stages = run_daily(
        warehouse, pull(1, [record("a", status="Lost")]), rules, AS_OF
    ).stages
    assert stages[2:] == [
        StageResult("silver", "ok", 1),
        StageResult("silver_check", "failed", 1, 1),
        *BLOCKED_GOLD,
    ]
    assert not warehouse.gold("fact_requests").exists()
    assert warehouse.check_results.read().count() == 4 + 14 + 19


def test_daily_runs_warn_recover_and_are_overwritten_by_full_refresh(
    warehouse, rules, pull
):
    first_run = run_daily(warehouse, pull(1, [record("a")]), rules, AS_OF)
    assert [stage.status for stage in first_run.stages] == ["ok"] * 5 + ["warned"]
    check_counts = dict(
        warehouse.check_results.read().groupBy("suite").count().collect()
    )
    assert check_counts == {
        "raw_times": 4,
        "bronze": 14,
        "silver": 19,
        "gold": 10,
        "models": 41,
    }

    overlap_record = record("in the overlap", "2024-03-04T09:30:00")
    second_batch_df = pull(
        2, [overlap_record, *(record(str(key), "2024-04-01") for key in range(999))]
    )
    with stopped_before_publishing(warehouse.silver):
        run_daily(warehouse, second_batch_df, rules, AS_OF)
    stages = run_daily(warehouse, second_batch_df, rules, AS_OF).stages
    assert [stage[1:3] for stage in stages] == [("ok", 1001)] * 2 + [("ok", 1000)] * 4

    refresh_run = run_full_refresh(
        warehouse, pull(3, [record("z", "2021-01-01")] * 2), rules, AS_OF
    )
    assert [suite_result.status for suite_result in refresh_run.layers.values()] == [
        "failed",
        "ok",
        "warned",
    ]
    assert (
        sum(len(suite_result.results) for suite_result in refresh_run.model_tests) == 41
    )
    assert collect_tuples(warehouse.gold("fact_requests").read(), "unique_key") == [
        ("z",)
    ]
    assert collect_tuples(
        warehouse.gold("mart_complaint_trends").read(), "created_year"
    ) == [(2021,)]


def test_late_changes_propagate_to_marts_after_blocked_run(spark, data_root, tmp_path):
    closed_fields = {"closed_date": "2025-12-26T00:00:00", "status": "Closed"}
    first_ts = "2025-12-24 06:00"
    second_ts = "2025-12-26 06:00"
    third_ts = "2025-12-30 06:00"
    data_dir = write_inputs(
        tmp_path,
        data_root / "sf0.001",
        False,
        api_pages=[
            page(
                1,
                [record("a"), record("b"), record("new", "2025-12-01T00:00:00")],
                first_ts,
            ),
            page(9, [record("b")], third_ts),
        ],
        change_pages=[
            page(
                1,
                [
                    record("a", **closed_fields),
                    record("old", "2021-01-01", status="Lost"),
                ],
                second_ts,
            ),
            page(
                2,
                [record("b", **closed_fields), record("old", "2021-01-01T00:00:00")],
                third_ts,
            ),
        ],
    )
    assert daily_late_changes_run(spark, data_dir).collect() == [
        (1, "warned", 3, 3, 3, 0, 3, 0, 0, True),
        (2, "silver_failed", 5, 4, 3, 0, 3, 0, None, False),
        (3, "warned", 8, 4, 4, 2, 2, 2, 0, True),
    ]


def test_lenient_suites_allow_data_blocked_by_default_suites(
    spark, data_root, tmp_path
):
    rows = [
        delivery("a", created_date="2027-01-01"),
        delivery("a", created_date="2027-01-01"),
    ]
    data_dir = write_inputs(
        tmp_path, data_root / "sf0.001", False, service_requests=rows
    )
    results_df = editable_gates_run(spark, data_dir)
    assert collect_tuples(
        results_df.groupBy("suite_set", "layer", "status").count()
    ) == [
        ("default", "bronze", "failed", 1),
        ("default", "bronze", "passed", 13),
        ("default", "gold", "blocked", 10),
        ("default", "silver", "blocked", 19),
        ("edited", "bronze", "passed", 13),
        ("edited", "bronze", "warned", 1),
        ("edited", "gold", "passed", 9),
        ("edited", "silver", "passed", 19),
        ("edited", "silver", "warned", 1),
    ]


def test_edited_suite_file_allows_new_year(warehouse, run, tmp_path):
    pages_path = tmp_path / "pages.parquet"
    suites_dir = tmp_path / "suites"
    pq.write_table(
        make_arrow_table("api_pages", [page(1, [record("a", "2027-01-01")])]),
        pages_path,
    )
    assert main(["export-suites", str(suites_dir)]) == 0
    assert run("daily", "--pages", pages_path, "--suites", suites_dir) == 1
    edited_json = (
        (suites_dir / "silver.json").read_text().replace("2026]", "2026, 2027]")
    )
    (suites_dir / "silver.json").write_text(edited_json)
    assert run("daily", "--pages", pages_path, "--suites", suites_dir) == 0
    assert collect_tuples(warehouse.gold("fact_requests").read(), "created_year") == [
        (2027,)
    ]


def test_cli_loads_pages_to_gold_and_reports_failures(warehouse, run, tmp_path):
    pages_path = tmp_path / "pages.parquet"
    records = [
        record("a", "2021-01-01", closed_date="2021-01-02"),
        record("b", status="Lost"),
    ]
    pq.write_table(make_arrow_table("api_pages", [page(1, records)]), pages_path)

    assert (
        run(
            "ingest",
            "--pages",
            pages_path,
            "--start-date",
            "2021-01-01",
            "--max-rows",
            1,
        )
        == 0
    )
    assert run("validate", "bronze") == 0
    assert run("validate", "--fail-fast") == 1
    with pytest.raises(MissingTableError):
        run("build")
    assert run("clean", "--full-refresh") == 0
    assert run("build", "--as-of", "2026-01-01") == 0
    assert run("check-build") == 0
    assert run("validate", "gold") == 1
    assert (
        run(
            "sql", "SELECT unique_key FROM fact_requests", "--output", tmp_path / "keys"
        )
        == 0
    )
    assert pq.read_table(tmp_path / "keys").to_pylist() == [{"unique_key": "a"}]

    assert run("daily", "--pages", pages_path, "--late-changes") == 1
    assert run("refresh-fact", "--as-of", "2026-01-01") == 0
    assert run("backfill", "--months", "2024-01", "2024-03") == 0
    assert run("test-models") == 1
    assert run("heat-map") == run("history") == 0
    assert collect_tuples(
        warehouse.gold("mart_neighborhood_heat_map").read(), "total_requests"
    ) == [(2,)]


def test_cli_loads_files_in_batch_and_streaming_modes(warehouse, run, tmp_path):
    for name in ("bronze", "feed"):
        (tmp_path / name).mkdir()
    pq.write_table(
        make_arrow_table("service_requests", [delivery("a")]),
        tmp_path / "bronze/0.parquet",
    )
    (tmp_path / "feed/0.json").write_text(
        json.dumps(record("b", "2025-01-01", desk="north"))
    )

    assert run("stream", "silver", "--source", tmp_path / "bronze") == 0
    assert run("adopt", "--source", tmp_path / "bronze") == 0
    assert run("ingest-feed", "--source", tmp_path / "feed", "--evolve") == 0
    assert run("compact", "bronze") == run("clean") == 0
    assert collect_tuples(warehouse.silver.read(), "unique_key", "desk") == [
        ("a", None),
        ("b", "north"),
    ]


def test_cli_query_writes_result(spark, data_root, tmp_path):
    args = ["--data", str(data_root / "sf0.001"), "--output", str(tmp_path / "result")]
    assert main(["query", "report_borough_totals", *args]) == 0
    assert pq.read_table(tmp_path / "result").num_rows == 5
