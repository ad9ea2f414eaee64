"""Named queries that run end-to-end pipelines across all layers of a scratch warehouse."""

from dataclasses import replace
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civiclake.dataset import AS_OF, Dataset
from civiclake.functions.sql import literal, aliased_exprs
from civiclake.gold.star import StoredGold
from civiclake.plans.runs import Run, run_daily, run_full_refresh, run_gated_rebuild
from civiclake.quality.checks import Check, CheckResult
from civiclake.quality.suite_files import read_suites, write_suites
from civiclake.quality.suites import LAYER_SUITES, Suites
from civiclake.session import create_small_df
from civiclake.storage.table import Table
from civiclake.storage.warehouse import Warehouse

STAGE_SCHEMA = (
    "run_no int, stage string, status string, row_count bigint, failed_checks int"
)
RUN_SCHEMA = (
    "run_no int, status string, bronze_rows bigint, silver_rows bigint, fact_rows bigint,"
    " closed_requests bigint, open_requests bigint, late_closures bigint, model_test_errors int,"
    " time_format_passed boolean"
)
GATE_SCHEMA = (
    "suite_set string, layer string, rule_kind string, column_name string,"
    " evaluated bigint, failed bigint, status string"
)


def daily_gated_run(
    spark: SparkSession,
    data_dir: str,
    second_run_from: datetime = datetime(2025, 12, 25),
) -> DataFrame:
    """Return stage results for two daily runs: an initial load, then an incremental load."""
    dataset = Dataset(spark, data_dir)
    pages_df = dataset.table("api_pages")
    before_cutoff = f"fetched_at < {literal(second_run_from)}"
    rows = [
        (run_no, *stage)
        for run_no, batch_filter in enumerate(
            [before_cutoff, f"NOT {before_cutoff}"], start=1
        )
        for stage in run_daily(
            dataset.warehouse, pages_df.filter(batch_filter), dataset.rules, AS_OF
        ).stages
    ]
    return create_small_df(spark, rows, STAGE_SCHEMA)


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return row counts per table and failed check counts per layer."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse
    run = run_full_refresh(warehouse, dataset.table("api_pages"), dataset.rules, AS_OF)
    failure_counts = {
        result.table_name: len(result.failures) for result in run.layers.values()
    }
    tables = {"bronze": warehouse.bronze.read(), "silver": warehouse.silver.read()}
    summary_dfs = [
        df.select(
            *aliased_exprs(
                table_name=literal(name),
                row_count="count(*)",
                failed_checks=lit(failure_counts.get(name)).cast("int"),
            )
        )
        for name, df in (tables | StoredGold.read(warehouse)._asdict()).items()
    ]
    return reduce(DataFrame.union, summary_dfs)


def daily_late_changes_run(
    spark: SparkSession,
    data_dir: str,
    later_runs_from: tuple[datetime, ...] = (
        datetime(2025, 12, 25),
        datetime(2025, 12, 29),
    ),
) -> DataFrame:
    """Run several daily loads that include ``change_pages`` and return one summary row per run."""
    dataset = Dataset(spark, data_dir)
    warehouse, rows = dataset.warehouse, []
    for run_no, (start, end) in enumerate(
        pairwise([None, *later_runs_from, None]), start=1
    ):
        bounds = {">=": start, "<": end}.items()
        batch_filter = " AND ".join(
            f"fetched_at {op} {literal(bound)}" for op, bound in bounds if bound
        )
        pages_df, changes_df = (
            dataset.table(name).filter(batch_filter)
            for name in ("api_pages", "change_pages")
        )
        previous_version = warehouse.gold("fact_requests").manifest().version
        run = run_daily(
            warehouse, pages_df, dataset.rules, AS_OF, change_pages=changes_df
        )
        rows.append(
            (
                run_no,
                _get_run_status(run),
                *_collect_row_counts(warehouse, previous_version),
                *_summarize_auxiliary_checks(run),
            )
        )
    return create_small_df(spark, rows, RUN_SCHEMA)


def editable_gates_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all check results from gated rebuilds with the default and the lenient suites."""
    rows = []
    for suite_set, suite_config in {
        "default": LAYER_SUITES,
        "edited": _build_lenient_suites(),
    }.items():
        dataset = Dataset(spark, data_dir)
        dataset.adopt_bronze()
        suites_dir = f"{dataset.warehouse.root}/suites"
        write_suites(spark, suites_dir, suite_config)
        suites = read_suites(spark, suites_dir)
        run = run_gated_rebuild(dataset.warehouse, dataset.rules, AS_OF, suites)
        for layer, checks in suites.items():
            results = (
                run.layers[layer].results
                if layer in run.layers
                else [None] * len(checks)
            )
            rows += [
                (suite_set, layer, check.kind, check.column, *_summarize_result(result))
                for check, result in zip(checks, results, strict=True)
            ]
    return create_small_df(spark, rows, GATE_SCHEMA)


def _get_run_status(run: Run) -> str:
    return (
        f"{run.failed_layer}_failed" if run.failed_layer else run.layers["gold"].status
    )


def _collect_row_counts(warehouse: Warehouse, fact_version: int) -> list[int]:
    """Count rows per layer, closed and open requests, and late closures since ``fact_version``."""

    def sum_or_zero(table: Table, expr: str = "1") -> int:
        return (
            table.read().selectExpr(f"sum({expr})").first()[0] or 0
            if table.exists()
            else 0
        )

    fact_table = warehouse.gold("fact_requests")
    late_closures = 0
    if fact_version:
        changes = fact_table.changes_since(fact_version)
        closed_df = changes.added.filter("NOT is_open_ticket")
        previously_open_df = changes.removed.filter("is_open_ticket")
        late_closures = closed_df.join(
            previously_open_df, "unique_key", "left_semi"
        ).count()
    return [
        *map(sum_or_zero, (warehouse.bronze, warehouse.silver, fact_table)),
        sum_or_zero(warehouse.gold("mart_response_time"), "total_closed_requests"),
        sum_or_zero(warehouse.gold("mart_agency_performance"), "open_requests"),
        late_closures,
    ]


def _summarize_auxiliary_checks(run: Run) -> tuple[int | None, bool]:
    error_count = sum(
        failure.check.blocking
        for result in run.model_tests
        for failure in result.failures
    )
    time_format_passed = all(
        failure.check.column != "created_date" for failure in run.raw_times.failures
    )
    return error_count if run.model_tests else None, time_format_passed


def _build_lenient_suites() -> Suites:
    """Build suites that tolerate redelivered requests, a few overlong keys and low row counts."""
    overrides = {
        ("bronze", "unique", "unique_key"): {"blocking": False},
        ("bronze", "length", "unique_key"): {"mostly": 0.99},
        ("silver", "in_set", "created_year"): {"values": range(2019, 2028)},
    }
    suites = {
        layer: [
            replace(check, **overrides.get((layer, check.kind, check.column), {}))
            for check in checks
        ]
        for layer, checks in LAYER_SUITES.items()
    }
    suites["silver"].append(Check("not_null", "due_date", mostly=0.9, blocking=False))
    suites["gold"] = [check for check in suites["gold"] if check.kind != "row_count"]
    return suites


def _summarize_result(result: CheckResult | None) -> tuple[int | None, int | None, str]:
    if result is None:
        return None, None, "blocked"
    status = (
        "passed" if result.passed else "failed" if result.check.blocking else "warned"
    )
    return result.evaluated, result.failed, status
