"""Quality gates: run check suites, save their results and report failures that can block a run."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from civiclake.bronze.load import ParsedPages
from civiclake.gold.star import StoredGold
from civiclake.quality.audits import STRICT_TIME_PERCENT, audit_time_formats
from civiclake.quality.checks import Check, CheckResult, evaluate
from civiclake.quality.consistency import DIMENSIONS, find_orphan_keys
from civiclake.quality.suites import INVARIANT_CHECKS, LAYER_SUITES, Suites, model_tests
from civiclake.session import get_run_timestamp, run_concurrently, create_small_df
from civiclake.sources.rules import Rules
from civiclake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULT_SCHEMA = (
    "checked_at timestamp_ntz, suite string, table_name string, rule_kind string,"
    " column_name string, evaluated bigint, failed bigint, passed boolean, blocking boolean"
)

# The table validated for each layer.
LAYER_TABLES = {"bronze": "bronze", "silver": "silver", "gold": "fact_requests"}


@dataclass(frozen=True)
class Verdict:
    """The results of one suite on one table."""

    suite: str
    table_name: str
    results: Sequence[CheckResult]

    @property
    def failures(self) -> list[CheckResult]:
        """Results of all failed checks, including non-blocking ones."""
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        """Whether all blocking checks passed."""
        return not any(result.check.blocking for result in self.failures)

    @property
    def status(self) -> str:
        """``ok`` if no check failed, ``warned`` if only non-blocking ones did, else ``failed``."""
        return "failed" if not self.passed else "warned" if self.failures else "ok"


def read_layer(warehouse: Warehouse, layer: str) -> DataFrame | None:
    """Read the table validated by a layer's suite, or return None if it does not exist."""
    table = warehouse.layer(layer)
    return table.read() if table.exists() else None


def check_stored_layers(
    warehouse: Warehouse, suites: Suites = LAYER_SUITES, *, fail_fast: bool = False
) -> dict[str, Verdict]:
    """Validate the stored table of each layer in ``suites`` and save the results.

    If a layer's table is missing, all its checks fail. With ``fail_fast``, layers are validated
    sequentially, stopping at the first failure; otherwise they are validated concurrently.
    """
    jobs = [
        partial(
            _run_suite, layer, LAYER_TABLES[layer], read_layer(warehouse, layer), checks
        )
        for layer, checks in suites.items()
    ]
    if fail_fast:
        suite_results = []
        for job in jobs:
            suite_results.append(job())
            if not suite_results[-1].passed:
                break
    else:
        suite_results = run_concurrently(warehouse.spark, jobs)
    _save_results(warehouse, suite_results)
    return {suite_result.suite: suite_result for suite_result in suite_results}


def run_model_tests(
    warehouse: Warehouse, rules: Rules, as_of: datetime
) -> list[Verdict]:
    """Test the keys, values and ranges of the Silver and Gold tables and save the results."""
    checks_by_table = model_tests(rules.category_rules.results(), as_of)
    suite_results = _run_suite_on_tables(warehouse, "models", checks_by_table)
    _save_results(warehouse, suite_results)
    return suite_results


def check_raw_times(warehouse: Warehouse, batches: Iterable[ParsedPages]) -> Verdict:
    """Run non-blocking timestamp format checks on landed pages and save the results.

    The pages must have been parsed with ``raw_times`` enabled.
    """
    raw_time_dfs = [batch.rows.selectExpr("raw_times AS record") for batch in batches]
    records_df = reduce(DataFrame.union, raw_time_dfs)
    results = [
        CheckResult(
            Check(
                "time_format",
                row.field_name,
                mostly=STRICT_TIME_PERCENT / 100,
                blocking=False,
            ),
            evaluated=row.evaluated,
            failed=row.evaluated - row.strict_values,
        )
        for row in audit_time_formats(records_df).collect()
    ]
    suite_result = Verdict("raw_times", "pages", results)
    _save_results(warehouse, [suite_result])
    return suite_result


def check_invariants(warehouse: Warehouse) -> list[Verdict]:
    """Check for requests closed before creation, empty marts and orphaned fact keys."""
    suite_results = _run_suite_on_tables(warehouse, "guarantees", INVARIANT_CHECKS)
    gold = StoredGold.read(warehouse)
    # ``evaluate`` does not support cross-table checks, so build results in the same format here.
    foreign_key_results = [
        CheckResult(
            Check("in_dimension", DIMENSIONS[row.dimension_name][0]),
            evaluated=row.fact_rows - row.expected_unmatched,
            failed=row.orphan_rows,
        )
        for row in find_orphan_keys({"stored": gold.fact_requests}, gold).collect()
    ]
    suite_results.append(Verdict("guarantees", "fact_requests", foreign_key_results))
    _save_results(warehouse, suite_results)
    return suite_results


def build_results_df(
    spark: SparkSession, suite_results: Sequence[Verdict]
) -> DataFrame:
    """Flatten suite results into a DataFrame with one row per check."""
    checked_at = get_run_timestamp()
    rows = [
        (
            checked_at,
            suite_result.suite,
            suite_result.table_name,
            result.check.kind,
            result.check.column,
        )
        + (result.evaluated, result.failed, result.passed, result.check.blocking)
        for suite_result in suite_results
        for result in suite_result.results
    ]
    return create_small_df(spark, rows, RESULT_SCHEMA)


def _run_suite_on_tables(
    warehouse: Warehouse, suite: str, checks_by_table: Mapping[str, Sequence[Check]]
) -> list[Verdict]:
    tables = {"silver": warehouse.silver.read(), **StoredGold.read(warehouse)._asdict()}
    jobs = [
        partial(_run_suite, suite, name, tables[name], checks_by_table[name])
        for name in checks_by_table
    ]
    return run_concurrently(warehouse.spark, jobs)


def _run_suite(
    suite: str, table_name: str, rows: DataFrame | None, checks: Sequence[Check]
) -> Verdict:
    results = (
        [CheckResult(check) for check in checks]
        if rows is None
        else evaluate(rows, checks)
    )
    suite_result = Verdict(suite, table_name, results)
    for failure in suite_result.failures:
        check = failure.check
        detail = (
            f"{failure.failed} of {failure.evaluated} fail"
            if failure.valid
            else "cannot run"
        )
        log.warning("%s: %s on %s: %s", table_name, check.kind, check.column, detail)
    return suite_result


def _save_results(warehouse: Warehouse, suite_results: Sequence[Verdict]) -> None:
    warehouse.check_results.append(
        build_results_df(warehouse.spark, suite_results).coalesce(1)
    )
