"""Named queries that validate and audit the layers built from ``service_requests``.

Suites record their results in a scratch warehouse. Failed checks are returned as rows, not raised.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.dataset import AS_OF, Dataset
from civiclake.functions.sql import aliased_exprs
from civiclake.gold.dimensions import AGENCY_INPUTS, LOCATION_INPUTS
from civiclake.gold.fact import dimension_keys
from civiclake.quality import audits, consistency, gates
from civiclake.quality.profile import profile_columns
from civiclake.quality.rule_table import run_rule_table
from civiclake.quality.suites import LAYER_SUITES
from civiclake.schemas import SOURCE_FIELDS, TIME_FIELDS
from civiclake.session import create_small_df
from civiclake.silver.clean import clean_requests
from civiclake.sources.landed import parse_page_records

CHECK_COLUMNS = ("rule_kind", "column_name", "evaluated", "failed", "passed")

LAYER_SUMMARY_SCHEMA = (
    "mode string, layer string, checks_evaluated int, checks_passed int, checks_failed int,"
    " status string"
)


def quality_bronze_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks that raw Bronze must pass before Silver is built from it."""
    dataset = Dataset(spark, data_dir)
    dataset.adopt_bronze()
    return _suite(dataset, "bronze")


def quality_silver_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks that Silver must pass before Gold is built from it."""
    dataset = Dataset(spark, data_dir)
    dataset.store_silver()
    return _suite(dataset, "silver")


def quality_gold_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fact table checks, whose failures are non-blocking warnings."""
    dataset = Dataset(spark, data_dir)
    dataset.store_fact()
    return _suite(dataset, "gold")


def quality_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each layer's check results in both collect-all and fail-fast modes."""
    dataset = Dataset(spark, data_dir)
    dataset.adopt_bronze()
    dataset.store_fact()
    rows = []
    for mode in ("collect_all", "fail_fast"):
        suite_results = gates.check_stored_layers(
            dataset.warehouse, fail_fast=mode == "fail_fast"
        )
        rows += [
            (mode, layer, *_summarize_suite_result(suite_results.get(layer)))
            for layer in LAYER_SUITES
        ]
    return create_small_df(spark, rows, LAYER_SUMMARY_SCHEMA)


def gold_model_tests(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run key, value and range tests on Silver and the eight Gold tables, reporting severities."""
    dataset = Dataset(spark, data_dir)
    dataset.store_gold(as_of)
    results_df = gates.build_results_df(
        spark, gates.run_model_tests(dataset.warehouse, dataset.rules, as_of)
    )
    status_expr = (
        "CASE WHEN passed THEN 'pass' WHEN blocking THEN 'error' ELSE 'warn' END"
    )
    return results_df.select(
        "table_name",
        "rule_kind",
        "column_name",
        "failed",
        *aliased_exprs(status=status_expr)
    )


def quality_build_guarantees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check build invariants: no closure before creation, no empty marts and no orphan keys."""
    dataset = Dataset(spark, data_dir)
    dataset.store_gold()
    results_df = gates.build_results_df(
        spark, gates.check_invariants(dataset.warehouse)
    )
    return results_df.select("table_name", *CHECK_COLUMNS)


def quality_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks defined in the ``quality_rules`` table against Bronze."""
    dataset = Dataset(spark, data_dir)
    return run_rule_table(
        dataset.table("service_requests"), dataset.table("quality_rules")
    )


def quality_raw_timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw timestamps in landed pages that match the expected format, which casting hides."""
    pages_df = Dataset(spark, data_dir).table("api_pages")
    return audits.audit_time_formats(parse_page_records(pages_df, TIME_FIELDS))


def quality_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in Bronze and classify them as replayed, refetched or changed."""
    return audits.find_duplicate_keys(
        Dataset(spark, data_dir).table("service_requests")
    )


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order closures, status anomalies and missing locations and types per agency."""
    return audits.count_quality_issues(Dataset(spark, data_dir).silver())


def quality_unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boroughs, statuses, agencies and complaint types that no vocabulary or rule covers."""
    dataset = Dataset(spark, data_dir)
    return audits.find_unmapped_values(dataset.table("service_requests"), dataset.rules)


def quality_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan fact keys after a full build and after adding ``request_batch`` to the fact."""
    dataset = Dataset(spark, data_dir)
    flags = ("has_null_complaint_type", "has_unknown_borough")
    gold = dataset.gold(saving=sorted({*AGENCY_INPUTS, *LOCATION_INPUTS, *flags}))
    silver_by_stage = {
        "full_build": gold.silver,
        "fact_ahead": dataset.silver(with_batch=True),
    }
    facts = {
        stage: silver_df.select(*dimension_keys(), *flags)
        for stage, silver_df in silver_by_stage.items()
    }
    return consistency.find_orphan_keys(facts, gold)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored layers by month to verify that no request is lost or duplicated."""
    dataset = Dataset(spark, data_dir)
    gold = dataset.store_gold()
    return consistency.reconcile(
        dataset.table("service_requests"), dataset.warehouse.silver.read(), gold
    )


def layer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and min/max of each source field, raw and cleaned."""
    dataset = Dataset(spark, data_dir)
    bronze_df = dataset.table("service_requests")
    bronze_profile_df = profile_columns(bronze_df, SOURCE_FIELDS)
    silver_profile_df = profile_columns(
        clean_requests(bronze_df, dataset.rules), SOURCE_FIELDS
    )
    return bronze_profile_df.selectExpr("'bronze' AS layer", "*").union(
        silver_profile_df.selectExpr("'silver'", "*")
    )


def _suite(dataset: Dataset, layer: str) -> DataFrame:
    suite_result = gates.check_stored_layers(
        dataset.warehouse, {layer: LAYER_SUITES[layer]}
    )[layer]
    results_df = gates.build_results_df(dataset.spark, [suite_result])
    return results_df.select(*CHECK_COLUMNS)


def _summarize_suite_result(
    suite_result: gates.Verdict | None,
) -> tuple[int | None, int | None, int | None, str]:
    if suite_result is None:
        return None, None, None, "skipped"
    check_count = len(suite_result.results)
    failure_count = len(suite_result.failures)
    return (
        check_count,
        check_count - failure_count,
        failure_count,
        "failed" if failure_count else "passed",
    )
