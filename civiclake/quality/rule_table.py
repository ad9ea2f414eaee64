"""Run data quality checks defined in a user-maintained table instead of in code."""

from pyspark.sql import DataFrame, Row

from civiclake.quality.checks import Check, CheckResult, evaluate
from civiclake.session import create_small_df

# Supported rule kinds and the column types each accepts; None means any type.
RULE_KINDS = {
    "not_null": None,
    "unique": None,
    "between": ("bigint", "double"),
    "length": ("string",),
    "in_set": ("string",),
}

REPORT_SCHEMA = (
    "rule_id bigint, rule_kind string, column_name string,"
    " evaluated bigint, failed bigint, status string"
)


def run_rule_table(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Apply each rule to ``df`` and report it as passed, failed or invalid.

    The rules are collected to the driver first because they are needed to build the query.
    """
    column_types = dict(df.dtypes)
    rules = sorted(rules_df.collect(), key=lambda rule: rule.rule_id)
    checks = {
        rule.rule_id: _check(rule)
        for rule in rules
        if _is_applicable(rule, column_types)
    }
    results = dict(zip(checks, evaluate(df, list(checks.values())), strict=True))
    rows = [
        (
            rule.rule_id,
            rule.rule_kind,
            rule.column_name,
            *_summarize_result(results.get(rule.rule_id)),
        )
        for rule in rules
    ]
    return create_small_df(df.sparkSession, rows, REPORT_SCHEMA)


def _is_applicable(rule: Row, column_types: dict[str, str]) -> bool:
    if rule.rule_kind not in RULE_KINDS or rule.column_name not in column_types:
        return False
    accepted_types = RULE_KINDS[rule.rule_kind]
    return accepted_types is None or column_types[rule.column_name] in accepted_types


def _check(rule: Row) -> Check:
    return Check(
        rule.rule_kind,
        rule.column_name,
        rule.min_value,
        rule.max_value,
        values=[value for value in rule.allowed_values or () if value is not None],
        mostly=1.0 if rule.mostly is None else rule.mostly,
    )


def _summarize_result(result: CheckResult | None) -> tuple[int | None, int | None, str]:
    if result is None:
        return None, None, "invalid"
    return result.evaluated, result.failed, "passed" if result.passed else "failed"
