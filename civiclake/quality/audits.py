"""Audits that diagnose data quality issues, beyond the failure counts that checks report."""

from pyspark.sql import DataFrame

from civiclake.functions.parsing import STRICT_TIMESTAMP_PATTERN, parse_as
from civiclake.functions.sql import aliased_exprs, sql_in
from civiclake.schemas import SOURCE_FIELDS, TIME_FIELDS
from civiclake.silver.clean import latest_deliveries, standardize_codes
from civiclake.sources.rules import Rules
from civiclake.vocabulary import BOROUGHS, STATUSES

# Minimum percentage of a field's timestamps that must match the strict format.
STRICT_TIME_PERCENT = 95


def audit_time_formats(records_df: DataFrame) -> DataFrame:
    """Count strict, variant and unparsable values for each timestamp field in ``record``."""
    parsed_df = records_df.select(
        "record",
        *aliased_exprs(
            **{
                name: parse_as(f"record.{name}", "timestamp_ntz")
                for name in TIME_FIELDS
            }
        ),
    )
    field_stats_sql = ", ".join(f"""struct(
            '{name}' AS field_name,
            count(record.{name}) AS evaluated,
            count({name}) AS readable,
            count_if({name} IS NOT NULL AND record.{name} RLIKE r'{STRICT_TIMESTAMP_PATTERN}')
                AS strict_values)""" for name in TIME_FIELDS)
    return (
        parsed_df.selectExpr(f"array({field_stats_sql}) AS fields")
        .selectExpr("inline(fields)")
        .select(
            "field_name",
            "evaluated",
            "strict_values",
            *aliased_exprs(
                variant_values="readable - strict_values",
                unparsable_values="evaluated - readable",
                passed=f"100 * strict_values >= {STRICT_TIME_PERCENT} * evaluated",
            ),
        )
    )


def find_duplicate_keys(bronze_df: DataFrame) -> DataFrame:
    """Find duplicate keys and classify each as replayed, refetched or changed.

    Records with the same key are compared by a 128-bit content hash to avoid shuffling long
    strings. The three-stage aggregation distributes even heavily skewed keys across all tasks.
    """
    # xxhash64 skips nulls, so include a null flag per field to preserve field positions.
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in SOURCE_FIELDS)
    content_hashes = {
        "hash_1": f"xxhash64(1, {hash_inputs})",
        "hash_2": f"xxhash64(2, {hash_inputs})",
    }
    load_time_aggs = {
        "first_loaded_at": "min(first_loaded_at)",
        "last_loaded_at": "max(last_loaded_at)",
    }
    duplicate_kind_sql = """CASE WHEN deliveries = 1 THEN 'replayed'
                   WHEN distinct_contents = 1 THEN 'refetched' ELSE 'changed' END"""
    return (
        bronze_df.groupBy("unique_key", "row_id", *aliased_exprs(**content_hashes))
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                first_loaded_at="min(loaded_at)",
                last_loaded_at="max(loaded_at)",
            )
        )
        .groupBy("unique_key", *content_hashes)
        .agg(
            *aliased_exprs(
                row_count="sum(row_count)", deliveries="count(*)", **load_time_aggs
            )
        )
        .groupBy("unique_key")
        .agg(
            *aliased_exprs(
                row_count="sum(row_count)",
                deliveries="sum(deliveries)",
                distinct_contents="count(*)",
                **load_time_aggs,
            )
        )
        .filter("row_count > 1")
        .select("*", *aliased_exprs(duplicate_kind=duplicate_kind_sql))
    )


def count_quality_issues(silver_df: DataFrame) -> DataFrame:
    """Count each agency's requests by issue type; a request may have multiple issues."""
    return silver_df.groupBy("agency").agg(
        *aliased_exprs(
            total_requests="count(*)",
            closed_before_created="count_if(has_negative_response_time)",
            closed_at_creation="count_if(closed_date = created_date)",
            closed_status_but_open="count_if(status = 'CLOSED' AND is_open_ticket)",
            closed_but_other_status="count_if(NOT (is_open_ticket OR status <=> 'CLOSED'))",
            unknown_borough="count_if(has_unknown_borough)",
            null_type="count_if(has_null_complaint_type)",
            invalid_geo="count_if(NOT has_valid_geo)",
        )
    )


def find_unmapped_values(bronze_df: DataFrame, rules: Rules) -> DataFrame:
    """Find values missing from the vocabularies and mapping rules so they can be added.

    Reads from Bronze because unknown boroughs are already set to null in Silver.
    """
    requests_df = latest_deliveries(standardize_codes(bronze_df, rules))
    requests_df = rules.agency_groups.apply(
        requests_df, "agency", "agency_group", "NULL"
    )
    requests_df = rules.category_rules.apply(
        requests_df, "complaint_type", "category", "NULL"
    )
    mapped_predicates = {
        "borough": sql_in("borough", BOROUGHS),
        "status": sql_in("status", STATUSES),
        "agency": "agency_group IS NOT NULL",
        "complaint_type": "category IS NOT NULL",
    }
    unmapped_exprs = {
        name: f"if({predicate}, NULL, {name})"
        for name, predicate in mapped_predicates.items()
    }
    return (
        requests_df.select("created_date", *aliased_exprs(**unmapped_exprs))
        .unpivot("created_date", list(mapped_predicates), "field_name", "field_value")
        .filter("field_value IS NOT NULL")
        .groupBy("field_name", "field_value")
        .agg(
            *aliased_exprs(
                total_requests="count(*)",
                first_created="min(created_date)",
                last_created="max(created_date)",
            )
        )
    )
