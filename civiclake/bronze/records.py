"""Parse raw records into typed columns and classify their load outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame

from civiclake.functions.parsing import parse_as
from civiclake.functions.sql import literal, aliased_exprs
from civiclake.schemas import SOURCE_FIELDS, TYPED_FIELDS
from civiclake.sources.landed import parse_page_records
from civiclake.vocabulary import HISTORY_START


def parse_records(raw_df: DataFrame, start: datetime | None = None) -> DataFrame:
    """Parse each ``record`` into typed columns and add its ``outcome`` and any failure ``reason``.

    The outcome is ``malformed``, ``empty`` for a page without records, ``rejected`` if the key or
    creation time is null, ``skipped`` if created before ``start``, and otherwise ``loaded``.
    """
    fields = raw_df.schema["record"].dataType.names
    typed_df = raw_df.select(
        "*",
        *aliased_exprs(
            **{name: parse_as(f"record.{name}", SOURCE_FIELDS[name]) for name in fields}
        ),
    )
    is_before_start = f"created_date < {literal(start)}" if start else "false"
    outcome_expr = f"""CASE
        WHEN is_malformed THEN 'malformed'
        WHEN record IS NULL THEN 'empty'
        WHEN unique_key IS NULL OR created_date IS NULL THEN 'rejected'
        WHEN {is_before_start} THEN 'skipped'
        ELSE 'loaded' END"""
    reason_expr = """CASE
        WHEN is_malformed THEN 'not the expected JSON'
        WHEN record IS NULL THEN NULL
        WHEN unique_key IS NULL THEN 'no unique_key'
        WHEN record.created_date IS NULL THEN 'no created_date'
        WHEN created_date IS NULL THEN 'unreadable created_date' END"""
    return typed_df.select(
        "*", *aliased_exprs(outcome=outcome_expr, reason=reason_expr)
    )


def summarize_load(pages_df: DataFrame, start: datetime = HISTORY_START) -> DataFrame:
    """Count pages, records by outcome and values nulled by type conversion per fetch day."""
    records_df = parse_records(
        parse_page_records(pages_df, ["unique_key", *TYPED_FIELDS]), start
    )
    is_first_in_page = "record_no <= 1"
    nulled_count_expr = " + ".join(
        f"int(record.{name} IS NOT NULL AND {name} IS NULL)" for name in TYPED_FIELDS
    )
    return records_df.groupBy(*aliased_exprs(fetch_day="date(loaded_at)")).agg(
        *aliased_exprs(
            pages=f"count_if({is_first_in_page})",
            repeated_pages=f"sum(if({is_first_in_page}, copies - 1, 0))",
            bad_pages="count_if(is_malformed)",
            records="count(record)",
            rejected_records="count_if(outcome = 'rejected')",
            skipped_records="count_if(outcome = 'skipped')",
            loaded_records="count_if(outcome = 'loaded')",
            nulled_values=f"sum(if(outcome = 'loaded', {nulled_count_expr}, 0))",
            max_created_date="max(if(outcome = 'loaded', created_date, NULL))",
        )
    )
