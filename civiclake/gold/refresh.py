"""Incrementally refresh the monthly marts without reaggregating the full history.

A mart records the version of its source, a table of requests partitioned by month. A refresh fully
reaggregates only the partitions rewritten since that version, then recomputes the cross-month
columns from the mart's own rows. The work is determined solely by the stored versions, so refreshes
are idempotent and can safely be interrupted or skipped.
"""

from collections.abc import Callable, Sequence, Set
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.gold import marts
from civiclake.gold.fact import Month
from civiclake.operators.merge import partition_filter_sql
from civiclake.schemas import MONTH_COLUMNS
from civiclake.session import get_run_timestamp
from civiclake.sources.rules import Rules
from civiclake.storage.table import Table

type Step = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def with_refreshed_at(rows: DataFrame) -> DataFrame:
    """Add the run timestamp as ``refreshed_at``."""
    return rows.withColumn("refreshed_at", expr(literal(get_run_timestamp())))


def refresh_response_time(
    mart: Table,
    source: Table,
    rules: Rules,
    categorize: Step | None = None,
    **options: Any,
) -> None:
    """Build or refresh the response-time mart; see ``refresh_mart`` for the options.

    ``categorize`` adds the category when the source has no ``complaint_type`` column.
    """
    categorize = categorize or rules.categorize
    refresh_mart(
        mart,
        source,
        by_month=lambda requests: marts.aggregate_monthly_response_times(
            categorize(requests)
        ),
        definition=rules.category_rules.fingerprint(),
        **options,
    )


def refresh_complaint_trends(
    mart: Table,
    source: Table,
    rules: Rules,
    categorize: Step | None = None,
    **options: Any,
) -> None:
    """Build or refresh the trends mart; see ``refresh_response_time`` for the arguments."""
    categorize = categorize or rules.categorize
    refresh_mart(
        mart,
        source,
        by_month=lambda requests: marts.aggregate_monthly_complaints(
            categorize(requests)
        ),
        across_months=marts.complaint_trends,
        definition=rules.category_rules.fingerprint(),
        **options,
    )


def refresh_agency_performance(
    mart: Table,
    source: Table,
    agencies: DataFrame,
    as_of: datetime,
    with_agency: Step = _identity,
    **options: Any,
) -> None:
    """Build or refresh the agency scorecard, with names and categories from ``agencies``.

    ``with_agency`` adds the agency code when the source has only its surrogate key. Months
    containing an open request that has become overdue since the last refresh are also reaggregated.
    """
    last_as_of = datetime.fromisoformat(
        mart.manifest().notes.get("as_of", as_of.isoformat())
    )
    refresh_mart(
        mart,
        source,
        by_month=lambda requests: marts.aggregate_monthly_agency_metrics(
            with_agency(requests), as_of
        ),
        across_months=lambda monthly_df: marts.build_agency_performance(
            monthly_df, agencies
        ),
        also_months=_find_months_with_deadlines(source, *sorted([last_as_of, as_of])),
        as_of=as_of.isoformat(),
        **options,
    )


def refresh_mart(
    mart: Table,
    source: Table,
    by_month: Step,
    across_months: Step = _identity,
    *,
    definition: str = "",
    also_months: Set[Month] = frozenset(),
    full_refresh: bool = False,
    **notes: Any,
) -> None:
    """Refresh a mart to the current version of ``source``.

    All months are aggregated on the first run, on a ``full_refresh``, and when ``definition``, a
    fingerprint of the rules used by ``by_month``, differs from the stored value.
    """
    version = source.manifest().version
    requests = source.read(version)
    stored_notes = mart.manifest().notes
    lineage = {"source": source.path, "definition": definition}
    if full_refresh or stored_notes.get("basis") != lineage:
        result_df = with_refreshed_at(across_months(by_month(requests)))
    else:
        stale_months = (
            source.changed_partitions(stored_notes["source_version"], version)
            | also_months
        )
        stale_filter = partition_filter_sql(MONTH_COLUMNS, stale_months)
        existing_df = mart.read()
        recomputed_df = by_month(requests.filter(stale_filter))
        unchanged_df = existing_df.filter(f"NOT {stale_filter}").select(
            recomputed_df.columns
        )
        result_df = _stamp_changed_rows(
            across_months(recomputed_df.unionByName(unchanged_df)), existing_df
        )
    mart.replace(result_df, basis=lineage, source_version=version, **notes)


def refresh_counts(
    counts_table: Table,
    source: Table,
    keys: Sequence[str],
    with_keys: Step = _identity,
    *,
    definition: str = "",
    full_refresh: bool = False,
) -> DataFrame:
    """Refresh and return the ``requests`` counts per month and ``keys``.

    All-time aggregates read these counts instead of scanning the full history. ``with_keys`` adds
    any grouping keys missing from the source; see ``refresh_mart`` for the options.
    """

    def count_requests(requests: DataFrame) -> DataFrame:
        return (
            with_keys(requests)
            .groupBy(*MONTH_COLUMNS, *keys)
            .agg(*aliased_exprs(requests="count(*)"))
        )

    version = source.manifest().version
    stored_notes = counts_table.manifest().notes
    lineage = {"source": source.path, "definition": definition}
    if full_refresh or stored_notes.get("basis") != lineage:
        counts_table.replace(
            count_requests(source.read(version)), basis=lineage, source_version=version
        )
    elif stale_months := source.changed_partitions(
        stored_notes["source_version"], version
    ):
        stale_filter = partition_filter_sql(MONTH_COLUMNS, stale_months)
        result_df = count_requests(source.read(version).filter(stale_filter)).union(
            counts_table.read().filter(f"NOT {stale_filter}")
        )
        counts_table.replace(result_df, basis=lineage, source_version=version)
    return counts_table.read()


def _stamp_changed_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Update ``refreshed_at`` only for new or changed rows, matching on the surrogate key."""
    row_struct = f"struct({', '.join(rows.columns)})"
    previous_df = existing_df.select(
        "surrogate_key", *aliased_exprs(old_figures=row_struct, old_time="refreshed_at")
    )
    refreshed_at = (
        f"if({row_struct} = old_figures, old_time, {literal(get_run_timestamp())})"
    )
    joined_df = rows.join(previous_df, "surrogate_key", "left")
    return joined_df.select(*rows.columns, *aliased_exprs(refreshed_at=refreshed_at))


def _find_months_with_deadlines(
    source: Table, start: datetime, end: datetime
) -> set[Month]:
    if start == end:
        return set()
    due_filter = (
        f"is_open_ticket AND due_date >= {literal(start)} AND due_date < {literal(end)}"
    )
    return {
        tuple(month)
        for month in source.read()
        .filter(due_filter)
        .select(*MONTH_COLUMNS)
        .distinct()
        .collect()
    }
