"""Incrementally maintained totals over the latest version of each request.

A streaming aggregation would count a request once per delivery. Instead, a narrow ledger table
stores the latest version of each request. After a batch is upserted into it, the replaced rows
are subtracted from the totals and the new rows are added. If the job stops between those two
steps, the delta is recovered from the rewritten ledger files.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.gold.response import SECONDS_PER_HOUR, build_response_profile
from civiclake.operators.merge import upsert
from civiclake.schemas import MONTH_COLUMNS
from civiclake.silver.clean import (
    clean_deliveries,
    get_delivery_order_columns,
    latest_deliveries,
)
from civiclake.sources.rules import Rules
from civiclake.storage.table import Changes, Table
from civiclake.storage.warehouse import Warehouse
from civiclake.streaming.runner import start
from civiclake.vocabulary import SERVICE_LEVEL_HOURS


@dataclass(frozen=True)
class TotalsSpec:
    """Specification of a live aggregate table.

    ``add_up`` aggregates the ``tracked`` Silver columns by ``keys`` into additive measures, which
    must include ``total_requests``; ``derived`` holds expressions over those measures.
    ``definition`` fingerprints the configuration of ``add_up``. When it changes, the next batch
    recomputes the totals from the full ledger.
    """

    name: str
    tracked: tuple[str, ...]
    keys: tuple[str, ...]
    add_up: Callable[[DataFrame], DataFrame]
    definition: str
    derived: dict[str, str] = field(default_factory=dict)


def daily_category_counts(rules: Rules) -> TotalsSpec:
    """Build a spec that counts requests with a complaint type by creation day and category."""

    def aggregate(requests_df: DataFrame) -> DataFrame:
        return (
            rules.categorize(requests_df)
            .groupBy(
                *aliased_exprs(created_day="date(created_date)"), "complaint_category"
            )
            .agg(*aliased_exprs(total_requests="count(*)"))
        )

    return TotalsSpec(
        "daily_category_counts",
        tracked=("created_date", "complaint_type"),
        keys=("created_day", "complaint_category"),
        add_up=aggregate,
        definition=rules.category_rules.fingerprint(),
    )


def agency_scorecard(as_of: datetime) -> TotalsSpec:
    """Build a spec for open, closed, SLA breach and overdue (at ``as_of``) counts per agency."""

    def aggregate(requests_df: DataFrame) -> DataFrame:
        return build_response_profile(
            requests_df.filter("agency IS NOT NULL"),
            ["agency"],
            open_requests="is_open_ticket",
            overdue_requests=f"is_open_ticket AND due_date < {literal(as_of)}",
            sla_breaches=f"response_hours > {SERVICE_LEVEL_HOURS}",
        ).select(
            "agency",
            "total_requests",
            "open_requests",
            "closed_requests",
            "overdue_requests",
            "sla_breaches",
            "total_seconds",
        )

    avg_hours_expr = (
        f"try_divide(double(total_seconds), closed_requests * {SECONDS_PER_HOUR})"
    )
    return TotalsSpec(
        "agency_scorecard",
        tracked=("agency", "is_open_ticket", "due_date", "response_hours"),
        keys=("agency",),
        add_up=aggregate,
        definition=as_of.isoformat(),
        derived={"avg_response_hours": avg_hours_expr},
    )


def maintain_totals(
    bronze_df: DataFrame,
    warehouse: Warehouse,
    rules: Rules,
    spec: TotalsSpec,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the live table ``spec.name`` from a stream of Bronze rows."""
    order_cols = get_delivery_order_columns(bronze_df)
    cleaned_df = clean_deliveries(bronze_df, rules).select(
        "unique_key", *order_cols, *MONTH_COLUMNS, *spec.tracked
    )
    schema = cleaned_df.schema.toDDL()
    ledger = warehouse.table(f"ledgers/{spec.name}", by_month=True, schema=schema)
    table = warehouse.live(spec.name)

    def apply_row_changes(changes: Changes) -> None:
        if _get_applied_version(table, spec) == changes.version - 1:
            _apply_changes(table, changes, spec, continues=True)

    def process_batch(batch_df: DataFrame) -> None:
        upsert(
            ledger,
            latest_deliveries(batch_df),
            "unique_key",
            order_cols,
            apply_row_changes,
        )
        apply_ledger_changes(table, ledger, spec)

    return start(cleaned_df, warehouse.checkpoint(spec.name), process_batch, interval)


def apply_ledger_changes(table: Table, ledger: Table, spec: TotalsSpec) -> None:
    """Update the totals with any ledger changes since the last applied version."""
    applied = _get_applied_version(table, spec)
    if applied != ledger.manifest().version:
        _apply_changes(
            table,
            ledger.changes_since(applied or 0),
            spec,
            continues=applied is not None,
        )


def _get_applied_version(table: Table, spec: TotalsSpec) -> int | None:
    notes = table.manifest().notes
    return (
        notes["ledger_version"] if notes.get("definition") == spec.definition else None
    )


def _apply_changes(
    table: Table, changes: Changes, spec: TotalsSpec, continues: bool
) -> None:
    totals_df = spec.add_up(changes.added)
    if continues:
        measure_cols = [
            column for column in totals_df.columns if column not in spec.keys
        ]
        retractions_df = spec.add_up(changes.removed).select(
            *spec.keys, *aliased_exprs(**{name: f"-{name}" for name in measure_cols})
        )
        totals_df = (
            totals_df.unionByName(retractions_df)
            .unionByName(table.read().drop(*spec.derived))
            .groupBy(*spec.keys)
            .agg(*aliased_exprs(**{name: f"sum({name})" for name in measure_cols}))
            .filter("total_requests > 0")
        )
    result_df = totals_df.select("*", *aliased_exprs(**spec.derived))
    table.replace(result_df, definition=spec.definition, ledger_version=changes.version)
