"""Ingestion jobs that load Bronze and quarantine invalid records.

Loads are idempotent and safe to interrupt: each record keeps its delivery IDs and is appended only
if they are not already stored, and the cursor is committed atomically with the rows.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from civiclake.bronze.records import parse_records
from civiclake.functions.sql import identifier, literal, aliased_exprs
from civiclake.operators.merge import unseen
from civiclake.schemas import PAGES_SCHEMA, SOURCE_FIELDS, TIME_FIELDS
from civiclake.session import get_run_timestamp, run_concurrently
from civiclake.sources.landed import (
    LINE_ID_COLUMNS,
    PAGE_ID_COLUMNS,
    parse_line_records,
    parse_page_records,
)
from civiclake.sources.paged_api import PagedApi, fetch_pages
from civiclake.storage.scratch import staged
from civiclake.storage.table import Changes, Draft, MissingTableError, Table
from civiclake.storage.warehouse import Warehouse
from civiclake.vocabulary import HISTORY_START

log = logging.getLogger(__name__)

# Lookback window before the cursor, to pick up late-arriving records.
OVERLAP = timedelta(hours=1)

# Page IDs are scoped to their origin: caller-supplied pages, change feed pages,
# or pages fetched into the warehouse's landing table.
GIVEN = "api_pages"
CHANGED = "change_pages"
PULLED = "landing"
RECORD_IDS = ("page_origin", *PAGE_ID_COLUMNS)


@dataclass(frozen=True)
class BronzeLoadResult:
    """Row counts and the resulting cursor of a Bronze load."""

    loaded_rows: int
    quarantined_rows: int
    cursor: datetime | None


@dataclass(frozen=True)
class ParsedPages:
    """The staged ``rows`` of a load, which are not committed until ``store`` is called."""

    rows: DataFrame
    store: Callable[[], BronzeLoadResult]


def cursor(bronze: Table) -> datetime | None:
    """Return the latest creation time in Bronze. Only adopted external files require a scan."""
    manifest = bronze.manifest()
    if stored_cursor := manifest.notes.get("cursor"):
        return datetime.fromisoformat(stored_cursor)
    return (
        bronze.read().selectExpr("max(created_date)").first()[0]
        if manifest.folders
        else None
    )


def get_incremental_start(bronze: Table) -> datetime:
    """Return the lower bound on creation time for the next incremental load."""
    current_cursor = cursor(bronze)
    return current_cursor - OVERLAP if current_cursor else HISTORY_START


def land_pages(
    warehouse: Warehouse, api: PagedApi, end: datetime, start: datetime | None = None
) -> DataFrame:
    """Fetch and return API pages from the cursor or ``start`` up to ``end``.

    The pages are appended to the landing table atomically.
    """
    landing = warehouse.landing
    base_manifest = landing.manifest()
    first_page_id = base_manifest.notes.get("next_page_id", 0)
    pages_df = fetch_pages(
        warehouse.spark,
        api,
        start or get_incremental_start(warehouse.bronze),
        end,
        first_page_id,
    )
    draft = landing.draft(
        pages_df.select(
            "*", *aliased_exprs(fetched_at=literal(get_run_timestamp()))
        ).select(*PAGES_SCHEMA)
    )
    draft.append(next_page_id=first_page_id + draft.count)
    log.info("%d pages landed", draft.count)
    return landing.changes_since(base_manifest.version).added


def get_pending_pulls(warehouse: Warehouse, *, from_start: bool = False) -> Changes:
    """Return landing table changes not yet fully loaded, or all changes if ``from_start`` is set."""
    if not warehouse.landing.exists():
        raise MissingTableError(
            f"no pages were given or have landed in {warehouse.root}"
        )
    last_loaded_version = warehouse.bronze.manifest().notes.get("landing_version", 0)
    return warehouse.landing.changes_since(0 if from_start else last_loaded_version)


def load_pages(
    warehouse: Warehouse, pages: DataFrame | None = None, **options: Any
) -> BronzeLoadResult:
    """Load landed pages into Bronze, either incrementally from the cursor or as a full refresh.

    See ``parsed_pages`` for the supported options.
    """
    with parsed_pages(warehouse, pages, **options) as parsed:
        return parsed.store()


@contextmanager
def parsed_pages(
    warehouse: Warehouse,
    pages: DataFrame | None = None,
    *,
    origin: str = GIVEN,
    full_refresh: bool = False,
    use_cursor: bool = True,
    start: datetime | None = None,
    max_rows: int | None = None,
    raw_times: bool = False,
) -> Iterator[ParsedPages]:
    """Parse and stage landed pages so a ``with`` block can inspect them before committing.

    Page IDs are scoped to ``origin``. If ``pages`` is omitted, they are read from the landing table,
    excluding those already fully loaded. ``start`` overrides the cursor, and ``use_cursor=False``
    loads the full history. ``max_rows`` samples the earliest valid records and quarantines nothing.
    With ``raw_times``, the staged rows also include skipped records and a ``raw_times`` struct of
    the unparsed timestamp fields.
    """
    metadata = {}
    if pages is None:
        pending_pulls = get_pending_pulls(
            warehouse, from_start=full_refresh or start is not None
        )
        pages, origin = pending_pulls.added, PULLED
        if max_rows is None:
            metadata["landing_version"] = pending_pulls.version
    if start is None:
        start = (
            get_incremental_start(warehouse.bronze)
            if use_cursor and not full_refresh
            else HISTORY_START
        )
    should_store = "outcome NOT IN ('skipped', 'empty')"
    records_df = (
        parse_records(parse_page_records(pages), start)
        .filter("true" if raw_times else should_store)
        .select("*", *aliased_exprs(page_origin=literal(origin)))
    )
    if max_rows is not None:
        valid_df = records_df.filter("outcome = 'loaded'")
        candidates_df = (
            valid_df if full_refresh else unseen(warehouse.bronze, valid_df, RECORD_IDS)
        )
        records_df = candidates_df.orderBy("created_date", *PAGE_ID_COLUMNS).limit(
            max_rows
        )
    raw_time_fields = ", ".join(f"record.{name} AS {name}" for name in TIME_FIELDS)
    extra_exprs = [f"struct({raw_time_fields}) AS raw_times"] if raw_times else []
    with staged(_select_staging_columns(records_df, RECORD_IDS, extra_exprs)) as batch:
        filtered_df = batch.rows.filter(should_store)
        store = partial(
            _store_staged,
            warehouse,
            filtered_df,
            RECORD_IDS,
            [],
            full_refresh,
            metadata,
        )
        yield ParsedPages(batch.rows, store)


def load_lines(warehouse: Warehouse, lines_df: DataFrame) -> BronzeLoadResult:
    """Append records from landed feed lines, regardless of creation time."""
    return store_records(
        warehouse, parse_records(parse_line_records(lines_df)), LINE_ID_COLUMNS
    )


def store_records(
    warehouse: Warehouse,
    records_df: DataFrame,
    ids: Sequence[str],
    extra_columns: Mapping[str, str] | None = None,
    *,
    replace: bool = False,
    **metadata: Any,
) -> BronzeLoadResult:
    """Route typed records to Bronze or quarantine, staging them so they are parsed only once.

    ``extra_columns`` maps additional Bronze column names, which may be arbitrary, to expressions.
    """
    # Nest the extra columns in a struct to avoid name collisions with outcome and reason.
    struct_fields = ", ".join(
        f"{expr} AS {identifier(name)}" for name, expr in (extra_columns or {}).items()
    )
    pack_exprs, unpack_exprs = (
        ([f"struct({struct_fields}) AS extra"], ["extra.*"])
        if extra_columns
        else ([], [])
    )
    with staged(_select_staging_columns(records_df, ids, pack_exprs)) as batch:
        return _store_staged(
            warehouse, batch.rows, ids, unpack_exprs, replace, metadata
        )


def _select_staging_columns(
    records_df: DataFrame, ids: Sequence[str], extra_exprs: Sequence[str]
) -> DataFrame:
    payload_expr = (
        "if(outcome = 'loaded', NULL, coalesce(payload, to_json(record))) AS payload"
    )
    columns = [*ids, *SOURCE_FIELDS, "loaded_at", *extra_exprs]
    return records_df.selectExpr(*columns, "outcome", "reason", payload_expr)


def _store_staged(
    warehouse: Warehouse,
    batch_df: DataFrame,
    ids: Sequence[str],
    extra_exprs: Sequence[str],
    replace: bool,
    metadata: dict[str, Any],
) -> BronzeLoadResult:
    bronze = warehouse.bronze
    quarantine = warehouse.quarantine

    def write_bronze_draft() -> Draft:
        valid_df = batch_df.filter("outcome = 'loaded'")
        valid_df = valid_df.selectExpr(*ids, *SOURCE_FIELDS, "loaded_at", *extra_exprs)
        valid_df = valid_df if replace else unseen(bronze, valid_df, ids)
        return bronze.draft(valid_df, newest="string(max(created_date))")

    def write_quarantine_draft() -> Draft:
        invalid_df = batch_df.filter("outcome != 'loaded'")
        invalid_df = invalid_df.select(
            *ids, "loaded_at", "outcome", "reason", "payload"
        )
        return quarantine.draft(
            invalid_df if replace else unseen(quarantine, invalid_df, ids)
        )

    bronze_draft, quarantine_draft = run_concurrently(
        warehouse.spark, [write_bronze_draft, write_quarantine_draft]
    )
    max_created_date = bronze_draft.metrics["newest"]
    cursor_candidates = [
        max_created_date and datetime.fromisoformat(max_created_date),
        None if replace else cursor(bronze),
    ]
    new_cursor = max(filter(None, cursor_candidates), default=None)
    commit = Draft.replace if replace else Draft.append
    if replace:
        metadata["reloaded_version"] = bronze_draft.base.version + 1
    commit(quarantine_draft)
    commit(bronze_draft, cursor=new_cursor and new_cursor.isoformat(), **metadata)
    result = BronzeLoadResult(bronze_draft.count, quarantine_draft.count, new_cursor)
    log.info("Bronze loaded: %s", result)
    return result
