"""Streaming jobs that load the Bronze, Silver and Gold layers."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civiclake.bronze.load import load_lines
from civiclake.gold.build import build_gold
from civiclake.operators.grouping import get_latest_per_key
from civiclake.operators.merge import unseen, upsert
from civiclake.schemas import BRONZE_SCHEMA, to_ddl
from civiclake.session import get_run_timestamp
from civiclake.silver.clean import get_delivery_order_columns
from civiclake.silver.load import catch_up, silver_rows
from civiclake.sources.feed_files import number_lines, stream_text
from civiclake.sources.rules import Rules
from civiclake.storage.table import Table
from civiclake.storage.warehouse import Warehouse
from civiclake.streaming.runner import start


def ingest_lines(
    lines_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Load each feed line exactly once, into either Bronze or the quarantine table."""
    checkpoint = warehouse.checkpoint("ingest_lines")
    return start(lines_df, checkpoint, lambda df: load_lines(warehouse, df), interval)


def ingest_files(
    path: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Load NDJSON files arriving in ``path`` exactly once, into Bronze or the quarantine table."""
    text_df = stream_text(warehouse.spark, path)
    checkpoint = warehouse.checkpoint("ingest_files")
    return start(
        text_df,
        checkpoint,
        lambda df: load_lines(warehouse, number_lines(df)),
        interval,
    )


def distinct_deliveries(warehouse: Warehouse) -> Table:
    """Return the deduplicated Bronze table written by ``drop_replays``."""
    return warehouse.table("bronze/distinct_deliveries", schema=to_ddl(BRONZE_SCHEMA))


def drop_replays(
    bronze_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append rows deduplicated by ``row_id``, however often or late they are replayed."""
    table = distinct_deliveries(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = get_latest_per_key(batch_df, "row_id", ["loaded_at"])
        table.append(unseen(table, deduplicated_df, ["row_id"]))

    return start(
        bronze_df, warehouse.checkpoint("drop_replays"), process_batch, interval
    )


def upsert_silver(
    bronze_df: DataFrame,
    warehouse: Warehouse,
    rules: Rules,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert Bronze rows into Silver, matching a full rebuild from all rows received so far."""
    silver = warehouse.silver

    def process_batch(batch_df: DataFrame) -> None:
        order_cols = get_delivery_order_columns(batch_df, silver.read())
        upsert(
            silver,
            silver_rows(batch_df, rules, get_run_timestamp()),
            "unique_key",
            order_cols,
        )

    return start(
        bronze_df, warehouse.checkpoint("upsert_silver"), process_batch, interval
    )


def feed_to_gold(
    stream_df: DataFrame,
    warehouse: Warehouse,
    rules: Rules,
    as_of: datetime | None = None,
    interval: str | None = None,
    to_lines: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Load each micro-batch of feed lines through Bronze and Silver into all eight Gold tables.

    Due dates are evaluated against ``as_of``, defaulting to the batch time. ``to_lines`` converts
    a batch with a different schema into feed lines. Each layer detects what it is missing from
    the upstream layer, so retrying a batch interrupted at any point loses or duplicates no rows.
    """

    def process_batch(batch_df: DataFrame) -> None:
        load_lines(warehouse, to_lines(batch_df) if to_lines else batch_df)
        catch_up(warehouse.silver, warehouse.bronze, rules)
        build_gold(warehouse, rules, as_of or get_run_timestamp())

    return start(
        stream_df, warehouse.checkpoint("feed_to_gold"), process_batch, interval
    )
