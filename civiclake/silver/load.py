"""Full refresh and incremental load jobs for the Silver table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, month, struct, year

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.operators.merge import partition_filter_sql, upsert
from civiclake.operators.sieve import split_by_bloom_filter
from civiclake.schemas import MONTH_COLUMNS
from civiclake.session import get_run_timestamp
from civiclake.silver.clean import (
    clean_requests,
    get_delivery_order_columns,
    latest_deliveries,
    standardize_codes,
)
from civiclake.sources.rules import Rules
from civiclake.storage.scratch import staged
from civiclake.storage.table import Table

log = logging.getLogger(__name__)

# Up to this row count, shuffle the whole input and skip the extra passes that find duplicate keys.
FEW_DELIVERIES = 250_000

# Skip repartitioning if that produces at most this many times as many files as a sorted write.
FILE_SPREAD = 3

_MONTH_START = "trunc(created_date, 'month') AS _month"


@dataclass(frozen=True)
class SilverRun:
    """Timestamp and row counts of a run. ``written_rows`` is the table's total after the run.

    A run with empty input writes nothing and reports zero for all counts.
    """

    cleaned_at: datetime
    input_rows: int = 0
    deduplicated_rows: int = 0
    written_rows: int = 0

    @property
    def dropped_rows(self) -> int:
        """The number of input rows removed by deduplication in this run."""
        return self.input_rows - self.deduplicated_rows


def silver_rows(
    bronze: DataFrame,
    rules: Rules,
    cleaned_at: datetime,
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean Bronze rows and add the ``cleaned_at`` audit column, ready to write to Silver."""
    requests = clean_requests(bronze, rules, deduplicate)
    return requests.withColumn("cleaned_at", expr(literal(cleaned_at)))


def replace_requests(
    silver: Table, bronze: DataFrame, rules: Rules, cleaned_at: datetime, **notes: Any
) -> int:
    """Overwrite Silver with the ``silver_rows`` of ``bronze`` and return the row count.

    For large inputs, a key-only aggregation finds duplicate keys, and only their rows are shuffled
    by key. The rest are repartitioned by month, unless they are already roughly in time order.
    """
    base_manifest = silver.manifest()
    if bronze.count() <= FEW_DELIVERIES:
        draft = silver.draft(silver_rows(bronze, rules, cleaned_at), base=base_manifest)
    else:
        with staged(
            bronze.groupBy("unique_key").count().filter("count > 1")
        ) as duplicate_keys:
            deduplicate = partial(
                _deduplicate_and_cluster, repeated=duplicate_keys.rows
            )
            cleaned_df = silver_rows(bronze, rules, cleaned_at, deduplicate)
            draft = silver.draft(cleaned_df, base=base_manifest, clustered=True)
    draft.replace(**notes)
    return draft.count


def rebuild(silver: Table, bronze: DataFrame, rules: Rules, **notes: Any) -> SilverRun:
    """Run a full refresh of Silver from ``bronze``. Does nothing if ``bronze`` is empty."""
    cleaned_at = get_run_timestamp()
    input_rows = bronze.count()
    if not input_rows:
        return SilverRun(cleaned_at)
    deduplicated_rows = replace_requests(silver, bronze, rules, cleaned_at, **notes)
    return _log_run(
        SilverRun(cleaned_at, input_rows, deduplicated_rows, silver.read().count())
    )


def load_new_requests(silver: Table, bronze: DataFrame, rules: Rules) -> SilverRun:
    """Upsert rows created after Silver's high-water mark, always overwriting matching rows.

    This is the cheapest daily load, as it usually rewrites only the latest month partition. It
    misses late-arriving data and updates to older requests, which ``merge_changes`` handles.
    """
    high_water_mark = get_high_water_mark(silver)
    if high_water_mark is not None:
        bronze = bronze.filter(f"created_date > {literal(high_water_mark)}")
    return _upsert(silver, bronze, rules, order=[])


def merge_changes(
    silver: Table, bronze: DataFrame, rules: Rules, **notes: Any
) -> SilverRun:
    """Upsert deliveries of any age, keeping the latest per request across source and target.

    The result matches a full refresh over all data merged so far, regardless of order or batching.
    """
    return _upsert(
        silver,
        bronze,
        rules,
        get_delivery_order_columns(bronze, silver.read()),
        **notes,
    )


def catch_up(silver: Table, bronze: Table, rules: Rules) -> SilverRun:
    """Merge the rows added to Bronze since the last processed Bronze version.

    If Bronze was fully reloaded since then, rebuild Silver, as requests may have been removed.
    """
    processed_version = silver.manifest().notes.get("bronze_version", 0)
    bronze_manifest = bronze.manifest()
    if bronze_manifest.notes.get("reloaded_version", 0) > processed_version:
        return rebuild(
            silver,
            bronze.read(bronze_manifest.version),
            rules,
            bronze_version=bronze_manifest.version,
        )
    changes = bronze.changes_since(processed_version)
    return merge_changes(silver, changes.added, rules, bronze_version=changes.version)


def restate(silver: Table, bronze: DataFrame, rules: Rules) -> SilverRun:
    """Reprocess the Silver requests whose complaint type or status changes under ``rules``.

    Silver does not retain raw values, so each request is compared with its source row in Bronze.
    The comparison reads only IDs, type and status, and only changed requests are upserted.
    """
    silver_df = silver.read()
    id_columns = [
        column
        for column in get_delivery_order_columns(silver_df)
        if column in bronze.columns
    ]
    delivery_key = struct("unique_key", *id_columns)
    codes = struct("complaint_type", "status")
    old_df = silver_df.select(*aliased_exprs(delivery=delivery_key, old=codes))
    new_df = standardize_codes(bronze, rules).select(
        *aliased_exprs(delivery=delivery_key, new=codes)
    )
    with staged(
        old_df.join(new_df, "delivery").filter("old != new").select("delivery")
    ) as stale_keys:
        candidates_df, _ = split_by_bloom_filter(
            bronze, stale_keys.rows.select("delivery.unique_key"), "unique_key"
        )
        keyed_df = candidates_df.select(
            *aliased_exprs(delivery=delivery_key, row=struct("*"))
        )
        reprocess_df = keyed_df.join(stale_keys.rows, "delivery", "left_semi").select(
            "row.*"
        )
        return _upsert(silver, reprocess_df, rules, order=[])


def get_high_water_mark(silver: Table) -> datetime | None:
    """Return the maximum ``created_date`` in Silver, scanning only the latest month partition."""
    partitions = silver.partitions()
    if not partitions:
        return None
    latest_month_df = silver.read().filter(
        partition_filter_sql(MONTH_COLUMNS, {max(partitions)})
    )
    return latest_month_df.selectExpr("max(created_date)").first()[0]


def _upsert(
    silver: Table, bronze: DataFrame, rules: Rules, order: list[str], **notes: Any
) -> SilverRun:
    if not silver.exists():
        return rebuild(silver, bronze, rules, **notes)
    cleaned_at = get_run_timestamp()
    input_rows = bronze.count()
    if not input_rows:
        return SilverRun(cleaned_at)
    result = upsert(
        silver, silver_rows(bronze, rules, cleaned_at), "unique_key", order, **notes
    )
    return _log_run(
        SilverRun(cleaned_at, input_rows, result.offered, silver.read().count())
    )


def _deduplicate_and_cluster(deliveries: DataFrame, repeated: DataFrame) -> DataFrame:
    """Deduplicate the ``repeated`` keys to their latest delivery and cluster all rows by month."""

    def rebalance_by_month(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", _MONTH_START).hint("rebalance", "_month").drop("_month")
        )

    possible_duplicates_df, unique_df = split_by_bloom_filter(
        deliveries, repeated, "unique_key"
    )
    latest_df = latest_deliveries(possible_duplicates_df)
    if _is_clustered_by_month(unique_df):
        requests = rebalance_by_month(latest_df).union(unique_df)
    else:
        requests = rebalance_by_month(latest_df.union(unique_df))
    # The write requires this sort order anyway. Sorting here splits the cleaning code into two
    # generated methods; a single method would be too large for the JVM to JIT-compile.
    return requests.sortWithinPartitions(year("created_date"), month("created_date"))


def _is_clustered_by_month(deliveries: DataFrame) -> bool:
    """Return whether the Spark partitions span few enough months to write without a shuffle."""
    task_months_df = deliveries.selectExpr(
        "spark_partition_id() AS task", _MONTH_START
    ).distinct()
    counts_df = task_months_df.selectExpr(
        "count(*)", "count(DISTINCT task)", "count(DISTINCT _month)"
    )
    num_files, num_tasks, num_months = counts_df.first()
    return num_files <= FILE_SPREAD * (num_tasks + num_months)


def _log_run(run: SilverRun) -> SilverRun:
    log.info("Silver loaded: %s", run)
    return run
