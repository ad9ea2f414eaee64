"""Collapse consecutive equal states per key into runs (gaps and islands), with skew handling."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from civiclake.functions.sql import aliased_exprs
from civiclake.storage.scratch import materialize

ROWS_PER_TASK = 250_000

# Maximum number of range partitions. Past this limit, partitions grow in size instead.
MAX_CHUNKS = 50_000


def collapse_runs(
    df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Order each key's rows by ``position`` and merge consecutive rows with the same ``state``.

    Both columns are structs. Rows with the same key and position are duplicates and count once.
    The result contains the key, a one-based ``run_no``, ``state``, ``length``, ``start`` (the run's
    first position) and ``next_start``, which is null for a key's last run.

    Each non-skewed key is processed in one window partition. Keys with more than ``rows_per_task``
    rows are range-partitioned by position, collapsed in parallel and merged at chunk boundaries.
    """
    key_counts_df = df.groupBy(key).agg(*aliased_exprs(size="count(*)"))
    skewed_keys = materialize(
        key_counts_df.filter(f"size > {rows_per_task}"), total="sum(size)"
    )
    if not skewed_keys.count:
        return _collapse_within_groups(df, key)
    num_partitions = min(ceil(skewed_keys.metrics["total"] / rows_per_task), MAX_CHUNKS)
    chunked_df = (
        df.join(skewed_keys.rows, key, "left_semi")
        .distinct()
        .repartitionByRange(num_partitions, key, "position")
        .withColumn("chunk", spark_partition_id())
    )
    # Range boundaries are nondeterministic, so materialize the runs before reading them twice.
    chunk_runs_df = materialize(_collapse_within_groups(chunked_df, key, "chunk")).rows
    non_skewed_runs_df = _collapse_within_groups(
        df.join(skewed_keys.rows, key, "left_anti"), key
    )
    return non_skewed_runs_df.unionByName(_merge_boundary_runs(chunk_runs_df, key))


def _collapse_within_groups(df: DataFrame, *keys: str) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    window = f"OVER ({partition_clause} ORDER BY position)"
    return (
        df.select(
            "*",
            *aliased_exprs(
                place=f"dense_rank() {window}", repeats=f"state <=> lag(state) {window}"
            ),
        )
        .select("*", *aliased_exprs(places=f"max(place) OVER ({partition_clause})"))
        .filter("NOT repeats")
        .select(
            *keys,
            "state",
            *aliased_exprs(
                run_no=f"bigint(row_number() {window})",
                length=f"bigint(coalesce(lead(place) {window}, places + 1) - place)",
                start="position",
                next_start=f"lead(position) {window}",
            ),
        )
    )


def _merge_boundary_runs(chunk_runs_df: DataFrame, key: str) -> DataFrame:
    window = f"OVER (PARTITION BY {key} ORDER BY chunk)"
    chunk_offsets_df = (
        chunk_runs_df.groupBy(key, "chunk")
        .agg(
            *aliased_exprs(
                runs="count(*)",
                start="min(start)",
                opening="min_by(state, run_no)",
                closing="max_by(state, run_no)",
            )
        )
        .select(
            "*", *aliased_exprs(continues=f"int(opening <=> lag(closing) {window})")
        )
        .select(
            key,
            "chunk",
            *aliased_exprs(
                earlier_runs=f"sum(runs - continues) {window} - runs",
                next_chunk_start=f"lead(start) {window}",
            ),
        )
    )
    runs_with_offsets_df = chunk_runs_df.join(
        materialize(chunk_offsets_df).rows, [key, "chunk"]
    )
    global_run_no = aliased_exprs(run_no="earlier_runs + run_no")
    is_interior = "run_no > 1 AND next_start IS NOT NULL"
    boundary_runs_df = (
        runs_with_offsets_df.filter(f"NOT ({is_interior})")
        .groupBy(key, "state", *global_run_no)
        .agg(
            *aliased_exprs(
                length="sum(length)",
                start="min(start)",
                next_start="max_by(coalesce(next_start, next_chunk_start), chunk)",
            )
        )
    )
    interior_runs_df = runs_with_offsets_df.filter(is_interior).select(
        key, "state", *global_run_no, "length", "start", "next_start"
    )
    return interior_runs_df.unionByName(boundary_runs_df)
