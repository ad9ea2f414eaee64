"""Idempotent, key-based merge operations on stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from civiclake.operators.sieve import split_by_bloom_filter
from civiclake.storage.scratch import MaterializedResult, staged
from civiclake.storage.table import Changes, Table

# Broadcast up to this many changed keys directly; above that, use a Bloom filter.
FEW_KEYS = 100_000


@dataclass(frozen=True)
class UpsertResult:
    """Counts of source rows inserted, applied as updates, or ignored in favour of a stored row."""

    inserted: int = 0
    updated: int = 0
    ignored: int = 0

    @property
    def offered(self) -> int:
        """The total number of source rows."""
        return self.inserted + self.updated + self.ignored


def upsert(
    table: Table,
    source_df: DataFrame,
    key: str,
    order: Sequence[str] = (),
    on_change: Callable[[Changes], None] | None = None,
    **metadata: Any,
) -> UpsertResult:
    """Upsert ``source_df``, which has one row per ``key``, into a partitioned table.

    With ``order``, a row replaces the stored one only if it is greater in those columns (nulls
    lowest). Only files containing replaced rows are rewritten. Finding them scans just the key and
    order columns, and skips files outside the source key range. After a change to an existing
    table, ``on_change`` is called with exactly the rows that were removed and added.
    """
    base = table.manifest()
    if not base.version:
        draft = table.draft(source_df, base=base)
        if draft.count:
            draft.replace(**metadata)
        return UpsertResult(inserted=draft.count)

    with staged(source_df, low=f"min({key})", high=f"max({key})") as batch:
        if not batch.count:
            return UpsertResult()
        old_version_sql = (
            f"{_version_struct_sql(table.read(base.version), order)} AS old"
        )
        in_range = col(key).between(batch.metrics["low"], batch.metrics["high"])
        candidates_df = table.read_with_files(
            base.version, key, old_version_sql
        ).filter(in_range)
        keys_df = _find_keys_to_upsert(candidates_df, batch.rows, key, order)
        with staged(
            keys_df, updated="count(file)", files="collect_set(file)"
        ) as upsert_keys:
            if upsert_keys.count:
                files = set(upsert_keys.metrics["files"])
                affected_df = table.read_files(base.version, files)
                upserts_df = batch.rows.join(upsert_keys.rows, key, "left_semi")
                merged_df = _apply_upserts(
                    affected_df, upserts_df, upsert_keys, key, table.partition_by
                )
                table.draft(merged_df, base=base, clustered=True).replace_files(
                    files, **metadata
                )
                if on_change:
                    replaced_df = affected_df.join(upsert_keys.rows, key, "left_semi")
                    on_change(Changes(base.version + 1, replaced_df, upserts_df))
    updated_count = upsert_keys.metrics["updated"]
    return UpsertResult(
        upsert_keys.count - updated_count,
        updated_count,
        batch.count - upsert_keys.count,
    )


def unseen(table: Table, source_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose ``key`` is not yet in the table. Key columns must be non-null.

    ``source_df`` is read twice, because its key ranges are used to skip files in the table scan.
    """
    if not table.exists():
        return source_df
    stored = table.read()
    if not set(key) <= set(stored.columns):
        return source_df
    ranges = source_df.selectExpr(
        *(f"array(min({column}), max({column}))" for column in key)
    ).first()
    for column, (low, high) in zip(key, ranges, strict=True):
        stored = stored.filter(col(column).between(low, high))
    return source_df.join(stored.select(*key), list(key), "left_anti")


def partition_filter_sql(
    columns: Sequence[str], partitions: set[tuple[int, ...]]
) -> str:
    """Build a SQL predicate for the given partition values, enabling partition pruning."""
    in_list = ", ".join(
        f"array({', '.join(map(str, values))})" for values in sorted(partitions)
    )
    return f"(array({', '.join(columns)}) IN ({in_list}))" if partitions else "false"


def _find_keys_to_upsert(
    stored: DataFrame, source_df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the keys to upsert, each with the ``file`` of the row it replaces, if any."""
    source_keys_df = source_df.selectExpr(
        key, f"{_version_struct_sql(source_df, order)} AS new"
    )
    # The semi join lets Spark broadcast a small batch, which avoids shuffling the stored keys.
    matched_df = stored.join(source_keys_df, key, "semi")
    should_upsert = "file IS NULL OR new > old" if order else "true"
    return (
        source_keys_df.join(matched_df, key, "left")
        .filter(should_upsert)
        .select(key, "file")
    )


def _apply_upserts(
    stored: DataFrame,
    upserts_df: DataFrame,
    upsert_keys: MaterializedResult,
    key: str,
    partition_by: Sequence[str],
) -> DataFrame:
    """Merge ``upserts_df`` into ``stored`` by key, leaving most stored rows unshuffled."""
    keys_df = upsert_keys.rows.select(key)
    if upsert_keys.count <= FEW_KEYS:
        unchanged_df = stored.join(broadcast(keys_df), key, "left_anti")
    else:
        candidates_df, unchanged_df = split_by_bloom_filter(stored, keys_df, key)
        false_positives_df = candidates_df.join(keys_df, key, "left_anti")
        upserts_df = false_positives_df.unionByName(
            upserts_df, allowMissingColumns=True
        )
    return unchanged_df.unionByName(
        upserts_df.hint("rebalance", *partition_by), allowMissingColumns=True
    )


def _version_struct_sql(df: DataFrame, order: Sequence[str]) -> str:
    fields = [name if name in df.columns else f"NULL AS {name}" for name in order]
    return f"struct({', '.join(fields)})"
