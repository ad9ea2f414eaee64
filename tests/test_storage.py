"""Tests for atomic table writes, upserts and temporary staging storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from civiclake.operators.merge import UpsertResult, unseen, upsert
from civiclake.session import create_small_df
from civiclake.storage.scratch import get_checkpoint_dir, staged
from civiclake.storage.table import MissingTableError, Table
from tests.support import stopped_before_publishing, collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, values, "key string, version int, part int"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), ["part"])


def test_reading_missing_table_requires_declared_schema(spark, table, tmp_path):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()
    assert Table(spark, str(tmp_path / "other"), schema="a int").read().collect() == []


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows(("a", 1, 1)), cursor="x")
    snapshot_df = table.read()
    table.replace(rows())
    assert collect_tuples(snapshot_df) == collect_tuples(table.read(1)) == [("a", 1, 1)]
    assert collect_tuples(table.read()) == [] and table.manifest().notes == {}


def test_md5_keys_compress_to_near_digest_size(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS key"))
    (file_uri,) = table.read().inputFiles()
    column_metadata = pq.read_metadata(urlparse(file_uri).path).row_group(0).column(0)
    assert column_metadata.total_compressed_size < 22 * column_metadata.num_values


def test_failed_write_preserves_existing_rows(table, rows):
    table.replace(rows(("a", 1, 1)))
    with pytest.raises(Exception, match="broken row"):
        table.replace(table.read().filter("raise_error('broken row') IS NULL"))
    assert collect_tuples(table.read()) == [("a", 1, 1)]


def test_concurrent_commit_is_rejected(table, rows):
    stale_draft = table.draft(rows(("a", 1, 1)))
    table.append(rows(("b", 1, 1)))
    with pytest.raises(FileExistsError):
        stale_draft.append()
    assert collect_tuples(table.read()) == [("b", 1, 1)]


def test_append_allows_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows(("a", 1, 1)), first=1)
    table.append(rows(("b", 1, 1)).selectExpr("*", "'new' AS extra"), second=2)
    assert collect_tuples(table.read()) == [("a", 1, 1, None), ("b", 1, 1, "new")]
    assert table.manifest().notes == {"first": 1, "second": 2}
    with pytest.raises(TypeError, match="version"):
        table.append(rows(("c", 1, 1)).selectExpr("key", "'one' AS version", "part"))


def test_compaction_preserves_rows_and_metadata(table, rows):
    for key in "abc":
        table.append(rows((key, 1, 1)), cursor=key)
    table.compact()
    assert len(table.read().inputFiles()) == 1 and table.manifest().notes == {
        "cursor": "c"
    }
    assert collect_tuples(table.read()) == collect_tuples(table.read(3))


def test_upsert_moves_rows_and_rewrites_only_partitions_with_removed_rows(table, rows):
    upsert(table, rows(("a", 1, 1), ("b", 1, 2), ("c", 1, 3)), "key")
    result = upsert(table, rows(("b", 0, 3), ("d", 1, 4)), "key")
    assert result == UpsertResult(inserted=1, updated=1)
    assert collect_tuples(table.read()) == [
        ("a", 1, 1),
        ("b", 0, 3),
        ("c", 1, 3),
        ("d", 1, 4),
    ]
    assert table.changed_partitions(1, 2) == {(2,), (3,), (4,)}
    assert table.partitions() == {(1,), (3,), (4,)}
    assert [Path(path).name for path in table.unused_paths(2)] == ["part=2"]
    assert table.unused_paths(1) == []


def test_single_row_upsert_rewrites_only_affected_file(table, rows):
    initial_df = rows(*[(f"key-{i}", 1, 1) for i in range(40)])
    table.draft(initial_df.repartitionByRange(4, "key"), clustered=True).replace()
    initial_files = set(table.read().inputFiles())
    change_log = []

    def record_changes(changes):
        change_log.append(
            (
                changes.version,
                collect_tuples(changes.removed),
                collect_tuples(changes.added),
            )
        )

    upsert(table, rows(("key-7", 2, 1)), "key", on_change=record_changes)
    assert change_log == [(2, [("key-7", 1, 1)], [("key-7", 2, 1)])]
    assert (
        len(initial_files & set(table.read().inputFiles())) == 3
        and len(table.unused_paths(2)) == 1
    )
    upsert(table, rows(("key-0", 2, 1)), "key")
    assert collect_tuples(table.read().groupBy("version").count()) == [(1, 38), (2, 2)]
    for version, rewritten_count in ((1, 20), (2, 10)):
        changes = table.changes_since(version)
        assert changes.removed.count() == changes.added.count() == rewritten_count


def test_new_table_instance_resolves_latest_version(spark, table, rows):
    table.replace(rows(("a", 1, 1)))
    for version in range(2, 20):
        table.annotate(last=version)
        assert Table(spark, table.path).manifest().notes == {"last": version}
    assert collect_tuples(table.read()) == [("a", 1, 1)]


def test_ordered_upsert_ignores_older_and_equal_versions(table, rows):
    table.replace(rows(("a", 2, 1), ("b", 2, 1), ("c", None, 1), ("d", 2, 1)))
    batch_df = rows(("a", 1, 2), ("b", 2, 2), ("c", 0, 3), ("d", None, 2))
    assert upsert(table, batch_df, "key", ["version"]) == UpsertResult(
        updated=1, ignored=3
    )
    assert upsert(table, batch_df, "key", ["version"]) == UpsertResult(ignored=4)
    assert upsert(table, rows(), "key", ["version"]) == UpsertResult()
    assert collect_tuples(table.read()) == [
        ("a", 2, 1),
        ("b", 2, 1),
        ("c", 0, 3),
        ("d", 2, 1),
    ]
    assert table.manifest().version == 2


def test_interrupted_upsert_preserves_data_and_can_be_retried(table, rows):
    table.replace(rows(("a", 1, 1), ("b", 1, 1)))
    with stopped_before_publishing(table):
        upsert(table, rows(("a", 2, 2)), "key")
    assert collect_tuples(table.read()) == [("a", 1, 1), ("b", 1, 1)]
    upsert(table, rows(("a", 2, 2)), "key")
    assert collect_tuples(table.read()) == [("a", 2, 2), ("b", 1, 1)]


def test_unseen_compares_full_composite_key(table, rows):
    table.replace(rows(("a", 1, 1), ("c", 1, 1)))
    new_df = unseen(
        table, rows(("a", 1, 5), ("a", 2, 5), ("b", 1, 5)), ["key", "version"]
    )
    assert collect_tuples(new_df) == [("a", 2, 5), ("b", 1, 5)]


def test_staging_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    with staged(rows(("a", 4, 1)), top="max(version)") as staged_data:
        file_path = Path(urlparse(staged_data.rows.inputFiles()[0]).path)
        assert (staged_data.count, staged_data.metrics) == (1, {"top": 4})
        assert (
            file_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and file_path.exists()
        )
    assert not file_path.exists()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
