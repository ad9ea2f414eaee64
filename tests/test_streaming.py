"""Tests that streams match the batch definitions regardless of order, batching or crashes."""

import json
import os
import random
import time
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civiclake.dataset import AS_OF
from civiclake.definitions import load_sql_definition
from civiclake.gold.build import summarize_gold
from civiclake.gold.star import StoredGold
from civiclake.schemas import INPUT_TABLES
from civiclake.sources.tables import stream_files
from civiclake.storage.table import Table
from civiclake.streaming import layers, monitor, totals
from tests import odd_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    run_reference_sql,
    delivery,
    collect_dicts,
    record,
    run_sql,
    stopped_before_publishing,
    collect_tuples,
    write_inputs,
)

ROWS = odd_rows.generate_edge_case_tables()


def backdate(path: Path, days: int) -> None:
    os.utime(path, (time.time() - days * 86400,) * 2)


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("odd"), data_root / "sf0.001", False, **ROWS
    )


@pytest.fixture
def arrive(spark, tmp_path):
    """Write rows to a new Parquet file and return a streaming DataFrame over its directory.

    Each file's mtime is a month before the previous one's, simulating a restore from an archive.
    """
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def write_and_stream(rows: list[dict], table_name: str = "service_requests"):
        file_index = len(list(source_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table_name, rows), source_dir / f"{file_index}.parquet"
        )
        backdate(source_dir / f"{file_index}.parquet", days=30 * file_index)
        return stream_files(spark, str(source_dir), INPUT_TABLES[table_name])

    return write_and_stream


@pytest.fixture
def play(arrive):
    """Run a job on three files of randomly ordered rows, failing once just before a commit."""

    def run_with_failure(
        start_query: Callable,
        failing_table: Table,
        table_name: str = "service_requests",
    ) -> None:
        rows = random.Random(6).sample(ROWS[table_name], len(ROWS[table_name]))
        start_query(arrive(rows[0::3], table_name)).awaitTermination()
        with stopped_before_publishing(failing_table):
            start_query(arrive(rows[1::3], table_name)).awaitTermination()
        start_query(arrive(rows[2::3], table_name)).awaitTermination()

    return run_with_failure


def test_each_line_is_loaded_or_quarantined_exactly_once(play, warehouse, data_dir):
    play(
        lambda lines_df: layers.ingest_lines(lines_df, warehouse),
        warehouse.bronze,
        "feed_lines",
    )
    loaded_df = warehouse.bronze.read().selectExpr("line_id", "'loaded' AS outcome")
    outcomes_df = loaded_df.union(
        warehouse.quarantine.read().select("line_id", "outcome")
    )
    expected = run_reference_sql(data_dir, "stream_json_ingest")
    assert collect_tuples(outcomes_df) == sorted(
        (row["line_id"], row["outcome"]) for row in expected
    )
    input_lines = {(row["line_id"], row["payload"]) for row in ROWS["feed_lines"]}
    assert (
        set(collect_tuples(warehouse.quarantine.read(), "line_id", "payload"))
        < input_lines
    )


def test_json_files_stream_into_bronze(warehouse, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for key, age_days in (("a", 0), ("b", 400)):
        # The plain-text line is synthetic test data.
        (feed_dir / f"{key}.json").write_text(
            f"feed resumed\n{json.dumps(record(key))}\n"
        )
        backdate(feed_dir / f"{key}.json", days=age_days)
        layers.ingest_files(str(feed_dir), warehouse).awaitTermination()
    assert collect_tuples(warehouse.bronze.read(), "unique_key", "line_id") == [
        ("a", 2),
        ("b", 2),
    ]
    assert (
        collect_tuples(warehouse.quarantine.read(), "payload")
        == [("feed resumed",)] * 2
    )


def test_streaming_silver_matches_full_refresh(play, warehouse, rules, data_dir):
    play(
        lambda bronze_df: layers.upsert_silver(bronze_df, warehouse, rules),
        warehouse.silver,
    )
    actual_df = warehouse.silver.read().drop("cleaned_at")
    assert_same_rows(
        collect_dicts(actual_df), run_reference_sql(data_dir, "silver_full_refresh")
    )


def test_replayed_records_are_deduplicated_across_batches(play, warehouse):
    table = layers.distinct_deliveries(warehouse)
    play(lambda bronze_df: layers.drop_replays(bronze_df, warehouse), table)
    distinct_keys = {
        (row["row_id"], row["unique_key"]) for row in ROWS["service_requests"]
    }
    assert collect_tuples(table.read(), "row_id", "unique_key") == sorted(distinct_keys)


def test_daily_counts_reflect_corrections(play, warehouse, rules, data_dir):
    agg_spec = totals.daily_category_counts(rules)
    table = warehouse.live(agg_spec.name)
    play(
        lambda bronze_df: totals.maintain_totals(bronze_df, warehouse, rules, agg_spec),
        table,
    )
    assert_same_rows(
        collect_dicts(table.read()),
        run_reference_sql(data_dir, "stream_daily_category_counts"),
    )


def test_scorecard_retracts_superseded_versions(play, warehouse, rules, data_dir):
    agg_spec = totals.agency_scorecard(AS_OF)
    table = warehouse.live(agg_spec.name)
    play(
        lambda bronze_df: totals.maintain_totals(bronze_df, warehouse, rules, agg_spec),
        table,
    )
    actual_df = table.read().drop("total_seconds")
    assert_same_rows(
        collect_dicts(actual_df), run_reference_sql(data_dir, "stream_agency_scorecard")
    )


def test_scorecard_is_recomputed_when_as_of_advances(arrive, warehouse, rules):
    for key, created_date, as_of in (
        ("a", "2024-01-01", "2024-04-01"),
        ("b", "2024-02-01", "2024-06-01"),
    ):
        bronze_df = arrive(
            [delivery(key, created_date=created_date, due_date="2024-05-01")]
        )
        agg_spec = totals.agency_scorecard(at(as_of))
        totals.maintain_totals(bronze_df, warehouse, rules, agg_spec).awaitTermination()
    assert collect_tuples(warehouse.live(agg_spec.name).read(), "overdue_requests") == [
        (2,)
    ]


def test_monitor_counts_each_row_exactly_once(play, warehouse, data_dir):
    table = warehouse.live(monitor.LOAD_QUALITY)
    play(lambda bronze_df: monitor.monitor_quality(bronze_df, warehouse), table)
    assert_same_rows(
        collect_dicts(table.read()),
        run_reference_sql(data_dir, "stream_quality_monitor"),
    )


def test_feed_to_gold_recovers_from_failure_between_layers(
    warehouse, rules, play, data_dir
):
    def start_query(lines_df):
        return layers.feed_to_gold(lines_df, warehouse, rules, AS_OF)

    play(start_query, warehouse.silver, "feed_lines")
    expected = run_sql(
        data_dir,
        load_sql_definition("gold_summary", deliveries="deliveries_from_lines"),
    )
    assert_same_rows(
        collect_dicts(summarize_gold(StoredGold.read(warehouse))), expected
    )
    line_count = warehouse.bronze.read().count() + warehouse.quarantine.read().count()
    assert line_count == len({line["line_id"] for line in ROWS["feed_lines"]})
