"""Test data builders and assertion helpers. All rows here are synthetic."""

import json
import math
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from civiclake.definitions import load_sql_definition
from civiclake.schemas import INPUT_TABLES, to_ddl
from civiclake.storage.table import Table

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_row_ids = count(1)

at = datetime.fromisoformat


def delivery(key: str, **fields) -> dict:
    """Build a Bronze row with default values and a unique row ID."""
    return {
        "row_id": next(_row_ids),
        "unique_key": key,
        "created_date": "2024-03-04 10:00",
        "loaded_at": "2024-06-01 06:00",
        "agency": "DOT",
        "complaint_type": "Pothole",
        "borough": "Queens",
        "status": "Open",
    } | fields


def record(key: str, created: str = "2024-03-04T10:00:00", **fields) -> dict:
    """Build a source record with default values."""
    defaults = {
        "agency": "DOT",
        "complaint_type": "Pothole",
        "borough": "Queens",
        "status": "Open",
    }
    return {"unique_key": key, "created_date": created} | defaults | fields


def page(
    page_id: int, body: list | str | None, fetched_at: str = "2025-12-24 06:00"
) -> dict:
    """Build an ``api_pages`` row from a list of records or raw text."""
    text = json.dumps(body) if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "fetched_at": fetched_at,
        "page_offset": 0,
        "body": text,
    }


def make_feed_line(
    line_id: int, payload: dict | str | None, landed_at: str = "2025-11-02 06:00"
) -> dict:
    """Build a ``feed_lines`` row from a record or raw text."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "line_id": line_id,
        "file_name": "feed.json",
        "landed_at": landed_at,
        "payload": text,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Timestamps may be ISO strings."""
    rows, columns = list(rows), {}
    for column, data_type in INPUT_TABLES[table_name].items():
        values = [row.get(column) for row in rows]
        if data_type == "timestamp_ntz":
            values = [
                at(value) if isinstance(value, str) else value for value in values
            ]
        columns[column] = pa.array(values, ARROW_TYPES[data_type])
    return pa.table(columns)


def make_input_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "service_requests"
) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(INPUT_TABLES[table_name])
    )


def write_inputs(
    folder: Path, base: Path, keep_base_rows: bool, **rows_by_table: Iterable[dict]
) -> str:
    """Copy the input tables from ``base``, appending to or overwriting the named tables."""
    for name in INPUT_TABLES:
        table = pq.read_table(base / f"{name}.parquet")
        if name in rows_by_table:
            new_rows = make_arrow_table(name, rows_by_table[name])
            table = (
                pa.concat_tables([table.cast(new_rows.schema), new_rows])
                if keep_base_rows
                else new_rows
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir: str | Path, statement: str) -> list[dict]:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_reference_sql(data_dir: str | Path, name: str) -> list[dict]:
    """Run the named SQL definition in DuckDB and return its rows."""
    return run_sql(data_dir, load_sql_definition(name))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries."""
    return [row.asDict() for row in df.collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect some or all columns as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.select(*columns or ["*"]).collect()), key=_null_safe_sort_key
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that values and types match, ignoring row order, with a small float tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(expected[0]), set(actual[0]) ^ set(expected[0])
    columns = list(actual[0])
    sorted_results = [
        sorted(([row[c] for c in columns] for row in rows), key=_null_safe_sort_key)
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        for column, value, expected_value in zip(
            columns, actual_row, expected_row, strict=True
        ):
            assert _values_match(
                value, expected_value
            ), f"{column} is {value!r} instead of {expected_value!r} in {actual_row}"


def reference_components(edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of an undirected edge list."""
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return list(
        {id(component): component for component in components.values()}.values()
    )


@contextmanager
def running(
    spark: SparkSession, queries: dict, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run queries in a thread pool, since each spends most of its time waiting on small jobs."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(lambda query=query: collect_dicts(query(spark, data_dir)))
            for name, query in queries.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopped_before_publishing(table: Table) -> Iterator[None]:
    """Inject a failure just before ``table`` publishes a version and expect the block to raise."""
    original_publish = Table._publish

    def failing_publish(self, manifest):
        if self.path == table.path:
            raise OSError("stopped by the test")
        original_publish(self, manifest)

    with patch.object(Table, "_publish", failing_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _null_safe_sort_key(row: Iterable) -> list:
    return [(value is not None, value) for value in row]


def _values_match(actual, expected) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-14)
    return actual == expected


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run a query and count the shuffle records written by exchanges that include ``column``."""

    def count_in_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        total = sum(count_in_subtree(children.apply(i)) for i in range(children.size()))
        if name == "Exchange" and f"{column}:" in node.schema().catalogString():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffled_by_writes(column: str) -> Iterator[list[int]]:
    """Record ``count_shuffled_rows`` for each Parquet write of ``column`` within the block."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if column in writer._df.columns:
            counts.append(count_shuffled_rows(writer._df, column))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        yield counts
