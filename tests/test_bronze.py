"""Tests for Bronze ingestion. The malformed pages and lines are synthetic test data."""

import json

import pyarrow.parquet as pq
import pytest

from civiclake.bronze.drift import (
    resolve_column_names,
    load_lines_with_schema_evolution,
)
from civiclake.bronze.load import BronzeLoadResult, cursor, load_lines, load_pages
from civiclake.silver.load import catch_up
from civiclake.sources.feed_files import read_feed_files
from civiclake.storage.table import MissingTableError
from tests.support import (
    make_arrow_table,
    at,
    delivery,
    make_input_df,
    make_feed_line,
    page,
    record,
    stopped_before_publishing,
    collect_tuples,
)


@pytest.fixture
def pages(spark):
    return lambda *rows: make_input_df(spark, rows, "api_pages")


def keys(warehouse) -> list[str]:
    return [key for (key,) in collect_tuples(warehouse.bronze.read(), "unique_key")]


def test_invalid_records_are_quarantined_once_with_reason(warehouse, pages):
    records = [record("a"), record(None), record("b", None), record("c", "soon")]
    pages_df = pages(
        page(1, [*records, record("old", "2019-01-01")]), page(2, "[{"), page(3, [])
    )
    assert load_pages(warehouse, pages_df) == BronzeLoadResult(
        1, 4, at("2024-03-04 10:00")
    )
    assert load_pages(warehouse, pages_df) == BronzeLoadResult(
        0, 0, at("2024-03-04 10:00")
    )
    quarantined = collect_tuples(
        warehouse.quarantine.read(), "page_id", "record_no", "reason", "payload"
    )
    assert [row[:3] for row in quarantined] == [
        (1, 2, "no unique_key"),
        (1, 3, "no created_date"),
        (1, 4, "unreadable created_date"),
        (2, 0, "not the expected JSON"),
    ]
    assert json.loads(quarantined[2][3]) == records[3] and quarantined[3][3] == "[{"


def test_cursor_has_one_hour_lookback_and_advances_only_on_commit(
    warehouse, pages, tmp_path
):
    pq.write_table(
        make_arrow_table("service_requests", [delivery("a")]), tmp_path / "old.parquet"
    )
    warehouse.bronze.adopt(str(tmp_path / "old.parquet"))
    times = {
        "a": "2024-03-04T09:00:00",
        "missed": "2024-03-04T08:59:59",
        "new": "2024-03-05",
    }
    pages_df = pages(*[page(1, [record(*entry) for entry in times.items()])] * 2)
    with stopped_before_publishing(warehouse.bronze):
        load_pages(warehouse, pages_df)
    assert cursor(warehouse.bronze) == at("2024-03-04 10:00")
    for _ in range(2):
        load_pages(warehouse, pages_df)
        assert keys(warehouse) == ["a", "a", "new"]
        assert cursor(warehouse.bronze) == at("2024-03-05")


def test_full_refresh_resets_cursor_only_on_success(warehouse, pages):
    load_pages(warehouse, pages(page(1, [record("late", "2025-01-01")])))
    history_df = pages(page(2, [record("early", "2020-01-01")]))
    with stopped_before_publishing(warehouse.bronze):
        load_pages(warehouse, history_df, full_refresh=True)
    with pytest.raises(MissingTableError):
        load_pages(warehouse, full_refresh=True)
    assert keys(warehouse) == ["late"]
    assert load_pages(warehouse, history_df, full_refresh=True).cursor == at(
        "2020-01-01"
    )
    assert keys(warehouse) == ["early"]


def test_unquoted_json_numbers_are_read_as_raw_text(warehouse, pages):
    body = r"""[{"unique_key": 1e3, "created_date": "2024-01-01", "bbl" : 200000170001.0,
                 "city": -0, "landmark": "\"bbl\": 1.50", "latitude": 40.50,
                 "police_precinct": 7.0}]"""
    load_pages(warehouse, pages(page(1, body)))
    columns = ("unique_key", "bbl", "city", "landmark", "latitude", "police_precinct")
    expected = ("1e3", "200000170001.0", "-0", '"bbl": 1.50', 40.5, None)
    assert collect_tuples(warehouse.bronze.read(), *columns) == [expected]


def test_max_rows_loads_earliest_records_from_start_date(warehouse, pages):
    pages_df = pages(
        page(2, [record("tie", "2021-02-02"), record("first", "2021-01-01")]),
        page(1, [record("before", "2020-12-31"), record("second", "2021-02-02")]),
    )
    load_pages(warehouse, pages_df, start=at("2021-01-01"), max_rows=2)
    assert keys(warehouse) == ["first", "second"]


def test_schema_evolution_adds_all_new_fields(spark, warehouse):
    load_lines(
        warehouse,
        make_input_df(
            spark, [make_feed_line(1, record("old", desk="ignored"))], "feed_lines"
        ),
    )
    drifted = record(
        "new", desk=7, Status="shadow", pin={"at": [1]}, council_district="3"
    )
    duplicate_key_json = json.dumps(drifted)[:-1] + ', "desk": "last", "rare": "kept"}'
    lines_df = make_input_df(
        spark,
        [make_feed_line(2, drifted), make_feed_line(3, duplicate_key_json)],
        "feed_lines",
    )
    inventory_df = load_lines_with_schema_evolution(warehouse, lines_df)

    assert collect_tuples(
        inventory_df.filter("NOT is_declared"), "field_name", "records", "is_nested"
    ) == [
        ("Status", 2, False),
        ("desk", 2, False),
        ("pin", 2, True),
        ("rare", 1, False),
    ]
    renamed_status = resolve_column_names(["Status"])["Status"]
    columns = (
        "line_id",
        "status",
        renamed_status,
        "desk",
        "pin",
        "council_district",
        "rare",
    )
    assert collect_tuples(warehouse.bronze.read(), *columns) == [
        (1, "Open", None, None, None, None, None),
        (2, "Open", "shadow", "7", '{"at":[1]}', 3, None),
        (3, "Open", "shadow", "last", '{"at":[1]}', 3, "kept"),
    ]


def test_schema_evolution_handles_hundreds_of_new_fields(spark, warehouse):
    extra_fields = {f"extra_{i}": str(i) for i in range(299)}
    batches = [{"zeta": "first"}, extra_fields | {"zeta": "second"}]
    for i, fields in enumerate(batches):
        lines_df = make_input_df(
            spark, [make_feed_line(i, record(str(i), **fields))], "feed_lines"
        )
        load_lines_with_schema_evolution(warehouse, lines_df)
    bronze_df = warehouse.bronze.read()
    assert len(bronze_df.columns) == 42 + 300
    assert collect_tuples(bronze_df, "zeta", *extra_fields) == [
        ("first", *[None] * 299),
        ("second", *extra_fields.values()),
    ]


def test_field_names_are_preserved_in_silver_unless_they_collide(
    spark, warehouse, rules
):
    names = [
        "reason",
        "outcome",
        "payload",
        "fields",
        "extra",
        "file",
        "Ward",
        "a.b `c`",
    ]
    for i, fields in enumerate([names, ["ward", "write"], names]):
        payload = record(str(i % 2), **{name: name for name in fields})
        load_lines_with_schema_evolution(
            warehouse, make_input_df(spark, [make_feed_line(i, payload)], "feed_lines")
        )
        catch_up(warehouse.silver, warehouse.bronze, rules)
    first, second = warehouse.silver.read().orderBy("unique_key").collect()
    assert [first[name] for name in names] == names and second["Ward"] is None
    renamed = resolve_column_names(["ward", "write"], stored=["Ward"])
    assert all(column != name == second[column] for name, column in renamed.items())


def test_json_envelope_injection_is_rejected_as_malformed(spark, warehouse, pages):
    valid_json = json.dumps(record("a"))
    suffixes = [
        '],"x":[1',
        '],"complete":true} garbage',
        f'],"found":[{valid_json}',
        f",{valid_json}]}}",
    ]
    lines = [
        make_feed_line(i, valid_json + suffix) for i, suffix in enumerate(suffixes)
    ]
    assert load_lines(
        warehouse, make_input_df(spark, lines, "feed_lines")
    ) == BronzeLoadResult(0, 4, None)
    malformed_pages = [
        page(i, f"[{valid_json}]{suffix}") for i, suffix in enumerate(suffixes)
    ]
    assert load_pages(warehouse, pages(*malformed_pages)) == BronzeLoadResult(
        0, 4, None
    )


def test_preserves_nested_numbers_and_handles_long_exponents(warehouse, pages):
    body = """[{"unique_key": "a", "created_date": "2024-01-01", "landmark": {"latitude":1.50},
                "latitude": "4.07e001", "longitude": "1e999"}]"""
    load_pages(warehouse, pages(page(1, body)))
    actual = collect_tuples(
        warehouse.bronze.read(), "landmark", "latitude", "longitude"
    )
    assert actual == [('{"latitude":1.50}', 40.7, None)]


def test_silver_resyncs_after_bronze_full_refresh(warehouse, pages, rules):
    load_pages(warehouse, pages(page(1, [record("a")])))
    catch_up(warehouse.silver, warehouse.bronze, rules)
    load_pages(warehouse, pages(page(1, [record("y")])), full_refresh=True)
    load_pages(warehouse, pages(page(2, [record("z")])))
    catch_up(warehouse.silver, warehouse.bronze, rules)
    assert collect_tuples(warehouse.silver.read(), "unique_key") == [("y",), ("z",)]


def test_line_numbers_are_independent_of_input_partitioning(spark, tmp_path):
    for name in ("one.json", "two.json"):
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(1, 501)))
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    for session in (spark, small_partition_session):
        lines = collect_tuples(
            read_feed_files(session, str(tmp_path)), "line_id", "payload"
        )
        assert lines == [(i, str(i)) for i in range(1, 501) for _ in range(2)]
