"""Parse raw records from landed API pages and feed lines.

Both record parsers return the delivery IDs, ``loaded_at``, a ``record`` struct of string fields,
``is_malformed``, and a ``payload`` holding the raw line or malformed page.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from civiclake.functions.parsing import json_value
from civiclake.functions.sql import aliased_exprs
from civiclake.schemas import SOURCE_FIELDS

PAGE_ID_COLUMNS = ("page_id", "record_no")
LINE_ID_COLUMNS = ("line_id", "file_name")


def parse_page_records(
    pages: DataFrame, selected_fields: Collection[str] = ()
) -> DataFrame:
    """Deduplicate pages and explode them into one row per record, numbered from 1.

    A page that is empty, or is not exactly one JSON array of objects, produces a single row with
    ``record_no`` 0 and a null record. ``copies`` counts how often the page was stored. Audits can
    parse just ``selected_fields``, which is faster but may reformat unquoted numbers.
    """
    deduplicated_df = pages.groupBy("page_id").agg(
        *aliased_exprs(
            loaded_at="first(fetched_at)", body="first(body)", copies="count(*)"
        )
    )
    page_schema = f"array<{_record_type(selected_fields or SOURCE_FIELDS)}>"
    records = json_value(
        "body", page_schema, verbatim=() if selected_fields else SOURCE_FIELDS
    )
    is_malformed = (
        "coalesce(exists(records, record -> record IS NULL), true) AS is_malformed"
    )
    page_columns = ("page_id", "loaded_at", "copies", "is_malformed")
    return (
        deduplicated_df.withColumn("records", records)
        .selectExpr("*", is_malformed)
        .selectExpr(
            *page_columns,
            "if(is_malformed, body, NULL) AS payload",
            "posexplode_outer(if(is_malformed, NULL, records)) AS (place, record)",
        )
        .selectExpr(
            *page_columns, "coalesce(place + 1, 0) AS record_no", "record", "payload"
        )
    )


def parse_line_records(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse lines. ``record`` is null unless a line is exactly one JSON object."""
    record = json_value("payload", _record_type(SOURCE_FIELDS), verbatim=SOURCE_FIELDS)
    parsed_df = _deduplicate_lines(lines).withColumn("record", record)
    return parsed_df.selectExpr("*", "record IS NULL AS is_malformed")


def parse_line_fields(lines: DataFrame, verbatim: Collection[str] = ()) -> DataFrame:
    """Deduplicate lines and parse all top-level fields, declared or not, into a ``fields`` map.

    Nested values remain JSON strings. If an object has duplicate keys, the last value is kept.
    """
    deduplicated_map_sql = """if(
        size(array_distinct(map_keys(found))) = size(found),
        found,
        map_from_entries(filter(
            reverse(map_entries(found)),
            (entry, place) -> array_position(reverse(map_keys(found)), entry.key) = place + 1)))"""
    parsed_map = json_value("payload", "map<string, string>", verbatim)
    parsed_df = _deduplicate_lines(lines).withColumn("found", parsed_map)
    return parsed_df.selectExpr("*", f"{deduplicated_map_sql} AS fields").drop("found")


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *LINE_ID_COLUMNS, "landed_at AS loaded_at", "payload"
    ).dropDuplicates(LINE_ID_COLUMNS)


def _record_type(fields: Collection[str]) -> str:
    return f"struct<{', '.join(f'{name}: string' for name in fields)}>"
