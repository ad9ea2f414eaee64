"""Detect schema drift in the source and load new fields into Bronze instead of dropping them."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from civiclake.bronze.load import store_records
from civiclake.bronze.records import parse_records
from civiclake.functions.sql import literal, aliased_exprs, sql_in
from civiclake.schemas import DELIVERY_ORDER, SILVER_SCHEMA, SOURCE_FIELDS
from civiclake.session import create_small_df
from civiclake.sources.landed import LINE_ID_COLUMNS, parse_line_fields
from civiclake.storage.scratch import materialize
from civiclake.storage.warehouse import Warehouse

# Bronze and Silver column names, plus internal names used during writes and cleaning.
RESERVED_NAMES = {
    *SILVER_SCHEMA,
    *DELIVERY_ORDER,
    *LINE_ID_COLUMNS,
    "",
    "write",
    "_metadata",
    "_place",
    "_value",
    "_result",
}


def build_field_inventory(lines_df: DataFrame) -> DataFrame:
    """Profile each declared or observed field: non-null count, first/last seen and nested flag."""
    # Only check the type of values that start like an object or array, as they may be strings.
    type_expr = (
        "schema_of_variant(from_json(payload, 'map<string, variant>')[field_name])"
    )
    is_nested = f"left(value, 1) IN ('{{', '[') AND NOT {type_expr} <=> 'STRING'"
    observed_df = (
        parse_line_fields(lines_df)
        .selectExpr(
            "loaded_at", "payload", "explode_outer(fields) AS (field_name, value)"
        )
        .filter("field_name IS NOT NULL")
        .select(
            "field_name",
            *aliased_exprs(seen="if(value IS NULL, NULL, loaded_at)", nested=is_nested),
        )
    )
    declared_df = create_small_df(
        lines_df.sparkSession, zip(SOURCE_FIELDS), "field_name string"
    )
    return (
        observed_df.unionByName(declared_df.coalesce(1), allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            *aliased_exprs(
                is_declared=sql_in("field_name", SOURCE_FIELDS),
                records="count(seen)",
                first_seen="min(seen)",
                last_seen="max(seen)",
                is_nested="count_if(nested) > 0",
            )
        )
    )


def load_lines_with_schema_evolution(
    warehouse: Warehouse, lines_df: DataFrame
) -> DataFrame:
    """Append feed lines to Bronze with a text column per undeclared field; return the inventory."""
    inventory_df = materialize(build_field_inventory(lines_df)).rows
    undeclared_fields = [
        row.field_name for row in inventory_df.filter("NOT is_declared").collect()
    ]
    column_mapping = resolve_column_names(
        undeclared_fields, warehouse.bronze.read().columns
    )

    record_expr = f"struct({', '.join(f'fields[{literal(name)}] AS {name}' for name in SOURCE_FIELDS)})"
    parsed_df = parse_line_fields(lines_df, verbatim=SOURCE_FIELDS)
    raw_df = parsed_df.select(
        "*", *aliased_exprs(record=record_expr, is_malformed="fields IS NULL")
    )
    extra_columns = {
        column: f"fields[{literal(name)}]" for name, column in column_mapping.items()
    }
    store_records(warehouse, parse_records(raw_df), LINE_ID_COLUMNS, extra_columns)
    return inventory_df


def resolve_column_names(
    fields: Iterable[str], stored: Iterable[str] = ()
) -> dict[str, str]:
    """Map each undeclared field to a column of the same name, or a hash-suffixed one on collision.

    Spark column names are case-insensitive, so ``Ward`` and ``ward`` collide. The one already in
    ``stored`` keeps its name.
    """
    claimed_names = {name.lower(): name for name in stored} | dict.fromkeys(
        RESERVED_NAMES
    )
    column_mapping = {}
    for field in sorted(fields):
        if claimed_names.setdefault(field.lower(), field) == field:
            column_mapping[field] = field
        else:
            digest = hashlib.sha256(field.encode()).hexdigest()[:8]
            column_mapping[field] = (
                f"field_{re.sub('[^a-z0-9]+', '_', field.lower())}_{digest}"
            )
    return column_mapping
