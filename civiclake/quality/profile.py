"""Exact per-column statistics for the data dictionary and for setting quality thresholds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.session import create_small_df

# All columns are unpivoted and counted together, with one value column per data type.
_VALUE_COLUMN_BY_TYPE = {
    "string": "text",
    "bigint": "whole",
    "double": "real",
    "timestamp_ntz": "time",
}

_IS_NULL = " AND ".join(
    f"{value_column} IS NULL" for value_column in _VALUE_COLUMN_BY_TYPE.values()
)
_IS_BLANK = r"isnan(real) OR coalesce(text RLIKE r'\A\p{IsWhite_Space}*+\z', false)"


def profile_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row of statistics per entry in ``columns`` (name to type), even if ``df`` is empty.

    NaN and empty or whitespace-only strings count as blank. Distinct counts, the most frequent
    value (the smallest on ties), lengths and min/max exclude nulls and blanks. The table is scanned
    once, and partial aggregation before the shuffle keeps frequent values from causing skew.
    """

    def build_struct_expr(name: str, dtype: str) -> str:
        value_exprs = (
            f"CAST({name if value_type == dtype else 'NULL'} AS {value_type}) AS {value_column}"
            for value_type, value_column in _VALUE_COLUMN_BY_TYPE.items()
        )
        return f"struct({literal(name)} AS column_name, {', '.join(value_exprs)})"

    def exclude_missing(aggregate: str) -> str:
        return f"{aggregate} FILTER (WHERE NOT is_null AND NOT is_blank)"

    structs_sql = ", ".join(
        build_struct_expr(name, dtype) for name, dtype in columns.items()
    )
    value_counts_df = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .groupBy("column_name", *_VALUE_COLUMN_BY_TYPE.values())
        .agg(*aliased_exprs(uses="count(*)"))
    )
    zero_counts = [(name, 0) for name in columns]
    zero_counts_df = create_small_df(
        df.sparkSession, zero_counts, "column_name string, uses bigint"
    )
    return (
        value_counts_df.unionByName(
            zero_counts_df.coalesce(1), allowMissingColumns=True
        )
        .select(
            "*",
            *aliased_exprs(
                is_null=_IS_NULL, is_blank=_IS_BLANK, number="coalesce(real, whole)"
            ),
        )
        .groupBy("column_name")
        .agg(
            *aliased_exprs(
                total_rows="sum(uses)",
                null_values="sum(if(is_null, uses, 0))",
                blank_values="sum(if(is_blank, uses, 0))",
                distinct_values=exclude_missing("count(*)"),
                top_count=f"coalesce({exclude_missing('max(uses)')}, 0)",
                top_value=f"({exclude_missing('min(struct(-uses AS rarity, text))')}).text",
                min_length=exclude_missing("min(length(text))"),
                max_length=exclude_missing("max(length(text))"),
                min_number=exclude_missing("min(number)"),
                max_number=exclude_missing("max(number)"),
                min_time=exclude_missing("min(time)"),
                max_time=exclude_missing("max(time)"),
            )
        )
    )
