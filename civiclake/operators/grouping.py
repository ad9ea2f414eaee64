"""Select one row or value per group without shuffling all rows of a skewed key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from civiclake.functions.sql import aliased_exprs


def get_latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order`` values (nulls lowest).

    Spark also applies a ``row_number() = 1`` filter before the shuffle, so each task emits only
    one row per key. Columns that are unused downstream are pruned from the scan.
    """
    order_by_sql = ", ".join(f"{column} DESC NULLS LAST" for column in order)
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by_sql}) AS _place"
    )
    return df.selectExpr("*", row_number_sql).filter("_place = 1").drop("_place")


def get_mode_per_group(
    df: DataFrame, keys: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    """Return each group's most frequent non-null ``column`` value and ``distinct_values`` count.

    Rows are weighted by ``weight``, and ties are broken by the smallest value. An all-null group
    returns null and 0.
    """
    counts_df = df.groupBy(*keys, column).agg(*aliased_exprs(_uses=f"sum({weight})"))
    mode_sql = (
        f"min(struct(-_uses AS rarity, {column})) FILTER (WHERE {column} IS NOT NULL)"
    )
    return counts_df.groupBy(*keys).agg(
        *aliased_exprs(
            **{column: f"({mode_sql}).{column}"}, distinct_values=f"count({column})"
        )
    )


def left_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join two aggregates on their shared grouping keys, treating nulls as equal."""
    join_key = struct(*keys)
    right_df = right_df.withColumn("_group", join_key).drop(*keys)
    return (
        left_df.withColumn("_group", join_key)
        .join(right_df, "_group", "left")
        .drop("_group")
    )
