"""Exact percentiles for arbitrarily large groups.

Spark's ``percentile`` buffers all distinct values of a group in a single task's memory. This module
first counts values in fixed-width buckets (``band``). Cumulative counts identify the buckets that
contain the target ranks, and only those buckets are sorted, each independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civiclake.functions.sql import aliased_exprs

_BAND_KEYS = ["band", "group_key"]


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    percents: Sequence[int],
    band_width: float,
) -> DataFrame:
    """Compute percentiles (``p25``, ``p50``, etc.) per ``group_key``, a struct of the keys.

    ``value_expr`` must be a numeric expression below 1e14; nulls are ignored. Percentiles are
    linearly interpolated at position p * (n - 1) and returned as exact decimals.
    """
    # Pre-aggregate by value to handle skew. The second shuffle moves only distinct values, and its
    # partitioning is reused for the bucket totals, the join and the sort within each bucket.
    band_expr = f"coalesce(floor(value / double({band_width})), 0) AS band"
    value_counts_df = (
        df.groupBy(*keys, *aliased_exprs(value=value_expr))
        .agg(*aliased_exprs(copies="count(*)"))
        .selectExpr(_group(keys), band_expr, "value", "copies")
        .repartition(*_BAND_KEYS)
    )
    # Give nulls zero weight: a filter would be pushed down and prevent reuse of the input.
    weight = "if(value IS NULL, 0, copies)"

    band_window = (
        "PARTITION BY group_key ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    target_bands_df = (
        value_counts_df.groupBy(*_BAND_KEYS)
        .agg(*aliased_exprs(size=f"sum({weight})"))
        .selectExpr(
            "*",
            f"sum(size) OVER ({band_window} CURRENT ROW) - size AS below",
            f"sum(size) OVER ({band_window} UNBOUNDED FOLLOWING) AS total",
        )
        .filter(
            " OR ".join(
                f"{_percentile_rank_sql(p)} BETWEEN below - 1 AND below + size - 1"
                for p in percents
            )
        )
    )
    value_window = (
        "PARTITION BY band, group_key ORDER BY value ROWS UNBOUNDED PRECEDING"
    )
    return (
        value_counts_df.join(target_bands_df, _BAND_KEYS)
        .select(
            "*", *aliased_exprs(reached=f"below + sum({weight}) OVER ({value_window})")
        )
        .groupBy("group_key")
        .agg(
            *aliased_exprs(
                **{f"p{percent}": _interpolate_sql(percent) for percent in percents}
            )
        )
    )


def with_percentiles(
    summary_df: DataFrame,
    detail_df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    percents: Sequence[int],
    band_width: float,
) -> DataFrame:
    """Add percentile columns to a summary grouped by the same keys; null for groups with no values.

    If no percentile column is used downstream, Spark prunes the join and the percentile computation.
    """
    percentiles_df = compute_percentiles(
        detail_df, keys, value_expr, percents, band_width
    )
    if not keys:
        combined_df = summary_df.unionByName(
            percentiles_df.drop("group_key"), allowMissingColumns=True
        )
        return combined_df.selectExpr(
            *(f"max({column}) AS {column}" for column in combined_df.columns)
        )
    return (
        summary_df.selectExpr("*", _group(keys))
        .join(percentiles_df, "group_key", "left")
        .drop("group_key")
    )


def _group(keys: Sequence[str]) -> str:
    return f"struct({', '.join(keys) or 0}) AS group_key"


def _percentile_rank_sql(percent: int) -> str:
    """Return SQL for the zero-based lower rank used to interpolate a percentile."""
    return f"({percent} * (total - 1) DIV 100)"


def _interpolate_sql(percent: int) -> str:
    low, high = (
        f"CAST(min(if(reached > {_percentile_rank_sql(percent)} + {offset}, value, NULL)) AS DECIMAL(30, 16))"
        for offset in (0, 1)
    )
    fraction = f"CAST({percent} * (max(total) - 1) % 100 AS DECIMAL(2, 0)) * 0.01"
    return f"{low} + coalesce(({high} - {low}) * ({fraction}), 0)"
