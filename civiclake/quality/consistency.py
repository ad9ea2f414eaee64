"""Cross-table checks: row count reconciliation and fact-to-dimension referential integrity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from civiclake.functions.keys import NULL_KEY
from civiclake.functions.sql import literal, aliased_exprs
from civiclake.gold.star import Gold
from civiclake.schemas import MONTH_COLUMNS

# Each dimension's join key and a predicate for the fact rows it intentionally excludes.
DIMENSIONS = {
    "dim_complaint_type": ("complaint_type_key", "has_null_complaint_type"),
    "dim_agency": ("agency_key", f"agency_key = '{NULL_KEY}'"),
    "dim_location": ("location_key", "has_unknown_borough"),
}


def find_orphan_keys(facts_by_stage: Mapping[str, DataFrame], gold: Gold) -> DataFrame:
    """Check referential integrity between each fact table stage and the three Gold dimensions.

    Fact and dimension rows are unioned and counted by key, which avoids a skewed join on hot keys.
    """
    stack_args = ", ".join(
        f"'{name}', {key}, {is_excluded}"
        for name, (key, is_excluded) in DIMENSIONS.items()
    )
    key_dfs = [
        fact_df.selectExpr(
            f"{literal(stage)} AS stage",
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension_name, key, left_out)",
            "1 AS uses",
        )
        for stage, fact_df in facts_by_stage.items()
    ]
    stage_expr = f"explode(array({', '.join(map(literal, facts_by_stage))})) AS stage"
    for name, (key, _) in DIMENSIONS.items():
        members_df = getattr(gold, name).select(*aliased_exprs(key=key, members="1"))
        # Add a null-key placeholder row so that an empty dimension still appears in the result.
        members_df = members_df.unionByName(
            members_df.sparkSession.range(1).select(), True
        )
        key_dfs.append(
            members_df.selectExpr("*", stage_expr, f"'{name}' AS dimension_name")
        )
    key_counts_df = (
        _union_by_name(key_dfs)
        .groupBy("stage", "dimension_name", "key")
        .agg(
            *aliased_exprs(
                uses="count(uses)",
                left_out="count_if(left_out)",
                members="count(members)",
            )
        )
    )
    summary_df = key_counts_df.groupBy("stage", "dimension_name").agg(
        *aliased_exprs(
            fact_rows="sum(uses)",
            expected_unmatched="sum(left_out)",
            orphan_rows="sum(if(members = 0, uses - left_out, 0))",
            orphan_keys="count_if(members = 0 AND uses > left_out)",
            unused_members="sum(if(uses = 0, members, 0))",
        )
    )
    return summary_df.select("*", *aliased_exprs(passed="orphan_rows = 0"))


def reconcile(bronze_df: DataFrame, silver_df: DataFrame, gold: Gold) -> DataFrame:
    """Count monthly requests in each layer and flag whether the counts reconcile."""
    bronze_counts_df = bronze_df.groupBy("unique_key").agg(
        *aliased_exprs(bronze_rows="count(*)")
    )
    layer_dfs = [
        silver_df.join(bronze_counts_df, "unique_key", "left").select(
            *MONTH_COLUMNS,
            "bronze_rows",
            *aliased_exprs(
                silver_rows="1",
                no_type_requests="int(complaint_type IS NULL)",
                no_borough_requests="int(complaint_type IS NOT NULL AND borough IS NULL)",
                no_agency_requests="int(agency IS NULL)",
            ),
        ),
        gold.fact_requests.select(*MONTH_COLUMNS, *aliased_exprs(fact_rows="1")),
        gold.mart_complaint_trends.select(
            *MONTH_COLUMNS, *aliased_exprs(trend_requests="total_requests")
        ),
        gold.mart_response_time.select(
            *MONTH_COLUMNS, *aliased_exprs(response_requests="total_closed_requests")
        ),
        gold.mart_agency_performance.select(
            *MONTH_COLUMNS, *aliased_exprs(agency_requests="total_requests")
        ),
    ]
    count_cols = (
        "bronze_rows",
        "silver_rows",
        "fact_rows",
        "no_type_requests",
        "no_borough_requests",
        "no_agency_requests",
        "trend_requests",
        "response_requests",
        "agency_requests",
    )
    is_balanced = """silver_rows = fact_rows
        AND silver_rows = trend_requests + no_type_requests + no_borough_requests
        AND silver_rows = agency_requests + no_agency_requests"""
    return (
        _union_by_name(layer_dfs)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            *aliased_exprs(**{name: f"coalesce(sum({name}), 0)" for name in count_cols})
        )
        .select("*", *aliased_exprs(is_balanced=is_balanced))
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
