"""Approximate aggregations that use mergeable sketches to avoid the shuffle cost of exact results."""

from pyspark.sql import DataFrame

from civiclake.functions.sql import aliased_exprs

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# HyperLogLog sketches use 2^15 registers, for a standard error of about 0.6%.
SKETCH_BITS = 15


def estimate_response_percentiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of response hours, per agency and citywide."""
    percentiles_expr = f"percentile_approx(response_hours, array(0.25, 0.5, 0.75, 0.95), {PERCENTILE_ACCURACY})"
    return (
        silver_df.filter("NOT is_open_ticket")
        .rollup("agency")
        .agg(
            *aliased_exprs(
                scope="if(grouping(agency) = 1, 'city', 'agency')",
                closed_requests="count(*)",
                hours=percentiles_expr,
            )
        )
        .filter("closed_requests > 0 AND (scope = 'city' OR agency IS NOT NULL)")
        .select(
            "scope",
            "agency",
            "closed_requests",
            *aliased_exprs(
                p25_hours="hours[0]",
                median_hours="hours[1]",
                p75_hours="hours[2]",
                p95_hours="hours[3]",
            ),
        )
    )


def distinct_lots(silver_df: DataFrame) -> DataFrame:
    """Estimate distinct tax lots and complaint types per borough and year.

    Rows with a null year cover all years. They merge the yearly sketches to avoid a second pass.
    """

    def build_sketch_expr(column: str) -> str:
        # HLL sketches ignore empty strings, so add a prefix to count them as a value.
        return f"hll_sketch_agg(concat('=', {column}), {SKETCH_BITS})"

    return (
        silver_df.filter("borough IS NOT NULL")
        .groupBy("borough", "created_year")
        .agg(
            *aliased_exprs(
                requests="count(*)",
                lots=build_sketch_expr("bbl"),
                types=build_sketch_expr("complaint_type"),
            )
        )
        .groupingSets(
            [("borough", "created_year"), ("borough",)], "borough", "created_year"
        )
        .agg(
            *aliased_exprs(
                total_requests="sum(requests)",
                distinct_lots="hll_sketch_estimate(hll_union_agg(lots))",
                distinct_types="hll_sketch_estimate(hll_union_agg(types))",
            )
        )
    )
