"""The complaint type, agency and location dimensions, built from Silver.

Requests with a null type, agency or borough are excluded from the corresponding dimension.
Functions with a ``weight`` accept pre-aggregated input, where it gives each row's request count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from civiclake.functions.keys import surrogate_key
from civiclake.functions.numbers import percent
from civiclake.functions.sql import aliased_exprs
from civiclake.gold.response import (
    mean_hours,
    percentile_hours,
    performance_tier,
    build_response_profile,
)
from civiclake.operators.grouping import left_join_null_safe, get_mode_per_group
from civiclake.operators.percentiles import compute_percentiles
from civiclake.sources.rules import Rules

HIGH_VOLUME_PERCENTILE = 0.9
LOCATION = ("borough", "community_board")

# Silver input columns for the two dimensions that need multiple passes.
AGENCY_INPUTS = ("agency", "agency_name", "status", "response_hours")
LOCATION_INPUTS = (
    *LOCATION,
    "complaint_type",
    "response_hours",
    "latitude",
    "longitude",
)

# Histogram bucket width (about ten metres) for computing coordinate medians.
DEGREE_BAND = 0.0001


def complaint_types(silver: DataFrame, rules: Rules, weight: str = "1") -> DataFrame:
    """Return one row per complaint type, with its category, volume and a top-decile flag."""
    type_counts = (
        silver.filter("complaint_type IS NOT NULL")
        .groupBy("complaint_type")
        .agg(*aliased_exprs(total_requests=f"sum({weight})"))
    )
    # The built-in percentile is safe here: n requests yield at most about sqrt(2n) distinct totals.
    threshold = type_counts.selectExpr(
        f"percentile(total_requests, {HIGH_VOLUME_PERCENTILE})"
    ).scalar()
    return rules.categorize(type_counts).select(
        "complaint_type",
        *aliased_exprs(
            complaint_type_key=surrogate_key("complaint_type"),
            complaint_type_display="lower(complaint_type)",
        ),
        "complaint_category",
        "total_requests",
        *aliased_exprs(is_high_volume_type=col("total_requests") > threshold),
    )


def build_agency_labels(
    silver: DataFrame, rules: Rules, weight: str = "1"
) -> DataFrame:
    """Return each agency's category and most frequent name, falling back to its code."""
    return rules.with_agency_category(_resolve_agency_names(silver, weight))


def agencies(silver: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per agency. Unlike in the monthly mart, closure rate is based on status."""
    requests = silver.filter("agency IS NOT NULL")
    profile = build_response_profile(
        requests, ["agency"], (50, 95), marked_closed="status = 'CLOSED'"
    )
    return (
        rules.with_agency_category(profile)
        .join(_resolve_agency_names(silver), "agency", "left")
        .select(
            "agency",
            *aliased_exprs(agency_key=surrogate_key("agency")),
            "agency_name",
            "agency_category",
            "total_requests",
            *aliased_exprs(
                closure_rate_pct=percent("marked_closed", "total_requests"),
                avg_response_hours=mean_hours(),
                median_response_hours=percentile_hours(50),
                p95_response_hours=percentile_hours(95),
            ),
        )
        .withColumn("performance_tier", performance_tier())
    )


def build_locations(silver: DataFrame) -> DataFrame:
    """Return one row per borough and community board, with its top complaint type and centroid."""
    requests = silver.filter("borough IS NOT NULL")
    boards = build_response_profile(requests, LOCATION)
    boards = left_join_null_safe(
        boards, get_mode_per_group(requests, LOCATION, "complaint_type"), LOCATION
    )
    return _with_centroids(boards, requests).select(
        *LOCATION,
        *aliased_exprs(
            location_key=surrogate_key(*LOCATION),
            cb_number=r"try_cast(regexp_extract(community_board, r'\A\d+', 0) AS INT)",
        ),
        "total_requests",
        *aliased_exprs(
            unique_complaint_types="distinct_values",
            avg_response_hours=mean_hours(),
            open_ticket_rate_pct=percent(
                "total_requests - closed_requests", "total_requests"
            ),
            top_complaint_type="complaint_type",
        ),
        "centroid_lat",
        "centroid_lon",
    )


def _resolve_agency_names(silver: DataFrame, weight: str = "1") -> DataFrame:
    names = get_mode_per_group(
        silver.filter("agency IS NOT NULL"), ["agency"], "agency_name", weight
    )
    return names.select(
        "agency", *aliased_exprs(agency_name="coalesce(agency_name, agency)")
    )


def _with_centroids(boards: DataFrame, requests: DataFrame) -> DataFrame:
    def median_expr(axis: str) -> str:
        return f"double(round(max(if(axis = '{axis}', p50, NULL)), 6))"

    # With ``unpivot``, Spark would repeat the scan and shuffle for each percentile step.
    stack_expr = (
        "stack(2, 'latitude', latitude, 'longitude', longitude) AS (axis, degrees)"
    )
    coordinates = requests.selectExpr(*LOCATION, stack_expr)
    join_key = struct(*LOCATION).alias("board")
    centroids = (
        compute_percentiles(
            coordinates, [*LOCATION, "axis"], "degrees", [50], DEGREE_BAND
        )
        .select("group_key.*", "p50")
        .groupBy(join_key)
        .agg(
            *aliased_exprs(
                centroid_lat=median_expr("latitude"),
                centroid_lon=median_expr("longitude"),
            )
        )
    )
    return boards.select("*", join_key).join(centroids, "board", "left")
