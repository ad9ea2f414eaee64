"""Service performance metrics by location, complaint type and agency."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, desc_nulls_first, product

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.functions.times import elapsed_hours
from civiclake.gold.response import (
    SECONDS_PER_HOUR,
    build_response_profile,
    with_response_percentiles,
)
from civiclake.silver.clean import clean_deliveries
from civiclake.silver.history import versions
from civiclake.sources.rules import Rules
from civiclake.storage.scratch import materialize
from civiclake.vocabulary import SERVICE_LEVEL_HOURS

# Floating-point error can push a product of ratios just above an exact threshold such as 0.5.
_ROUNDING_TOLERANCE = 1e-9


def rank_boards_by_open_rate(silver_df: DataFrame) -> DataFrame:
    """Rank community boards by open request rate, citywide and within each borough."""
    boards_df = materialize(
        silver_df.filter("borough IS NOT NULL AND community_board IS NOT NULL")
        .groupBy("borough", "community_board")
        .agg(
            *aliased_exprs(
                total_requests="count(*)", open_requests="count_if(is_open_ticket)"
            )
        )
        .select(
            "*", *aliased_exprs(open_rate_pct="100 * open_requests / total_requests")
        )
    ).rows
    borough_rates_df = boards_df.groupBy("borough").agg(
        *aliased_exprs(
            borough_open_rate_pct="100 * sum(open_requests) / sum(total_requests)"
        )
    )
    return (
        boards_df.join(borough_rates_df, "borough")
        .join(_rank_open_rates(boards_df, [], "city_rank"), "open_rate_pct")
        .join(
            _rank_open_rates(boards_df, ["borough"], "borough_rank"),
            ["borough", "open_rate_pct"],
        )
        .select(
            *boards_df.columns, "borough_open_rate_pct", "city_rank", "borough_rank"
        )
    )


def compute_response_times_by_type(silver_df: DataFrame) -> DataFrame:
    """Compare each complaint type's exact response times per borough with its citywide median."""
    keys = ("borough", "complaint_type")
    closed_df = silver_df.filter(
        "borough IS NOT NULL AND complaint_type IS NOT NULL AND NOT is_open_ticket"
    )
    borough_stats_df = build_response_profile(
        closed_df, keys, (50, 95)
    ).withColumnRenamed("p50", "local_median")
    return with_response_percentiles(
        borough_stats_df, closed_df, ["complaint_type"], [50]
    ).select(
        *keys,
        "closed_requests",
        *aliased_exprs(
            avg_response_hours=f"double(total_seconds) / (closed_requests * {SECONDS_PER_HOUR})",
            median_response_hours=f"double(local_median) / {SECONDS_PER_HOUR}",
            p95_response_hours=f"double(p95) / {SECONDS_PER_HOUR}",
            city_median_hours=f"double(p50) / {SECONDS_PER_HOUR}",
            median_ratio="try_divide(double(local_median), double(p50))",
        ),
    )


def estimate_time_to_close(silver_df: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate each agency's median and 90th percentile hours to close, slowest first.

    Using only closed requests would favour agencies that leave difficult cases open, so this uses
    the Kaplan-Meier estimator, with requests still open at ``as_of`` treated as right-censored.
    Hours are rounded up, and are null if the agency never reaches the percentile.
    """
    as_of_sql = literal(as_of)
    duration_counts_df = (
        silver_df.filter(f"agency IS NOT NULL AND created_date <= {as_of_sql}")
        .withColumn(
            "hours",
            ceil(elapsed_hours("created_date", f"least(closed_date, {as_of_sql})")),
        )
        .groupBy("agency", "hours")
        .agg(
            *aliased_exprs(
                leaving="count(*)", closed=f"count_if(closed_date <= {as_of_sql})"
            )
        )
    )
    at_risk_expr = "sum(leaving) OVER (PARTITION BY agency ORDER BY hours DESC)"
    survival_df = duration_counts_df.select(
        "*", *aliased_exprs(staying=f"1 - closed / {at_risk_expr}")
    ).withColumn(
        "still_open",
        product("staying").over(Window.partitionBy("agency").orderBy("hours")),
    )

    def build_survival_time_expr(threshold: float) -> str:
        return f"min(if(still_open <= {literal(threshold + _ROUNDING_TOLERANCE)}, hours, NULL))"

    within_sla_pct_expr = (
        f"100 * (1 - min(if(hours <= {SERVICE_LEVEL_HOURS}, still_open, 1)))"
    )
    agency_stats_df = survival_df.groupBy("agency").agg(
        *aliased_exprs(
            total_requests="sum(leaving)",
            open_requests="sum(leaving - closed)",
            median_hours=build_survival_time_expr(0.5),
            p90_hours=build_survival_time_expr(0.1),
            closed_in_time_pct=f"round({within_sla_pct_expr}, 6)",
        )
    )
    return agency_stats_df.orderBy(desc_nulls_first("median_hours"), "agency")


def compute_rework_metrics(bronze_df: DataFrame, rules: Rules) -> DataFrame:
    """Count closures, reopenings, reclassifications and reassignments per agency.

    A closure is counted when a request arrives closed or transitions to closed, and is attributed
    to the agency on that version. Closures dated before creation are ignored. Other events are
    attributed to the previous version's agency, and include type or agency changes to or from null.
    Consecutive versions are compared with a self-join to avoid skew on requests with many versions.
    """
    tracked_columns = ("agency", "complaint_type", "is_open_ticket")
    history_df = materialize(
        versions(clean_deliveries(bronze_df, rules), tracked_columns)
    ).rows
    previous_df = history_df.filter("NOT is_current").selectExpr(
        "unique_key",
        "version_no + 1 AS version_no",
        f"struct({', '.join(tracked_columns)}) AS last",
    )
    event_specs = {
        "closures": (
            "agency",
            "NOT is_open_ticket AND coalesce(last.is_open_ticket, true)",
        ),
        "reopenings": ("last.agency", "is_open_ticket AND NOT last.is_open_ticket"),
        "retypings": ("last.agency", "NOT complaint_type <=> last.complaint_type"),
        "handovers": ("last.agency", "NOT agency <=> last.agency"),
    }
    map_entries = ", ".join(
        f"'{name}', if({condition}, {agency}, NULL)"
        for name, (agency, condition) in event_specs.items()
    )
    return (
        history_df.join(previous_df, ["unique_key", "version_no"], "left")
        .selectExpr(f"explode(map({map_entries})) AS (event, agency)")
        .filter("agency IS NOT NULL")
        .groupBy("agency")
        .agg(
            *aliased_exprs(
                **{name: f"count_if(event = '{name}')" for name in event_specs}
            )
        )
    )


def _rank_open_rates(
    boards_df: DataFrame, partition_keys: list[str], rank_column: str
) -> DataFrame:
    """Rank open rates in descending order. Board names are free text, so cardinality is unbounded.

    Rates are ranked within 0.01% buckets, so an unpartitioned window sees at most 10,001 rows.
    """

    def build_rank_offset_expr(column: str, *keys: str) -> str:
        partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
        return f"sum(boards) OVER ({partition_clause} ORDER BY {column} DESC) - boards"

    bucket_exprs = aliased_exprs(band="floor(open_rate_pct * 100)")
    rates_df = boards_df.groupBy(*partition_keys, *bucket_exprs, "open_rate_pct").agg(
        *aliased_exprs(boards="count(*)")
    )
    buckets_df = rates_df.groupBy(*partition_keys, "band").agg(
        *aliased_exprs(boards="sum(boards)")
    )
    offsets_df = buckets_df.select(
        *partition_keys,
        "band",
        *aliased_exprs(above=build_rank_offset_expr("band", *partition_keys)),
    )
    rank_expr = f"int(1 + above + {build_rank_offset_expr('open_rate_pct', *partition_keys, 'band')}) AS {rank_column}"
    return rates_df.join(offsets_df, [*partition_keys, "band"]).selectExpr(
        *partition_keys, "open_rate_pct", rank_expr
    )
