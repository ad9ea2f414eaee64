"""Request volume trends by calendar month, treating missing months as zero.

Both functions take the trends mart as input, either read from storage or computed on the fly.
"""

from pyspark.sql import DataFrame

from civiclake.functions.sql import aliased_exprs
from civiclake.gold.marts import SERIES_KEYS
from civiclake.operators.series import fill_gaps


def compute_trend_slopes(
    monthly_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute the least-squares trend for each borough and category over full years.

    Centring the month index reduces the slope to a single weighted sum, so missing months need no
    gap filling. The sum is an integer, so its sign is exact.
    """
    num_months = 12 * (last_year - first_year + 1)
    month_weight_expr = (
        f"2 * ((created_year - {first_year}) * 12 + created_month) - {num_months + 1}"
    )
    slope_expr = f"6 * tilt / {num_months * (num_months**2 - 1)}"
    return (
        monthly_df.filter(f"created_year BETWEEN {first_year} AND {last_year}")
        .groupBy(*SERIES_KEYS)
        .agg(
            *aliased_exprs(
                requests="sum(total_requests)",
                tilt=f"sum(({month_weight_expr}) * total_requests)",
            )
        )
        .select(
            *SERIES_KEYS,
            *aliased_exprs(
                total_requests="requests",
                slope_per_month=slope_expr,
                yearly_growth_pct=f"1200 * ({slope_expr}) / (requests / {num_months})",
                direction="CASE WHEN tilt > 0 THEN 'up' WHEN tilt < 0 THEN 'down' ELSE 'flat' END",
            ),
        )
    )


def compute_calendar_changes(monthly_df: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes and a 3-month rolling mean per series."""
    window_spec = f"PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY period"

    def build_pct_change_expr(lag_months: int) -> str:
        lag_expr = f"lag(total_requests, {lag_months}) OVER ({window_spec})"
        return f"try_divide(100 * (total_requests - {lag_expr}), {lag_expr})"

    period_expr = "created_year * 12 + created_month - 1"
    counts_df = monthly_df.select(
        *SERIES_KEYS, *aliased_exprs(period=period_expr), "total_requests"
    )
    return fill_gaps(counts_df, SERIES_KEYS, "period").select(
        *aliased_exprs(
            created_year="int(period DIV 12)", created_month="period % 12 + 1"
        ),
        *SERIES_KEYS,
        "total_requests",
        *aliased_exprs(
            mom_change_pct=build_pct_change_expr(1),
            yoy_change_pct=build_pct_change_expr(12),
            rolling_3m_avg=f"avg(total_requests) OVER ({window_spec} ROWS 2 PRECEDING)",
        ),
    )
