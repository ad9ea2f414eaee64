"""Forecast next year's monthly volume for each borough and category.

A forecast is an annual total times the month's seasonal share. The total extrapolates a linear
trend that gives more weight to recent years. The growth and seasonality of a low-volume series are
shrunk towards those of its category, and those of a small category towards zero growth and no
seasonality. One-off spikes, such as from a storm, are capped so they do not count as seasonality.
"""

import numpy as np
from pyspark.sql import DataFrame

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.gold.marts import SERIES_KEYS
from civiclake.operators.series import fill_gaps

# The weight of a year relative to the one after it.
DISCOUNT_FACTOR = 0.7

# Request counts at which the observed estimate and the prior have equal weight.
GROWTH_PRIOR_WEIGHT = 300
SEASON_PRIOR_WEIGHT = 100
BOROUGH_PRIOR_WEIGHT = 5000

# A month is a spike above this multiple, plus the margin, of the same month in every other year.
SPIKE_FACTOR = 2
SPIKE_MARGIN = 10


def forecast(trends_df: DataFrame, first_year: int, year: int) -> DataFrame:
    """Forecast ``year`` from the trends mart, training on ``first_year`` through ``year - 1``.

    The result includes actual counts for the target year and the prior year for comparison.
    """
    level_weight, growth_weight = _trend_weights_sql(range(first_year, year), year)
    measures = {
        "past": "usual",
        "level": f"{level_weight} * usual",
        "growth": f"{growth_weight} * usual",
        "actual_requests": f"if(created_year = {year}, total_requests, 0)",
        "last_year_requests": f"if(created_year = {year - 1}, total_requests, 0)",
    }
    monthly_df = (
        trends_df.filter(f"created_year BETWEEN {first_year} AND {year}")
        .select("*", *aliased_exprs(usual=_remove_spikes_sql(year)))
        .groupBy(*SERIES_KEYS, "created_month")
        .agg(
            *aliased_exprs(**{name: f"sum({expr})" for name, expr in measures.items()})
        )
    )
    series_window = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)})"
    category_window = "OVER (PARTITION BY complaint_category)"
    pooled_df = fill_gaps(monthly_df, SERIES_KEYS, "created_month", "1", "12").select(
        "*",
        *aliased_exprs(
            **{
                f"series_{name}": f"sum({name}) {series_window}"
                for name in ("past", "level", "growth")
            },
            **{
                f"all_{name}": f"sum({name}) {category_window}"
                for name in ("past", "level", "growth")
            },
            all_in_month="sum(past) OVER (PARTITION BY complaint_category, created_month)",
        ),
    )
    category_growth = _weighted_average_sql(
        "all_growth / all_level", "all_past", "0", GROWTH_PRIOR_WEIGHT
    )
    category_share = _weighted_average_sql(
        "all_in_month / all_past", "all_past", "1 / 12", SEASON_PRIOR_WEIGHT
    )
    growth_rate = _weighted_average_sql(
        "series_growth / series_level",
        "series_past",
        category_growth,
        BOROUGH_PRIOR_WEIGHT,
    )
    seasonal_share = _weighted_average_sql(
        "past / series_past", "series_past", category_share, BOROUGH_PRIOR_WEIGHT
    )
    return pooled_df.filter("series_past > 0").select(
        *SERIES_KEYS,
        "created_month",
        "actual_requests",
        "last_year_requests",
        *aliased_exprs(
            forecast_requests=f"series_level * greatest(1 + {growth_rate}, 0) * {seasonal_share}"
        ),
    )


def _remove_spikes_sql(target_year: int) -> str:
    """Build SQL for a month's training count with spikes capped.

    The latest training year is not capped, because a spike there may be a lasting level shift.
    """
    past_count = f"if(created_year < {target_year}, total_requests, 0)"
    second_highest = f"""nth_value({past_count}, 2) OVER (
        PARTITION BY {", ".join(SERIES_KEYS)}, created_month ORDER BY {past_count} DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    cap = f"{SPIKE_FACTOR} * coalesce({second_highest}, 0) + {SPIKE_MARGIN}"
    return f"if(created_year = {target_year - 1}, total_requests, least({past_count}, {cap}))"


def _trend_weights_sql(years: range, target_year: int) -> tuple[str, str]:
    """Build SQL for the per-year level and growth weights of a weighted least squares trend.

    They give one request's contribution to the weighted mean annual total and to the projected
    change from that mean to ``target_year``.
    """
    weights = np.array([DISCOUNT_FACTOR ** (target_year - year) for year in years])
    weights /= weights.sum()
    offsets = np.array(years) - weights @ np.array(years)
    variance = weights @ offsets**2
    horizon = target_year - years[0] + offsets[0]
    growth_weights = weights * offsets * horizon / variance if variance else 0 * weights

    def build_year_case_sql(values: np.ndarray) -> str:
        cases = (
            f"WHEN {year} THEN {literal(float(v))}" for year, v in zip(years, values)
        )
        return f"CASE created_year {' '.join(cases)} ELSE 0 END"

    return build_year_case_sql(weights), build_year_case_sql(growth_weights)


def _weighted_average_sql(
    estimate: str, sample_size: str, prior: str, prior_weight: int
) -> str:
    return f"((({estimate}) * {sample_size} + ({prior}) * {prior_weight}) / ({sample_size} + {prior_weight}))"
