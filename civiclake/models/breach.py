"""Predict the probability that a new request will breach the SLA.

The model is additive in log-odds. The complaint type sets the base rate, smoothed towards the
citywide rate for rare types. Borough and weekend each add an offset, estimated by one regularized
Newton step of logistic regression on the residuals of the base rates. Unseen values contribute 0.
"""

from math import log

from pyspark.sql import DataFrame

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.storage.scratch import staged
from civiclake.storage.table import Table
from civiclake.vocabulary import SERVICE_LEVEL_HOURS

BREACHED = f"response_hours > {SERVICE_LEVEL_HOURS}"

# All features are known when a request is created.
OFFSET_FEATURES = ("borough", "is_weekend")
FEATURES = ("complaint_type", *OFFSET_FEATURES)

# Pseudocount of requests at the citywide rate added to each complaint type.
PRIOR_REQUESTS = 2

# The precision of the normal prior on an offset.
OFFSET_REGULARIZATION = 25

# Log-odds are clipped to this magnitude so that no probability is exactly 0 or 1.
MAX_LOG_ODDS = 20


def train(model: Table, requests_df: DataFrame) -> None:
    """Fit the model on closed requests and store ``feature``, ``value`` and ``log_odds``."""
    counts_df = (
        requests_df.filter("response_hours IS NOT NULL")
        .groupBy(*aliased_exprs(**{feature: _value(feature) for feature in FEATURES}))
        .agg(*aliased_exprs(requests="count(*)", breaches=f"count_if({BREACHED})"))
    )
    city_rate_sql = (
        "(coalesce(sum(breaches), 0) + 1) / (coalesce(sum(requests), 0) + 2)"
    )
    with staged(counts_df, rate=city_rate_sql) as staged_counts:
        city_rate = staged_counts.metrics["rate"]
        prior_breaches = literal(PRIOR_REQUESTS * city_rate)
        type_rates_df = staged_counts.rows.groupBy("complaint_type").agg(
            *aliased_exprs(
                rate=f"(sum(breaches) + {prior_breaches}) / (sum(requests) + {PRIOR_REQUESTS})"
            )
        )
        intercept = log(city_rate / (1 - city_rate))
        type_coefficients_df = type_rates_df.selectExpr(
            "'complaint_type'",
            "complaint_type",
            f"ln(rate / (1 - rate)) - {literal(intercept)}",
        )
        gradient = "sum(breaches - requests * rate)"
        hessian = f"sum(requests * rate * (1 - rate)) + {OFFSET_REGULARIZATION}"
        offsets_df = (
            staged_counts.rows.join(type_rates_df, "complaint_type")
            .unpivot(
                ["requests", "breaches", "rate"], OFFSET_FEATURES, "feature", "value"
            )
            .groupBy("feature", "value")
            .agg(*aliased_exprs(log_odds=f"{gradient} / ({hessian})"))
        )
        model.replace(offsets_df.union(type_coefficients_df), intercept=intercept)


def score(model: Table, requests_df: DataFrame) -> DataFrame:
    """Add a ``breach_probability`` column using the stored model."""
    manifest = model.manifest()
    coefficients_df = model.read(manifest.version)
    scored_df = requests_df.select(
        "*", *aliased_exprs(_log_odds=literal(manifest.notes["intercept"]))
    )
    for feature in FEATURES:
        keyed_df = scored_df.select(
            "*", *aliased_exprs(feature=literal(feature), value=_value(feature))
        )
        scored_df = keyed_df.join(coefficients_df, ["feature", "value"], "left").select(
            *requests_df.columns,
            *aliased_exprs(_log_odds="_log_odds + coalesce(log_odds, 0)"),
        )
    clipped = f"least(greatest(_log_odds, -{MAX_LOG_ODDS}), {MAX_LOG_ODDS})"
    return scored_df.select(
        *requests_df.columns,
        *aliased_exprs(breach_probability=f"1 / (1 + exp(-{clipped}))"),
    )


def _value(feature: str) -> str:
    """Build SQL that casts a feature to a string, treating null as its own category.

    Null is encoded as an empty string, which is safe because cleaned text is never empty.
    """
    return f"coalesce(string({feature}), '')"
