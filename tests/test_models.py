"""Tests that compare the models with simple baselines on holdout data and check for leakage."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from civiclake.models import breach, category, queries, volume
from civiclake.session import create_small_df
from civiclake.silver.clean import clean_requests
from tests.support import run_reference_sql, delivery, make_input_df, collect_tuples

MONTHLY_SCHEMA = (
    "borough string, complaint_category string, created_year int, created_month int,"
    " total_requests bigint"
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def requests(data_dir) -> list[dict]:
    return run_reference_sql(data_dir, "requests")


def test_breach_model_beats_per_type_rate_baseline(spark, data_dir, requests):
    closed_requests = [request for request in requests if not request["is_open_ticket"]]
    request_counts = Counter()
    breach_counts = Counter()
    for request in closed_requests:
        if request["created_year"] < 2025:
            request_counts[request["complaint_type"]] += 1
            breach_counts[request["complaint_type"]] += request["response_hours"] > 72
    holdout = {
        request["unique_key"]: request
        for request in closed_requests
        if request["created_year"] >= 2025
    }
    rows = queries.predict_sla_breach(spark, data_dir).collect()
    assert sorted(row.unique_key for row in rows) == sorted(holdout)

    log_losses = defaultdict(list)
    for key, breached, model_prob in rows:
        complaint_type = holdout[key]["complaint_type"]
        assert breached == (holdout[key]["response_hours"] > 72) and 0 < model_prob < 1
        for name, prob in (
            ("model", model_prob),
            (
                "baseline",
                (breach_counts[complaint_type] + 1)
                / (request_counts[complaint_type] + 2),
            ),
        ):
            log_losses[name].append(-math.log(prob if breached else 1 - prob))
    assert fmean(log_losses["model"]) < fmean(log_losses["baseline"])


def test_category_model_beats_per_descriptor_mode_baseline(spark, data_dir, requests):
    counts_by_descriptor = defaultdict(Counter)
    holdout = {}
    for request in requests:
        if request["complaint_type"] is None or request["created_year"] >= 2025:
            holdout[request["unique_key"]] = request
        else:
            for descriptor in {request["descriptor"], None}:
                counts_by_descriptor[descriptor][request["complaint_category"]] += 1
    rows = queries.predict_missing_category(spark, data_dir).collect()
    assert sorted(row.unique_key for row in rows) == sorted(holdout)

    num_correct = Counter()
    for key, actual, predicted in rows:
        assert (
            actual == holdout[key]["complaint_category"]
            and predicted in counts_by_descriptor[None]
        )
        category_counts = counts_by_descriptor.get(
            holdout[key]["descriptor"], counts_by_descriptor[None]
        )
        num_correct.update(
            model=predicted == actual,
            baseline=category_counts.most_common(1)[0][0] == actual,
        )
    assert num_correct["model"] > num_correct["baseline"]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    counts = Counter()
    for row in run_reference_sql(data_dir, "mart_complaint_trends"):
        series = row["borough"], row["complaint_category"]
        counts[series, row["created_year"], row["created_month"]] = row[
            "total_requests"
        ]
    training_series = {series for series, year, _ in counts if 2020 <= year <= 2024}
    rows = collect_tuples(queries.forecast_monthly_volume(spark, data_dir))
    assert [row[:5] for row in rows] == [
        (*series, month, counts[series, 2025, month], counts[series, 2024, month])
        for series in sorted(training_series)
        for month in range(1, 13)
    ]
    assert all(0 <= row[5] < math.inf for row in rows)
    assert sum(abs(row[5] - row[3]) for row in rows) < sum(
        abs(row[4] - row[3]) for row in rows
    )


def test_forecast_extrapolates_trend_without_data_leakage(spark):
    past = [("X", "Y", year, 7, 100_000 * (year - 2019)) for year in range(2020, 2025)]
    future = [
        ("X", "Y", 2025, 1, 10**9),
        ("X", "new", 2025, 1, 5),
        ("Z", "Y", 2025, 2, 5),
    ]
    forecast_without_future, forecast_with_future = (
        collect_tuples(
            volume.forecast(create_small_df(spark, rows, MONTHLY_SCHEMA), 2020, 2025),
            "forecast_requests",
        )
        for rows in (past, past + future)
    )
    assert forecast_without_future == forecast_with_future
    assert forecast_without_future[-1][0] == pytest.approx(600_000, rel=0.01)


def test_forecast_is_robust_to_historical_outlier(spark):
    rows = [
        ("X", "Y", year, month, 10**7 if (year, month) == (2022, 7) else 1000)
        for year in range(2020, 2025)
        for month in range(1, 13)
    ]
    forecasts = volume.forecast(
        create_small_df(spark, rows, MONTHLY_SCHEMA), 2020, 2025
    ).collect()
    assert all(950 < row.forecast_requests < 1250 for row in forecasts)


def test_models_score_creation_time_features_with_empty_training_set(
    spark, warehouse, rules
):
    requests_df = rules.categorize(
        clean_requests(make_input_df(spark, [delivery("a")]), rules)
    )
    breach.train(warehouse.model("breach"), requests_df.filter("false"))
    scored_df = breach.score(
        warehouse.model("breach"), requests_df.select(*breach.FEATURES)
    )
    assert collect_tuples(scored_df, "breach_probability") == [(0.5,)]
    category.train(warehouse.model("category"), requests_df.filter("false"))
    predictions_df = category.score(
        warehouse.model("category"), requests_df.select("descriptor", "agency")
    )
    assert collect_tuples(predictions_df, "predicted_category") == [("Other",)]
