"""Named queries that train on historical requests and return predictions alongside actuals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.dataset import Dataset
from civiclake.functions.sql import literal, aliased_exprs
from civiclake.models import breach, category, volume
from civiclake.storage.scratch import materialize

TRAINING_END = datetime(2025, 1, 1)


def predict_sla_breach(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return the SLA outcome and predicted breach probability of each closed holdout request."""
    dataset = Dataset(spark, data_dir)
    model = dataset.warehouse.model("sla_breach")
    closed_df = dataset.silver().filter("NOT is_open_ticket")
    columns = ("unique_key", "created_date", "response_hours", *breach.FEATURES)
    requests_df = materialize(closed_df.select(*columns)).rows
    is_training = f"created_date < {literal(training_end)}"
    breach.train(model, requests_df.filter(is_training))
    holdout_df = requests_df.filter(f"NOT {is_training}").select(
        "unique_key", *breach.FEATURES, *aliased_exprs(breached=breach.BREACHED)
    )
    return breach.score(model, holdout_df).drop(*breach.FEATURES)


def predict_missing_category(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict a category for requests with no complaint type, and for holdout requests as a test."""
    dataset = Dataset(spark, data_dir)
    model = dataset.warehouse.model("category")
    silver_df = dataset.rules.with_complaint_category(
        dataset.silver(also=["descriptor"])
    )
    columns = (
        "unique_key",
        "created_date",
        "descriptor",
        "agency",
        "complaint_category",
    )
    requests_df = materialize(silver_df.select(*columns)).rows
    is_training = (
        f"complaint_category IS NOT NULL AND created_date < {literal(training_end)}"
    )
    category.train(model, requests_df.filter(is_training))
    scoring_df = requests_df.filter(f"NOT ({is_training})").select(
        "unique_key",
        "descriptor",
        "agency",
        *aliased_exprs(actual_category="complaint_category"),
    )
    return category.score(model, scoring_df).drop("descriptor", "agency")


def forecast_monthly_volume(
    spark: SparkSession, data_dir: str, first_year: int = 2020, year: int = 2025
) -> DataFrame:
    """Forecast ``year`` by month, borough and category, with actual and prior-year counts."""
    return volume.forecast(
        Dataset(spark, data_dir).gold().mart_complaint_trends, first_year, year
    )
