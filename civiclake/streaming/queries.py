"""Named queries that run a streaming job over an entire input table and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.bronze.queries import MAIN_FIELDS
from civiclake.dataset import AS_OF, Dataset
from civiclake.sources.tables import stream_table
from civiclake.streaming import layers, monitor, totals


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's outcome: loaded, or quarantined as malformed or rejected."""
    warehouse = Dataset(spark, data_dir).warehouse
    layers.ingest_lines(
        stream_table(spark, data_dir, "feed_lines"), warehouse
    ).awaitTermination()
    loaded_df = warehouse.bronze.read().selectExpr(
        "line_id", "'loaded' AS outcome", *MAIN_FIELDS, "loaded_at"
    )
    quarantined_df = warehouse.quarantine.read().select(
        "line_id", "outcome", "loaded_at"
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze records with replays removed, keeping every distinct version of a request."""
    warehouse = Dataset(spark, data_dir).warehouse
    bronze_df = stream_table(spark, data_dir, "service_requests")
    layers.drop_replays(bronze_df, warehouse).awaitTermination()
    columns = (
        "row_id",
        "unique_key",
        "created_date",
        "closed_date",
        "status",
        "loaded_at",
    )
    return layers.distinct_deliveries(warehouse).read().select(*columns)


def stream_daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by creation day and category, using only the latest version of each."""
    dataset = Dataset(spark, data_dir)
    return _compute_final_totals(dataset, totals.daily_category_counts(dataset.rules))


def stream_agency_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return open, closed and overdue counts per agency after all closures and reassignments."""
    scorecard_df = _compute_final_totals(
        Dataset(spark, data_dir), totals.agency_scorecard(as_of)
    )
    return scorecard_df.drop("total_seconds")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, invalid borough counts and an alert flag for each load day."""
    warehouse = Dataset(spark, data_dir).warehouse
    bronze_df = stream_table(spark, data_dir, "service_requests")
    monitor.monitor_quality(bronze_df, warehouse).awaitTermination()
    return warehouse.live(monitor.LOAD_QUALITY).read()


def _compute_final_totals(dataset: Dataset, spec: totals.TotalsSpec) -> DataFrame:
    bronze_df = stream_table(dataset.spark, dataset.data_dir, "service_requests")
    totals.maintain_totals(
        bronze_df, dataset.warehouse, dataset.rules, spec
    ).awaitTermination()
    return dataset.warehouse.live(spec.name).read()
