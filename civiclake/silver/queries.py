"""Named queries that load Silver into a scratch warehouse and return the results."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.dataset import Dataset
from civiclake.functions.sql import literal, aliased_exprs
from civiclake.session import create_small_df
from civiclake.silver import load
from civiclake.silver.history import build_version_history
from civiclake.storage.table import Table

MAIN_COLUMNS = (
    "unique_key",
    "row_id",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type",
    "borough",
    "status",
    "response_hours",
    "created_year",
    "created_month",
    "is_open_ticket",
    "has_valid_geo",
    "loaded_at",
)

STATISTICS_SCHEMA = (
    "run_no int, input_rows bigint, deduplicated_rows bigint, dropped_rows bigint,"
    " written_rows bigint"
)


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from ``service_requests`` and return one cleaned, flagged row per request."""
    return _rebuild_silver(Dataset(spark, data_dir)).read().drop("cleaned_at")


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after loading the ``request_batch`` rows created after its high-water mark."""
    dataset = Dataset(spark, data_dir)
    silver = _rebuild_silver(dataset)
    run = load.load_new_requests(silver, dataset.table("request_batch"), dataset.rules)
    from_batch = f"cleaned_at = {literal(run.cleaned_at)}"
    return silver.read().select(*MAIN_COLUMNS, *aliased_exprs(from_batch=from_batch))


def silver_merge_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after merging all of ``request_batch``, labeled inserted, updated or kept."""
    dataset = Dataset(spark, data_dir)
    silver = _rebuild_silver(dataset)
    base_version = silver.manifest().version
    run = load.merge_changes(silver, dataset.table("request_batch"), dataset.rules)

    is_upserted = f"cleaned_at = {literal(run.cleaned_at)}"
    changes = silver.changes_since(base_version)
    existing_keys_df = changes.removed.selectExpr("unique_key", "'updated' AS known_as")
    upserted_df = changes.added.filter(is_upserted).join(
        existing_keys_df, "unique_key", "left"
    )
    unchanged_df = silver.read().filter(f"NOT {is_upserted}")
    return unchanged_df.selectExpr(*MAIN_COLUMNS, "'kept' AS change_kind").union(
        upserted_df.selectExpr(*MAIN_COLUMNS, "coalesce(known_as, 'inserted')")
    )


def silver_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for a full refresh, an incremental load and a load with empty input."""
    dataset = Dataset(spark, data_dir)
    silver = dataset.warehouse.silver
    batch_df = dataset.table("request_batch")
    runs = [
        load.rebuild(silver, dataset.table("service_requests"), dataset.rules),
        load.load_new_requests(silver, batch_df, dataset.rules),
        load.load_new_requests(silver, batch_df.filter("false"), dataset.rules),
    ]
    rows = [
        (
            run_no,
            run.input_rows,
            run.deduplicated_rows,
            run.dropped_rows,
            run.written_rows,
        )
        for run_no, run in enumerate(runs, start=1)
    ]
    return create_small_df(spark, rows, STATISTICS_SCHEMA)


def request_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's agency, type, status and closed date history with validity periods."""
    dataset = Dataset(spark, data_dir)
    dataset.warehouse.history.replace(
        build_version_history(dataset.table("service_requests"), dataset.rules)
    )
    return dataset.warehouse.history.read()


def _rebuild_silver(dataset: Dataset) -> Table:
    if dataset.has("service_requests"):
        load.rebuild(
            dataset.warehouse.silver, dataset.table("service_requests"), dataset.rules
        )
    return dataset.warehouse.silver
