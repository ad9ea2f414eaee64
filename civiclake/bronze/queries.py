"""Named queries that load landed JSON into a scratch warehouse and return the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.bronze.drift import load_lines_with_schema_evolution
from civiclake.bronze.load import load_pages
from civiclake.bronze.records import summarize_load
from civiclake.dataset import Dataset
from civiclake.sources.landed import PAGE_ID_COLUMNS
from civiclake.sources.tables import table_path

MAIN_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "due_date",
    "agency",
    "complaint_type",
    "borough",
    "status",
    "latitude",
    "longitude",
    "council_district",
    "police_precinct",
)


def bronze_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze after a full refresh from ``api_pages``."""
    dataset = Dataset(spark, data_dir)
    load_pages(dataset.warehouse, dataset.table("api_pages"), full_refresh=True)
    return dataset.warehouse.bronze.read().drop("page_origin")


def bronze_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed Bronze with ``service_requests``, load ``api_pages`` and return the appended records."""
    dataset = Dataset(spark, data_dir)
    bronze = dataset.warehouse.bronze
    bronze.adopt(table_path(data_dir, "service_requests"))
    base_version = bronze.manifest().version
    load_pages(dataset.warehouse, dataset.table("api_pages"))
    return bronze.changes_since(base_version).added.select(
        *PAGE_ID_COLUMNS, *MAIN_FIELDS, "loaded_at"
    )


def bronze_sample_ingest(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2021, 1, 1),
    max_rows: int = 10_000,
) -> DataFrame:
    """Load a Bronze development sample of the earliest records created at or after ``start``."""
    dataset = Dataset(spark, data_dir)
    pages_df = dataset.table("api_pages")
    load_pages(
        dataset.warehouse, pages_df, full_refresh=True, start=start, max_rows=max_rows
    )
    return dataset.warehouse.bronze.read().select(
        *PAGE_ID_COLUMNS, *MAIN_FIELDS, "loaded_at"
    )


def bronze_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, loaded, skipped and rejected records, and parse failures per fetch day."""
    return summarize_load(Dataset(spark, data_dir).table("api_pages"))


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``feed_lines`` into Bronze with schema evolution and return the field inventory."""
    dataset = Dataset(spark, data_dir)
    return load_lines_with_schema_evolution(
        dataset.warehouse, dataset.table("feed_lines")
    )
