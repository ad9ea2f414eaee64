"""Named queries that build Gold tables in a scratch warehouse and return the stored results."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.dataset import AS_OF, Dataset
from civiclake.functions.sql import literal, aliased_exprs
from civiclake.gold import build, fact, marts, refresh
from civiclake.gold.dimensions import (
    AGENCY_INPUTS,
    LOCATION_INPUTS,
    build_agency_labels,
)
from civiclake.gold.star import register_sql_views
from civiclake.operators.merge import upsert
from civiclake.quality.gates import run_model_tests
from civiclake.silver.clean import clean_requests, get_delivery_order_columns
from civiclake.storage.table import Table

REFRESHED_FACT_COLUMNS = (
    "unique_key",
    "fact_key",
    "complaint_type_key",
    "agency_key",
    "location_key",
    "created_date",
    "closed_date",
    "created_year",
    "created_month",
    "response_hours",
    "response_time_bucket",
    "status",
    "is_open_ticket",
    "loaded_at",
)

# Join the small dimensions first so their long keys are pruned before the shuffle on unique_key.
REQUESTS_BY_CATEGORY_AND_BOROUGH = """
    SELECT :stage AS stage, types.complaint_category, agencies.agency_category, places.borough,
           count(*) AS total_requests,
           count_if(fact.is_open_ticket) AS open_requests,
           avg(fact.response_hours) AS avg_response_hours,
           count(DISTINCT silver.bbl) AS distinct_lots
    FROM fact_requests AS fact
    LEFT JOIN dim_complaint_type AS types USING (complaint_type_key)
    LEFT JOIN dim_agency AS agencies USING (agency_key)
    LEFT JOIN dim_location AS places USING (location_key)
    LEFT JOIN silver_requests AS silver USING (unique_key)
    GROUP BY types.complaint_category, agencies.agency_category, places.borough
"""


def gold_full_build(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build and test the full star schema; return each table's row count and requests covered."""
    dataset = Dataset(spark, data_dir)
    gold = dataset.store_gold(as_of)
    run_model_tests(dataset.warehouse, dataset.rules, as_of)
    return build.summarize_gold(gold).select(
        "table_name", "row_count", "requests_covered"
    )


def gold_incremental_build(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize each Gold table, with open and overdue counts, after a refresh for ``request_batch``."""
    dataset = Dataset(spark, data_dir)
    dataset.store_gold(as_of)
    dataset.merge_batch()
    return build.summarize_gold(
        build.build_gold(dataset.warehouse, dataset.rules, as_of)
    )


def warehouse_sql_access(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Query the registered SQL views before and after a refresh for ``request_batch``."""
    dataset = Dataset(spark, data_dir)
    dataset.store_gold(as_of)
    register_sql_views(dataset.warehouse)
    before_df = spark.sql(REQUESTS_BY_CATEGORY_AND_BOROUGH, {"stage": "before"})
    dataset.merge_batch()
    build.build_gold(dataset.warehouse, dataset.rules, as_of)
    return before_df.union(
        spark.sql(REQUESTS_BY_CATEGORY_AND_BOROUGH, {"stage": "after"})
    )


def staged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: the Silver columns that models and analysts may rely on."""
    dataset = Dataset(spark, data_dir)
    return build.stage(clean_requests(dataset.table("service_requests"), dataset.rules))


def fact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request with hashed dimension keys and a response-time bucket."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse.gold("fact_requests")
    table.replace(dataset.gold().fact_requests)
    return table.read().drop("cleaned_at", "refreshed_at")


def dim_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per complaint type with its category, volume and top-decile flag."""
    dataset = Dataset(spark, data_dir)
    return _write_and_read_back(
        dataset, "dim_complaint_type", dataset.gold().dim_complaint_type
    )


def dim_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per agency with its category, closure rate, response times and tier."""
    dataset = Dataset(spark, data_dir)
    return _write_and_read_back(
        dataset, "dim_agency", dataset.gold(saving=AGENCY_INPUTS).dim_agency
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per community board with its volume, open rate, top complaint and centroid."""
    dataset = Dataset(spark, data_dir)
    return _write_and_read_back(
        dataset, "dim_location", dataset.gold(saving=LOCATION_INPUTS).dim_location
    )


def mart_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly response-time percentiles, SLA breach rate and buckets by borough and category."""
    dataset = Dataset(spark, data_dir)
    gold = dataset.gold(saving=marts.RESPONSE_INPUTS)
    return _write_and_read_back(dataset, "mart_response_time", gold.mart_response_time)


def mart_complaint_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, channel mix, changes and rolling average by borough and category."""
    dataset = Dataset(spark, data_dir)
    return _write_and_read_back(
        dataset, "mart_complaint_trends", dataset.gold().mart_complaint_trends
    )


def mart_agency_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the monthly agency scorecard, with overdue counts evaluated at ``as_of``."""
    dataset = Dataset(spark, data_dir)
    gold = dataset.gold(as_of, saving=marts.SCORECARD_INPUTS)
    return _write_and_read_back(
        dataset, "mart_agency_performance", gold.mart_agency_performance
    )


def mart_seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume by category, hour, weekday and month, with category share and hourly index."""
    dataset = Dataset(spark, data_dir)
    return _write_and_read_back(
        dataset, "mart_seasonal_patterns", dataset.gold().mart_seasonal_patterns
    )


def mart_neighborhood_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's request distribution by community board and council district."""
    dataset = Dataset(spark, data_dir)
    return _write_and_read_back(
        dataset,
        "mart_neighborhood_heat_map",
        marts.build_neighborhood_heat_map(dataset.silver()),
    )


def fact_lookback_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = fact.LOOKBACK_DAYS,
) -> DataFrame:
    """Return the fact table after merging ``request_batch`` and refreshing the lookback window."""
    dataset = Dataset(spark, data_dir)
    table = dataset.store_fact()
    silver = dataset.merge_batch()
    return _read_with_refresh_flag(
        table, fact.refresh_lookback(table, silver.read(), as_of, days)
    )


def fact_backfill_months(
    spark: SparkSession,
    data_dir: str,
    first: fact.Month = (2025, 7),
    last: fact.Month = (2025, 12),
) -> DataFrame:
    """Return the fact table after merging ``request_batch`` and backfilling a range of months."""
    dataset = Dataset(spark, data_dir)
    table = dataset.store_fact()
    silver = dataset.merge_batch()
    return _read_with_refresh_flag(
        table, fact.backfill(table, silver.read(), first, last)
    )


def mart_response_time_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response-time mart, then refresh it incrementally for ``request_batch``."""
    dataset = Dataset(spark, data_dir)
    return _build_then_refresh(
        dataset,
        "mart_response_time",
        marts.RESPONSE_INPUTS,
        lambda mart, silver: refresh.refresh_response_time(mart, silver, dataset.rules),
    )


def mart_complaint_trends_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trends mart, then refresh it incrementally for ``request_batch``."""
    dataset = Dataset(spark, data_dir)
    return _build_then_refresh(
        dataset,
        "mart_complaint_trends",
        marts.TREND_INPUTS,
        lambda mart, silver: refresh.refresh_complaint_trends(
            mart, silver, dataset.rules
        ),
    )


def mart_agency_performance_incremental(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the agency scorecard, then refresh it incrementally for ``request_batch``."""
    dataset = Dataset(spark, data_dir)

    def refresh_scorecard(mart: Table, silver: Table) -> None:
        counts_table = dataset.warehouse.monthly_counts("agency_names")
        counts_df = refresh.refresh_counts(
            counts_table, silver, ["agency", "agency_name"]
        )
        agencies = build_agency_labels(counts_df, dataset.rules, weight="requests")
        refresh.refresh_agency_performance(mart, silver, agencies, as_of)

    return _build_then_refresh(
        dataset, "mart_agency_performance", marts.SCORECARD_INPUTS, refresh_scorecard
    )


def _write_and_read_back(dataset: Dataset, name: str, df: DataFrame) -> DataFrame:
    table = dataset.warehouse.gold(name)
    table.replace(refresh.with_refreshed_at(df))
    return table.read().drop("refreshed_at")


def _read_with_refresh_flag(table: Table, refreshed_at: datetime) -> DataFrame:
    was_refreshed = f"refreshed_at = {literal(refreshed_at)}"
    return table.read().select(
        *REFRESHED_FACT_COLUMNS, *aliased_exprs(was_refreshed=was_refreshed)
    )


def _build_then_refresh(
    dataset: Dataset,
    name: str,
    input_columns: Sequence[str],
    refresh_fn: Callable[[Table, Table], None],
) -> DataFrame:
    """Build and refresh one mart in isolation, from a source table of only the columns it needs."""
    mart = dataset.warehouse.gold(name)
    source = dataset.warehouse.table(f"ledgers/{name}", by_month=True)
    history_df = clean_requests(dataset.bronze(), dataset.rules)
    batch_df = clean_requests(dataset.bronze("request_batch"), dataset.rules)
    order_columns = get_delivery_order_columns(history_df)
    source.replace(history_df.select("unique_key", *order_columns, *input_columns))
    refresh_fn(mart, source)
    upsert(
        source,
        batch_df.select("unique_key", *order_columns, *input_columns),
        "unique_key",
        order_columns,
    )
    refresh_fn(mart, source)
    return mart.read().drop("refreshed_at")
