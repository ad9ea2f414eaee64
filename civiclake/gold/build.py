"""Build or refresh all eight Gold tables from the stored Silver table."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.gold import dimensions, fact, marts, refresh
from civiclake.gold.star import MODELLED_FIELDS, StoredGold
from civiclake.schemas import SILVER_SCHEMA, SOURCE_FIELDS
from civiclake.session import get_run_timestamp, run_concurrently
from civiclake.sources.rules import Rules
from civiclake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_VIEW = "staged_requests"

# Source fields that no Gold table needs, but that the staging view exposes to analysts.
DETAIL_COLUMNS = (
    "descriptor",
    "location_type",
    "facility_type",
    "incident_address",
    "street_name",
    "city",
    "park_facility_name",
    "park_borough",
    "resolution_description",
    "resolution_action_updated_date",
)


def stage(silver: DataFrame) -> DataFrame:
    """Expose the analytical columns of Silver as the temporary view that the models read."""
    derived_columns = SILVER_SCHEMA.keys() - {*SOURCE_FIELDS, "row_id"}
    view_columns = {*MODELLED_FIELDS, *DETAIL_COLUMNS, *derived_columns}
    view = silver.selectExpr(
        *(column for column in silver.columns if column in view_columns)
    )
    view.createOrReplaceTempView(STAGING_VIEW)
    return view


def build_gold(
    warehouse: Warehouse, rules: Rules, as_of: datetime, *, full_refresh: bool = False
) -> StoredGold:
    """Refresh Gold from Silver: fact and dimensions first, then the marts.

    Only changed month partitions are reprocessed unless ``full_refresh`` is set; the result is the
    same. The agency and location dimensions are the exception: their exact medians need a full scan
    of a few columns whenever Silver changes. Every table records the ID of the build that last
    refreshed it, so readers can detect an incomplete build.
    """
    build_id = get_run_timestamp().isoformat()
    _build_fact_and_dimensions(warehouse, rules, build_id, full_refresh)
    _build_marts(warehouse, rules, as_of, build_id, full_refresh)
    log.info("Gold built as of %s", as_of)
    return StoredGold.read(warehouse)


def build_heat_map(warehouse: Warehouse) -> int:
    """Overwrite the heat-map mart, which no report reads, and return its row count."""
    heat_map = marts.build_neighborhood_heat_map(warehouse.gold("fact_requests").read())
    return warehouse.gold("mart_neighborhood_heat_map").replace(
        refresh.with_refreshed_at(heat_map)
    )


def summarize_gold(gold: StoredGold) -> DataFrame:
    """Return each Gold table's row count and its covered, open and overdue request counts.

    The open and overdue counts are null for tables that do not track them.
    """
    metric_exprs = {
        "requests_covered": {
            **dict.fromkeys(gold._fields, "total_requests"),
            "fact_requests": "1",
            "mart_response_time": "total_closed_requests",
        },
        "open_requests": {
            "fact_requests": "int(is_open_ticket)",
            "mart_complaint_trends": "open_requests",
            "mart_agency_performance": "open_requests",
        },
        "overdue_requests": {"mart_agency_performance": "overdue_requests"},
    }

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        sums = {
            metric: (
                f"coalesce(sum({exprs[name]}), 0)" if name in exprs else "bigint(NULL)"
            )
            for metric, exprs in metric_exprs.items()
        }
        return df.select(
            *aliased_exprs(table_name=literal(name), row_count="count(*)", **sums)
        )

    return reduce(DataFrame.union, map(summarize_table, gold._fields, gold))


def _build_fact_and_dimensions(
    warehouse: Warehouse, rules: Rules, build_id: str, full_refresh: bool
) -> None:
    silver = warehouse.silver
    version = silver.manifest().version
    requests = stage(silver.read(version))

    def write_fact() -> None:
        table = warehouse.gold("fact_requests")
        last_processed_version = table.manifest().notes.get("silver_version")
        if full_refresh or last_processed_version is None:
            fact.rebuild(table, requests, build=build_id, silver_version=version)
        else:
            removed_months = table.partitions() - silver.partitions()
            months = (
                silver.changed_partitions(last_processed_version, version)
                | removed_months
            )
            if months:
                fact.refresh_months(
                    table, requests, months, build=build_id, silver_version=version
                )
            else:
                table.annotate(build=build_id, silver_version=version)

    def write_dim(
        name: str, build_df: Callable[[], DataFrame], fingerprint: str = ""
    ) -> None:
        table = warehouse.gold(name)
        inputs = {"silver_version": version, "definition": fingerprint}
        if full_refresh or table.manifest().notes.get("basis") != inputs:
            table.replace(build_df(), basis=inputs, build=build_id)
        else:
            table.annotate(build=build_id)

    def build_complaint_types() -> DataFrame:
        table = warehouse.monthly_counts("complaint_types")
        keys = ["complaint_type"]
        counts = refresh.refresh_counts(table, silver, keys, full_refresh=full_refresh)
        return dimensions.complaint_types(counts, rules, weight="requests")

    build_agencies = partial(dimensions.agencies, requests, rules)
    jobs = [
        write_fact,
        lambda: write_dim(
            "dim_complaint_type",
            build_complaint_types,
            rules.category_rules.fingerprint(),
        ),
        lambda: write_dim(
            "dim_agency", build_agencies, rules.agency_groups.fingerprint()
        ),
        lambda: write_dim(
            "dim_location",
            lambda: refresh.with_refreshed_at(dimensions.build_locations(requests)),
        ),
    ]
    run_concurrently(warehouse.spark, jobs)


def _build_marts(
    warehouse: Warehouse,
    rules: Rules,
    as_of: datetime,
    build_id: str,
    full_refresh: bool,
) -> None:
    gold = warehouse.gold
    options = {"full_refresh": full_refresh, "build": build_id}
    fact_table = gold("fact_requests")
    agencies = gold("dim_agency").read()
    types = gold("dim_complaint_type").read()

    def with_category(df: DataFrame) -> DataFrame:
        return df.join(
            types["complaint_type_key", "complaint_category"], "complaint_type_key"
        )

    def with_agency(df: DataFrame) -> DataFrame:
        return df.join(agencies["agency_key", "agency"], "agency_key")

    def write_seasonal_patterns() -> None:
        counts = refresh.refresh_counts(
            warehouse.monthly_counts("times_of_week"),
            fact_table,
            marts.TIME_OF_WEEK_KEYS,
            with_category,
            definition=rules.category_rules.fingerprint(),
            full_refresh=full_refresh,
        )
        patterns = marts.build_seasonal_patterns(counts, weight="requests")
        gold("mart_seasonal_patterns").replace(
            refresh.with_refreshed_at(patterns), build=build_id
        )

    jobs = [
        lambda: refresh.refresh_response_time(
            gold("mart_response_time"), fact_table, rules, with_category, **options
        ),
        lambda: refresh.refresh_complaint_trends(
            gold("mart_complaint_trends"), fact_table, rules, with_category, **options
        ),
        lambda: refresh.refresh_agency_performance(
            gold("mart_agency_performance"),
            fact_table,
            agencies,
            as_of,
            with_agency,
            **options,
        ),
        write_seasonal_patterns,
    ]
    run_concurrently(warehouse.spark, jobs)
