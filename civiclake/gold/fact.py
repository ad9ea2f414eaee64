"""Build and incrementally refresh the fact table, which has one row per request."""

from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame

from civiclake.functions.keys import surrogate_key
from civiclake.functions.sql import literal, aliased_exprs
from civiclake.functions.times import duration_bucket
from civiclake.operators.merge import partition_filter_sql, upsert
from civiclake.schemas import MONTH_COLUMNS
from civiclake.session import get_run_timestamp
from civiclake.storage.scratch import staged
from civiclake.storage.table import Table

LOOKBACK_DAYS = 3

# A (year, month) pair.
type Month = tuple[int, int]


def dimension_keys() -> list[Column]:
    """Return the three surrogate keys that link a Silver row to the dimensions."""
    return aliased_exprs(
        complaint_type_key=surrogate_key("complaint_type"),
        agency_key=surrogate_key("agency"),
        location_key=surrogate_key("borough", "community_board"),
    )


def fact_rows(silver: DataFrame, refreshed_at: datetime) -> DataFrame:
    """Project Silver rows to fact rows. The dimension keys are hashes, so no joins are needed."""
    return silver.select(
        "unique_key",
        *aliased_exprs(fact_key=surrogate_key("unique_key")),
        *dimension_keys(),
        "created_date",
        "closed_date",
        "due_date",
        "created_year",
        "created_month",
        "created_day",
        "created_hour",
        "created_dow",
        "is_weekend",
        "is_after_hours",
        "response_hours",
        *aliased_exprs(response_time_bucket=duration_bucket("response_hours")),
        "status",
        "is_open_ticket",
        "open_data_channel_type",
        "borough",
        "community_board",
        "council_district",
        "police_precinct",
        "incident_zip",
        "latitude",
        "longitude",
        "has_valid_geo",
        "has_unknown_borough",
        "has_null_complaint_type",
        "has_negative_response_time",
        "loaded_at",
        "cleaned_at",
        *aliased_exprs(refreshed_at=literal(refreshed_at)),
    )


def rebuild(fact_table: Table, silver: DataFrame, **notes: Any) -> None:
    """Overwrite the fact table from a stored Silver table, reusing its layout to avoid a shuffle."""
    fact_table.draft(fact_rows(silver, get_run_timestamp()), clustered=True).replace(
        **notes
    )


def refresh_months(
    fact_table: Table, silver: DataFrame, months: set[Month], **notes: Any
) -> None:
    """Overwrite the given month partitions of the fact table from a stored Silver table.

    ``months`` must include both the old and the new month of any request that changed partition.
    """
    fact_df = fact_rows(
        silver.filter(partition_filter_sql(MONTH_COLUMNS, months)), get_run_timestamp()
    )
    fact_table.draft(fact_df, clustered=True).replace_partitions(months, **notes)


def refresh_lookback(
    fact_table: Table, silver: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> datetime:
    """Upsert the requests created in the last ``days`` days and return the refresh timestamp."""
    refreshed_at = get_run_timestamp()
    start = as_of - timedelta(days=days)
    recent_df = silver.filter(
        f"{_month_number()} >= {_month_number(start.year, start.month)}"
        f" AND created_date >= {literal(start)}"
    )
    upsert(fact_table, fact_rows(recent_df, refreshed_at), "unique_key")
    return refreshed_at


def backfill(
    fact_table: Table, silver: DataFrame, start_month: Month, end_month: Month
) -> datetime:
    """Upsert the requests that fall in an inclusive month range in either the fact table or Silver.

    Requests that have moved out of the range are also updated from Silver. Returns the refresh
    timestamp.
    """
    refreshed_at = get_run_timestamp()
    range_filter = f"{_month_number()} BETWEEN {_month_number(*start_month)} AND {_month_number(*end_month)}"
    updates_df = silver.filter(range_filter)
    existing_keys = fact_table.read().filter(range_filter).select("unique_key")
    with staged(
        existing_keys.join(updates_df, "unique_key", "left_anti")
    ) as moved_keys:
        if moved_keys.count:
            updates_df = updates_df.unionByName(
                silver.join(moved_keys.rows, "unique_key", "left_semi")
            )
        upsert(fact_table, fact_rows(updates_df, refreshed_at), "unique_key")
    return refreshed_at


def _month_number(
    year: int | str = "created_year", month: int | str = "created_month"
) -> str:
    return f"({year} * 12 + {month})"
