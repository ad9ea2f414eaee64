"""Transform Bronze deliveries into Silver rows with one scan and one shuffle.

Invalid values are set to null and flagged; requests are never dropped for data quality issues.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civiclake.functions.parsing import parse_as
from civiclake.functions.sql import identifier, aliased_exprs, sql_in
from civiclake.functions.text import clean_text, trim_to_null
from civiclake.functions.times import elapsed_hours
from civiclake.operators.grouping import get_latest_per_key
from civiclake.schemas import DELIVERY_ORDER, SILVER_SCHEMA, TIME_FIELDS
from civiclake.sources.rules import Rules
from civiclake.vocabulary import BOROUGHS, LATITUDE_RANGE, LONGITUDE_RANGE, OFFICE_HOURS

# Categorical fields used as grouping keys, so their values must be normalized.
CODED_FIELDS = (
    "agency",
    "complaint_type",
    "descriptor",
    "borough",
    "status",
    "facility_type",
    "location_type",
    "open_data_channel_type",
    "park_borough",
)

# Human-readable fields whose case and internal whitespace are preserved.
FREE_TEXT_FIELDS = (
    "incident_address",
    "street_name",
    "cross_street_1",
    "cross_street_2",
    "city",
    "landmark",
    "resolution_description",
    "agency_name",
)


def clean_requests(
    bronze: DataFrame,
    rules: Rules,
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the latest delivery of each request, cleaned and enriched.

    Descriptive text fields are optional, and columns outside the Silver schema pass through.
    ``deduplicate`` is an alternative to ``latest_deliveries`` and must return the same rows.
    """
    # Standardize codes before the window, which blocks predicate pushdown. If this ran after it,
    # the optimizer would inline the text cleaning expressions into every filter on those columns.
    requests = (
        bronze.transform(type_times)
        .transform(standardize_codes, rules)
        .transform(deduplicate or latest_deliveries)
        .transform(trim_free_text)
        .transform(blank_faulty_values)
        .transform(enrich)
    )
    available_columns = requests.columns
    schema_columns = [column for column in SILVER_SCHEMA if column in available_columns]
    extra_columns = [
        column for column in available_columns if column not in SILVER_SCHEMA
    ]
    return requests.selectExpr(*schema_columns, *map(identifier, extra_columns))


def clean_deliveries(bronze: DataFrame, rules: Rules) -> DataFrame:
    """Clean and enrich every delivery without deduplicating. Supports streaming DataFrames."""
    deliveries = standardize_codes(type_times(bronze), rules)
    return (
        deliveries.transform(trim_free_text)
        .transform(blank_faulty_values)
        .transform(enrich)
    )


def get_delivery_order_columns(*dfs: DataFrame) -> list[str]:
    """Return the delivery ordering columns present in any of the given DataFrames."""
    available_columns = {column for df in dfs for column in df.columns}
    return [column for column in DELIVERY_ORDER if column in available_columns]


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the latest delivery per request by load time, breaking ties by highest delivery ID."""
    return get_latest_per_key(
        deliveries, "unique_key", get_delivery_order_columns(deliveries)
    )


def type_times(deliveries: DataFrame) -> DataFrame:
    """Parse any timestamp columns that an upstream loader left as strings."""
    string_columns = [
        name
        for name, dtype in deliveries.dtypes
        if name in TIME_FIELDS and dtype == "string"
    ]
    if not string_columns:
        return deliveries
    return deliveries.withColumns(
        {name: parse_as(name, "timestamp_ntz") for name in string_columns}
    )


def standardize_codes(deliveries: DataFrame, rules: Rules) -> DataFrame:
    """Normalize categorical fields and resolve complaint type and status aliases."""
    coded_columns = [name for name in deliveries.columns if name in CODED_FIELDS]
    df = deliveries.withColumns({name: clean_text(name) for name in coded_columns})
    df = rules.type_aliases.apply(
        df, "complaint_type", "complaint_type", "complaint_type"
    )
    return rules.status_aliases.apply(df, "status", "status", "status")


def trim_free_text(requests: DataFrame) -> DataFrame:
    """Trim the free-text fields."""
    text_columns = [name for name in requests.columns if name in FREE_TEXT_FIELDS]
    return requests.withColumns({name: trim_to_null(name) for name in text_columns})


def blank_faulty_values(requests: DataFrame) -> DataFrame:
    """Null out unknown boroughs, closed dates before creation and coordinates outside the city."""
    closed_before_created = "coalesce(closed_date < created_date, false)"
    in_city_bounds = f"""coalesce(
        latitude BETWEEN {LATITUDE_RANGE[0]}D AND {LATITUDE_RANGE[1]}D
        AND longitude BETWEEN {LONGITUDE_RANGE[0]}D AND {LONGITUDE_RANGE[1]}D, false)"""
    return requests.withColumns(
        {
            "borough": expr(f"if({sql_in('borough', BOROUGHS)}, borough, NULL)"),
            "closed_date": expr(f"if({closed_before_created}, NULL, closed_date)"),
            "latitude": expr(f"if({in_city_bounds}, latitude, NULL)"),
            "longitude": expr(f"if({in_city_bounds}, longitude, NULL)"),
            "has_negative_response_time": expr(closed_before_created),
            "has_valid_geo": expr(in_city_bounds),
        }
    )


def enrich(requests: DataFrame) -> DataFrame:
    """Add the response time, calendar columns derived from ``created_date`` and null flags."""
    opening_hour, closing_hour = OFFICE_HOURS
    return requests.select(
        "*",
        *aliased_exprs(
            response_hours=elapsed_hours("created_date", "closed_date"),
            created_year="year(created_date)",
            created_month="month(created_date)",
            created_day="day(created_date)",
            created_hour="hour(created_date)",
            created_dow="weekday(created_date)",
            is_weekend="weekday(created_date) >= 5",
            is_after_hours=f"hour(created_date) < {opening_hour} OR hour(created_date) >= {closing_hour}",
            is_open_ticket="closed_date IS NULL",
            has_unknown_borough="borough IS NULL",
            has_null_complaint_type="complaint_type IS NULL",
        ),
    )
