"""Streaming data quality monitor for load days that breach the Bronze suite's thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civiclake.functions.sql import literal, aliased_exprs, sql_in
from civiclake.quality.suites import MIN_NON_NULL_RATIO, MIN_VALID_LOCATION_RATIO
from civiclake.storage.warehouse import Warehouse
from civiclake.streaming.runner import start
from civiclake.vocabulary import SOURCE_BOROUGHS

LOAD_QUALITY = "load_quality"


def load_quality(bronze_df: DataFrame) -> DataFrame:
    """Count null types, null agencies and invalid boroughs per load day, and flag breaches."""

    def below_threshold(invalid_col: str, total_col: str, min_ratio: float) -> str:
        return f"try_divide({total_col} - {invalid_col}, {total_col}) < {literal(min_ratio)}"

    breaches = (
        below_threshold("null_type_rows", "total_rows", MIN_NON_NULL_RATIO),
        below_threshold("null_agency_rows", "total_rows", MIN_NON_NULL_RATIO),
        below_threshold("bad_borough_rows", "borough_rows", MIN_VALID_LOCATION_RATIO),
    )
    daily_df = bronze_df.groupBy(*aliased_exprs(load_day="date(loaded_at)")).agg(
        *aliased_exprs(
            total_rows="count(*)",
            null_type_rows="count_if(complaint_type IS NULL)",
            null_agency_rows="count_if(agency IS NULL)",
            borough_rows="count(borough)",
            bad_borough_rows=f"count_if(NOT {sql_in('borough', SOURCE_BOROUGHS)})",
        )
    )
    return daily_df.select(
        "*", *aliased_exprs(alert=f"coalesce({' OR '.join(breaches)}, false)")
    )


def monitor_quality(
    bronze_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the live table of daily data quality metrics.

    Replayed rows count too, so this is a plain streaming aggregation with one state row per day.
    """
    sink = warehouse.live(LOAD_QUALITY)
    checkpoint = warehouse.checkpoint(LOAD_QUALITY)
    return start(
        load_quality(bronze_df),
        checkpoint,
        sink.replace,
        interval,
        output_mode="complete",
    )
