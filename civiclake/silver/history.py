"""Request version history (SCD Type 2). Silver itself keeps only the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civiclake.functions.sql import aliased_exprs
from civiclake.operators.runs import collapse_runs
from civiclake.silver.clean import get_delivery_order_columns, standardize_codes
from civiclake.sources.rules import Rules

TRACKED_COLUMNS = ("agency", "complaint_type", "status", "closed_date")


def build_version_history(bronze: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per request version, starting a new version when a tracked column changes.

    Text is standardized first, so a spelling variant does not create a new version.
    """
    return versions(standardize_codes(bronze, rules), TRACKED_COLUMNS)


def versions(deliveries: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Collapse a request's consecutive deliveries with equal tracked values into versions."""
    events = deliveries.select(
        "unique_key",
        *aliased_exprs(
            position=f"struct({', '.join(get_delivery_order_columns(deliveries))})",
            state=f"struct({', '.join(tracked_columns)})",
        ),
    )
    return collapse_runs(events, "unique_key").select(
        "unique_key",
        *aliased_exprs(version_no="int(run_no)"),
        "state.*",
        *aliased_exprs(
            deliveries="length",
            valid_from="start.loaded_at",
            valid_to="next_start.loaded_at",
            is_current="next_start IS NULL",
        ),
    )
