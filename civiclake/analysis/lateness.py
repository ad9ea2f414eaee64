"""What a cursor on the creation time would miss, which tells whether its overlap is long enough."""

from datetime import timedelta

from pyspark.sql import DataFrame

from civiclake.bronze.load import OVERLAP
from civiclake.functions.sql import aliased_exprs
from civiclake.silver.clean import get_delivery_order_columns
from civiclake.storage.scratch import materialize


def audit_late_arrivals(bronze: DataFrame, overlap: timedelta = OVERLAP) -> DataFrame:
    """Split each load day's deliveries into new, overlapping and late against the day's cursor.

    ``late_new_keys`` are the requests that such a cursor would never have seen.
    """
    ids = [
        column for column in get_delivery_order_columns(bronze) if column != "loaded_at"
    ]
    rows = bronze.filter("loaded_at IS NOT NULL").select(
        "*", *aliased_exprs(load_day="date(loaded_at)")
    )
    earlier_days = (
        "OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    days = rows.groupBy("load_day").agg(*aliased_exprs(newest="max(created_date)"))
    # Written, the marks are known to be small, so a day with most of the rows is not shuffled.
    marks = materialize(
        days.select(
            "load_day", *aliased_exprs(cursor_mark=f"max(newest) {earlier_days}")
        )
    )
    cutoff = f"cursor_mark - INTERVAL '{int(overlap.total_seconds())}' SECOND"

    arrival = f"""CASE WHEN created_date < {cutoff} THEN 'late'
                       WHEN created_date <= cursor_mark THEN 'overlap' ELSE 'new' END"""
    counts = (
        rows.join(marks.rows, "load_day")
        .select(*ids, "load_day", "cursor_mark", *aliased_exprs(arrival=arrival))
        .distinct()
        .groupBy("load_day", "cursor_mark")
        .agg(
            *aliased_exprs(
                total_rows="count(*)",
                new_rows="count_if(arrival = 'new')",
                overlap_rows="count_if(arrival = 'overlap')",
                late_rows="count_if(arrival = 'late')",
            )
        )
    )
    missed = (
        rows.groupBy("unique_key")
        .agg(*aliased_exprs(debut="min(struct(load_day, created_date))"))
        .select("debut.*")
        .join(marks.rows, "load_day")
        .groupBy("load_day")
        .agg(*aliased_exprs(late_new_keys=f"count_if(created_date < {cutoff})"))
    )
    return counts.join(missed, "load_day", "left").fillna(0, "late_new_keys")
