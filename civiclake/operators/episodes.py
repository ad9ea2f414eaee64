"""Sessionize events into episodes, for groups of any size.

Time is bucketed into slots as wide as the maximum gap. Events in the same slot always belong to the
same episode, so they are aggregated before the shuffle. The window that links slots then processes
one row per slot, regardless of how many events a group has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from civiclake.functions.sql import aliased_exprs


def time_slot(time_col: str, max_gap: timedelta) -> Column:
    """Return the index of the slot that contains a wall-clock timestamp."""
    seconds = f"CAST({time_col} - TIMESTAMP_NTZ '0001-01-01' AS BIGINT)"
    return expr(f"{seconds} DIV {int(max_gap.total_seconds())}")


def sessionize_slots(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    max_gap: timedelta,
    **aggregates: str,
) -> DataFrame:
    """Aggregate each group's events by ``slot`` and assign each slot to an episode.

    An episode is a maximal run in which consecutive events are at most ``max_gap`` (in whole
    seconds) apart. It is identified by its ``leader``: the ``time_col`` and ``id_col`` of its first
    event, with ties broken by the smallest id. Each slot also has its number of ``events``, its
    ``last_time``, the given ``aggregates``, and ``is_alone``, which flags single-event episodes.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY slot"
    max_gap_sql = f"INTERVAL '{int(max_gap.total_seconds())}' SECOND"
    slots_df = events_df.groupBy(
        *keys, *aliased_exprs(slot=time_slot(time_col, max_gap))
    ).agg(
        *aliased_exprs(
            opener=f"min(struct({time_col}, {id_col}))",
            last_time=f"max({time_col})",
            events="count(*)",
        ),
        *aliased_exprs(**aggregates),
    )
    gap_before = f"opener.{time_col} - lag(last_time) OVER ({window_spec})"
    gap_after = f"lead(opener.{time_col}) OVER ({window_spec}) - last_time"
    is_start, is_end = (
        f"coalesce({gap} > {max_gap_sql}, true)" for gap in (gap_before, gap_after)
    )
    first_event = f"last(if(starts, opener, NULL), true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        slots_df.select("*", *aliased_exprs(starts=is_start, ends=is_end))
        .select(
            "*",
            *aliased_exprs(
                leader=first_event, is_alone="starts AND ends AND events = 1"
            ),
        )
        .drop("opener", "starts", "ends")
    )
