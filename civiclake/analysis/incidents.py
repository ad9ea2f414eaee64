"""Requests that belong together: repeats at one lot, reports of one incident, and hotspots."""

from datetime import timedelta

from pyspark.sql import DataFrame

from civiclake.functions.geo import (
    cell_column,
    cell_row,
    grid_cell,
    explode_forward_neighbours,
)
from civiclake.functions.sql import aliased_exprs
from civiclake.operators.components import connected_components
from civiclake.operators.episodes import sessionize_slots, time_slot
from civiclake.storage.scratch import materialize

# Requests further apart than this are not about the same thing.
MAX_GAP = timedelta(hours=24)

# Map cells per degree: about 50 metres wide for incidents, and 200 for hotspots.
INCIDENT_CELLS_PER_DEGREE = 2048
HOTSPOT_CELLS_PER_DEGREE = 512

# A cell is hot with at least this many times the requests of the average non-empty cell.
HOTSPOT_THRESHOLD_FACTOR = 2


def find_repeat_episodes(silver: DataFrame, gap: timedelta = MAX_GAP) -> DataFrame:
    """Find the runs of two or more complaints of one type at one tax lot."""
    keys = ("bbl", "complaint_type")
    requests = silver.filter("bbl IS NOT NULL AND complaint_type IS NOT NULL")
    slots = sessionize_slots(
        requests,
        keys,
        "created_date",
        "unique_key",
        gap,
        still_open="count_if(is_open_ticket)",
    )
    return (
        slots.filter("NOT is_alone")
        .groupBy(
            *keys,
            *aliased_exprs(
                episode_start="leader.created_date", first_key="leader.unique_key"
            ),
        )
        .agg(
            *aliased_exprs(
                episode_end="max(last_time)",
                total_requests="sum(events)",
                open_requests="sum(still_open)",
            )
        )
        .select(
            *keys,
            "episode_start",
            "episode_end",
            "total_requests",
            "open_requests",
            "first_key",
        )
    )


def assign_incident_groups(silver: DataFrame, gap: timedelta = MAX_GAP) -> DataFrame:
    """Assign each typed request to its incident, named after the earliest request in it.

    Requests of one type are linked if they are at most ``gap`` apart and share a lot or a map
    cell. No pairs are formed: the requests of a lot or a cell chain into episodes, and a request
    that is in one episode of each kind ties the two together.
    """
    requests = materialize(
        silver.filter("complaint_type IS NOT NULL").select(
            "unique_key",
            "created_date",
            "complaint_type",
            *aliased_exprs(
                lot="bbl",
                cell=grid_cell(INCIDENT_CELLS_PER_DEGREE),
                slot=time_slot("created_date", gap),
            ),
        )
    ).rows
    linked = requests
    for place in ("lot", "cell"):
        keys = [place, "complaint_type"]
        placed = requests.filter(f"{place} IS NOT NULL")
        slots = sessionize_slots(
            placed, keys, "created_date", "unique_key", gap
        ).filter("NOT is_alone")
        episodes = slots.selectExpr(
            *keys, "slot", f"leader.unique_key AS {place}_episode"
        )
        linked = linked.join(episodes, [*keys, "slot"], "left")
    linked = materialize(linked.drop("complaint_type", "lot", "cell", "slot")).rows

    ties = connected_components(linked.select("lot_episode", "cell_episode"))
    members = (
        linked.selectExpr("*", "coalesce(lot_episode, cell_episode) AS node")
        .filter("node IS NOT NULL")
        .join(ties, "node", "left")
        .selectExpr(
            "unique_key", "created_date", "coalesce(component, node) AS incident"
        )
    )
    incidents = members.groupBy("incident").agg(
        *aliased_exprs(
            incident_key="min(struct(created_date, unique_key)).unique_key",
            incident_size="count(*)",
        )
    )
    # Joined from files rather than straight from the aggregate, a huge incident can be split.
    grouped = members.join(materialize(incidents).rows, "incident")
    alone = linked.filter("lot_episode IS NULL AND cell_episode IS NULL")
    return grouped.select("unique_key", "incident_key", "incident_size").union(
        alone.selectExpr("unique_key", "unique_key", "1L")
    )


def find_hotspots(silver: DataFrame) -> DataFrame:
    """Join the busy map cells that touch at an edge or corner into regions.

    A region is named after its cell with the smallest row, then column. The city's box has fewer
    than 90,000 cells, which bounds everything after the first count.
    """
    counts = (
        silver.filter("has_valid_geo")
        .groupBy(*aliased_exprs(node=grid_cell(HOTSPOT_CELLS_PER_DEGREE)))
        .agg(*aliased_exprs(cell_requests="count(*)"))
    )
    cells = materialize(counts, requests="coalesce(sum(cell_requests), 0)")
    hot = cells.rows.filter(
        f"cell_requests * {cells.count} >= {HOTSPOT_THRESHOLD_FACTOR * cells.metrics['requests']}"
    )
    touching = hot.select(
        "node", *aliased_exprs(other=explode_forward_neighbours("node"))
    ).join(hot.selectExpr("node AS other"), "other", "left_semi")
    in_region = "OVER (PARTITION BY coalesce(component, node))"
    return (
        hot.join(connected_components(touching), "node", "left")
        .select("*", *aliased_exprs(region=f"min(node) {in_region}"))
        .select(
            *aliased_exprs(cell_row=cell_row("node"), cell_col=cell_column("node")),
            "cell_requests",
            *aliased_exprs(
                region_row=cell_row("region"),
                region_col=cell_column("region"),
                region_cells=f"count(*) {in_region}",
                region_requests=f"sum(cell_requests) {in_region}",
            ),
        )
    )
