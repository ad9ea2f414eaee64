"""Test incidents and hotspots against brute-force results, and estimates against error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product
from math import floor

import pytest

from civiclake.analysis import queries
from civiclake.analysis.service import estimate_time_to_close
from civiclake.silver.clean import clean_requests
from tests import odd_rows
from tests.support import (
    at,
    reference_components,
    run_reference_sql,
    delivery,
    make_input_df,
    collect_tuples,
    write_inputs,
)

DAY = timedelta(hours=24)


def generate_clustered_requests() -> list[dict]:
    """Generate requests on a few lots and grid cells, many exactly or just over 24 hours apart."""
    rng = random.Random(4)
    return [
        delivery(
            f"crowd-{i}",
            created_date=at("2023-03-01")
            + rng.randrange(160) * DAY / 2
            + timedelta(microseconds=rng.randrange(2)),
            complaint_type=rng.choice(["Rodent", "rodent ", "Graffiti"]),
            bbl=rng.choice([None, "hot", "hot", "2", "3"]),
            latitude=rng.choice([None, 40.5, 40.5004, 40.5005, 40.502]),
            longitude=-74.0,
        )
        for i in range(500)
    ]


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    rows = (
        odd_rows.generate_edge_case_tables()["service_requests"]
        + generate_clustered_requests()
    )
    folder = tmp_path_factory.mktemp("crowded")
    return write_inputs(folder, data_root / "sf0.01", True, service_requests=rows)


@pytest.fixture(scope="module")
def requests(data_dir) -> list[dict]:
    return run_reference_sql(data_dir, "silver_full_refresh")


def cell(request: dict, cells_per_degree: int) -> tuple[int, int] | None:
    if not request["has_valid_geo"]:
        return None
    return floor(request["latitude"] * cells_per_degree), floor(
        request["longitude"] * cells_per_degree
    )


def test_incident_groups_match_pairwise_comparison(spark, data_dir, requests):
    nodes_by_blocking_key, edges = defaultdict(list), []
    for request in requests:
        if request["complaint_type"] is not None:
            node = request["created_date"], request["unique_key"]
            edges.append((node, node))
            for location in {request["bbl"], cell(request, 2048)} - {None}:
                nodes_by_blocking_key[request["complaint_type"], location].append(node)
    for nodes in nodes_by_blocking_key.values():
        edges += [(a, b) for a, b in combinations(nodes, 2) if abs(a[0] - b[0]) <= DAY]
    expected = [
        (key, min(group)[1], len(group))
        for group in reference_components(edges)
        for _, key in group
    ]
    assert max(size for *_, size in expected) > 10
    assert collect_tuples(queries.duplicate_incident_groups(spark, data_dir)) == sorted(
        expected
    )


def test_hotspot_regions_match_reference_components(spark, data_dir, requests):
    counts = Counter(filter(None, (cell(request, 512) for request in requests)))
    hot_cells = {
        coords
        for coords, count in counts.items()
        if count * len(counts) >= 2 * counts.total()
    }
    offsets = list(product((-1, 0, 1), repeat=2))
    edges = [
        ((row, col), (row + dy, col + dx))
        for row, col in hot_cells
        for dy, dx in offsets
    ]
    expected = [
        (
            *coords,
            counts[coords],
            *min(region),
            len(region),
            sum(counts[member] for member in region),
        )
        for region in reference_components(
            [edge for edge in edges if edge[1] in hot_cells]
        )
        for coords in region
    ]
    assert max(row[5] for row in expected) > 2
    assert collect_tuples(queries.hotspot_regions(spark, data_dir)) == sorted(expected)


def test_approx_percentile_rank_error_is_within_one_percent(spark, data_dir, requests):
    hours = defaultdict(list)
    for request in requests:
        if not request["is_open_ticket"]:
            hours["city", None].append(request["response_hours"])
            hours["agency", request["agency"]].append(request["response_hours"])
    del hours["agency", None]
    rows = queries.approx_response_percentiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(list(hours))
    for scope, agency, closed_count, *estimates in rows:
        sorted_hours = sorted(hours[scope, agency])
        assert closed_count == len(sorted_hours) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates, strict=True):
            assert (
                bisect_left(sorted_hours, estimate) <= (quantile + 0.01) * closed_count
            )
            assert (
                bisect_right(sorted_hours, estimate) >= (quantile - 0.01) * closed_count
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, requests):
    groups = defaultdict(list)
    for request in requests:
        for year in (request["created_year"], None) if request["borough"] else ():
            groups[request["borough"], year].append(request)
    rows = queries.approx_distinct_lots(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(list(groups))
    for borough, year, total, *estimates in rows:
        assert total == len(groups[borough, year])
        for column, estimate in zip(("bbl", "complaint_type"), estimates, strict=True):
            exact = len({request[column] for request in groups[borough, year]} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_time_to_close_accounts_for_open_tickets(spark, rules):
    closures = {"QUICK": ["05 10:00"] * 3, "PICKY": ["04 11:00", None, None]}
    rows = [
        delivery(
            f"{agency}{i}", agency=agency, closed_date=closed and f"2024-03-{closed}"
        )
        for agency, times in closures.items()
        for i, closed in enumerate(times)
    ]
    ranking = estimate_time_to_close(
        clean_requests(make_input_df(spark, rows), rules), at("2024-04-01")
    ).collect()
    assert [(row.agency, row.median_hours) for row in ranking] == [
        ("PICKY", None),
        ("QUICK", 24),
    ]
