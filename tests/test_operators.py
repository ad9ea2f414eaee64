"""Tests that compare the skew-resistant operators with brute-force reference implementations."""

import random
from fractions import Fraction
from itertools import groupby, pairwise

import pytest

from civiclake.operators.components import connected_components
from civiclake.operators.grouping import get_mode_per_group
from civiclake.operators.lookup import ExactRules, SubstringRules
from civiclake.operators.percentiles import with_percentiles
from civiclake.operators.runs import collapse_runs
from civiclake.operators.series import fill_gaps
from civiclake.session import create_small_df
from tests.support import reference_components, collect_tuples


def reference_percentile(values: list[int], percent: int) -> Fraction | None:
    ordered = sorted(value for value in values if value is not None)
    if not ordered:
        return None
    rank, weight = divmod(Fraction(percent * (len(ordered) - 1), 100), 1)
    return ordered[rank] + weight * (
        ordered[min(rank + 1, len(ordered) - 1)] - ordered[rank]
    )


@pytest.mark.parametrize("band_width", [1, 50, 10**12])
def test_percentiles_are_exact_for_any_band_width(spark, band_width):
    rng = random.Random(band_width)
    groups = {
        None: [5, 10**11],
        "single": [7],
        "nulls": [None, None],
        "hot": [3] * 1000 + [rng.randint(-500, 500) for _ in range(2000)] + [None],
    } | {
        str(size): [rng.randint(-99, 999) for _ in range(size)] for size in range(2, 25)
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = create_small_df(spark, pairs, "name string, seconds bigint")
    percents = (0, 25, 50, 95, 100)
    result_df = with_percentiles(
        df.select("name").distinct(), df, ["name"], "seconds", percents, band_width
    )
    assert {name: percentiles for name, *percentiles in result_df.collect()} == {
        name: [reference_percentile(values, percent) for percent in percents]
        for name, values in groups.items()
    }


@pytest.mark.parametrize("rows_per_task", [10**6, 12])
def test_collapse_runs_matches_reference_with_and_without_key_splitting(
    spark, rows_per_task
):
    rng = random.Random(2)
    states = {
        "steady": ["a"] * 60,
        "restless": [rng.choice(["a", "b", None]) for _ in range(90)],
        "streaky": [state for state in "abab" for _ in range(rng.randint(5, 30))],
        "small": ["a", None, None, "a"],
    }
    rows = [
        (key, *entry) for key, values in states.items() for entry in enumerate(values)
    ]
    rows_with_duplicates = rows + rows[::4] + rows[:1] * 50
    events_df = create_small_df(
        spark, rows_with_duplicates, "key string, place int, value string"
    ).selectExpr(
        "key", "struct(nullif(place, 0) AS place) AS position", "struct(value) AS state"
    )
    expected = []
    for key, values in states.items():
        runs = [
            list(run) for _, run in groupby(enumerate(values), lambda entry: entry[1])
        ]
        for run_no, (run, next_run) in enumerate(pairwise([*runs, [(None,)]]), start=1):
            expected.append(
                (key, run_no, run[0][1], len(run), run[0][0] or None, next_run[0][0])
            )
    result_df = collapse_runs(events_df, "key", rows_per_task)
    columns = (
        "key",
        "run_no",
        "state.value",
        "length",
        "start.place",
        "next_start.place",
    )
    assert collect_tuples(result_df, *columns) == sorted(expected)


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_connected_components_handles_long_chains_and_hubs(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    edges = list(pairwise(range(150))) + [(200, leaf) for leaf in range(201, 300)]
    edges += [(rng.randint(400, 500), rng.randint(400, 500)) for _ in range(60)]
    edges_df = create_small_df(
        spark, [*edges, *edges[:9], (7, None), (900, 900)], "a bigint, b bigint"
    )
    labels = collect_tuples(connected_components(edges_df), "component", "node")
    components = [
        [node for _, node in members]
        for _, members in groupby(labels, lambda row: row[0])
    ]
    assert sorted(components) == sorted(
        sorted(nodes) for nodes in reference_components(edges) if len(nodes) > 1
    )


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_inlined_and_joined_rules_produce_same_results(spark, inline_limit):
    df = create_small_df(
        spark, zip(["A", "B", "IT'S 5%", "THEATER PARK", "", None]), "x string"
    )
    aliases_df = create_small_df(
        spark, [("A", "B"), ("B", "C"), ("IT'S 5%", "$")], "a string, b string"
    )
    mapped_df = ExactRules(aliases_df, inline_limit).apply(df, "x", "x", "x")
    assert collect_tuples(mapped_df) == [
        (None,),
        ("",),
        ("$",),
        ("B",),
        ("C",),
        ("THEATER PARK",),
    ]

    rule_rows = [
        (2, "PARK", "parks"),
        (1, "HEAT", "heat"),
        (3, "%", "percent"),
        (4, "_", "never"),
    ]
    rules = SubstringRules(
        create_small_df(spark, rule_rows, "a bigint, b string, c string"), inline_limit
    )
    matched_df = rules.apply(df, "x", "y", "NULL").filter("y IS NOT NULL")
    assert collect_tuples(matched_df) == [
        ("IT'S 5%", "percent"),
        ("THEATER PARK", "heat"),
    ]
    assert rules.results() == ["heat", "never", "parks", "percent"]
    rules_subset = SubstringRules(
        create_small_df(spark, rule_rows[1:], "a bigint, b string, c string"),
        inline_limit,
    )
    assert rules.fingerprint() != rules_subset.fingerprint()


def test_empty_rule_tables_fall_back_to_defaults(spark):
    df = create_small_df(spark, [("A",)], "x string")
    aliases = ExactRules(create_small_df(spark, [], "a string, b string"))
    categories = SubstringRules(
        create_small_df(spark, [], "a bigint, b string, c string")
    )
    unchanged_df = aliases.apply(df, "x", "x", "x")
    assert collect_tuples(categories.apply(unchanged_df, "x", "y", "'-'")) == [
        ("A", "-")
    ]


def test_mode_breaks_ties_by_code_point_and_ignores_nulls(spark):
    rows = [(1, value) for value in ("a", "a", "B", "B", "A", None, None, None)] + [
        (None, None)
    ]
    result_df = get_mode_per_group(
        create_small_df(spark, rows, "key int, x string"), ["key"], "x"
    )
    assert collect_tuples(result_df) == [(None, None, 0), (1, "B", 3)]


def test_gaps_are_filled_with_zeros(spark):
    counts_df = create_small_df(
        spark, [("a", 2, 5), ("a", 4, 6)], "key string, period int, n bigint"
    )
    assert collect_tuples(fill_gaps(counts_df, ["key"], "period"), "period", "n") == [
        (2, 5),
        (3, 0),
        (4, 6),
    ]
    padded_rows = collect_tuples(
        fill_gaps(counts_df, ["key"], "period", "1", "5"), "period", "n"
    )
    assert padded_rows == [(1, 0), (2, 5), (3, 0), (4, 6), (5, 0)]
