"""Test column expressions against values computed by hand or with exact arithmetic."""

import random
from fractions import Fraction
from math import floor

import pytest

from civiclake.functions import geo, times
from civiclake.functions.keys import NULL_KEY, surrogate_key
from civiclake.functions.numbers import percent_change, unweighted_mean, ratio
from civiclake.functions.parsing import json_value, parse_as
from civiclake.functions.sql import identifier, literal
from civiclake.functions.text import WHITE_SPACE, clean_text, trim_to_null
from civiclake.session import create_small_df
from tests.support import at


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on column ``x`` against an input-to-output map."""

    def assert_results(expression, cases: dict, data_type: str = "string") -> None:
        rows = (
            create_small_df(spark, zip(cases), f"x {data_type}")
            .select("x", expression)
            .collect()
        )
        assert dict(map(tuple, rows)) == cases

    return assert_results


def test_clean_text_follows_unicode_rules(check):
    cases = {
        "  noise  -  x\t": "NOISE - X",
        "": None,
        "   ": None,
        None: None,
        "a b ": "A B",
    }
    cases |= {
        "straße": "STRASSE",
        "café": "CAFÉ",
        "a\u200b": "A\u200b",
        "a\x1f": "A\x1f",
    }
    check(
        clean_text("x"),
        cases | {f"{space}a{space * 2}b{space}": "A B" for space in WHITE_SPACE},
    )


def test_trim_to_null_preserves_case_and_inner_whitespace(check):
    cases = {
        " Main  St ": "Main  St",
        "": None,
        WHITE_SPACE: None,
        "~é": "~é",
        "x": "x",
        "à": "à",
    }
    cases |= {f"a{space}": "a" for space in WHITE_SPACE} | {
        f"{space}a": "a" for space in WHITE_SPACE
    }
    check(trim_to_null("x"), cases)


def test_long_strings_are_cleaned_without_truncation(check):
    text = "word " * 50_000 + " " * 50_000 + "end"
    check(clean_text("x"), {text: "WORD " * 50_000 + "END"})
    check(trim_to_null("x"), {f"\u3000{text}\n": text})


def test_timestamp_parsing_preserves_wall_clock_time(check):
    valid_cases = {
        "2024-01-02": at("2024-01-02"),
        "2024-01-02 03:04:05": at("2024-01-02 03:04:05"),
        "2024-01-02T03:04:05.678Z": at("2024-01-02 03:04:05.678"),
        "2024-01-02T03:04:05.123456789-05:00": at("2024-01-02 03:04:05.123456"),
        "2024-03-10T02:30:00": at("2024-03-10 02:30"),
    }
    invalid_inputs = [
        "bad",
        "",
        "2024",
        "2024-1-2",
        "2023-02-29",
        "2024-01-02T03:04",
        "2024-01-02T24:00:00",
    ]
    invalid_inputs += ["2024-01-02T03:04:05+0500", "2024-01-02\n", "0000-01-01", None]
    check(parse_as("x", "timestamp_ntz"), valid_cases | dict.fromkeys(invalid_inputs))


def test_numeric_parsing_returns_null_for_invalid_formats(check):
    bigint_cases = {"7": 7, " -07 ": -7, "+7": 7} | dict.fromkeys(
        ["7.0", "Zone 7", "", "9" * 20, "٧"]
    )
    check(parse_as("x", "bigint"), bigint_cases)
    double_cases = {" 40.5 ": 40.5, "-.5": -0.5, "7": 7.0, "1.0E-4": 0.0001}
    check(
        parse_as("x", "double"),
        double_cases | dict.fromkeys(["40,5", "NaN", "Infinity", "7d", "."]),
    )


def test_json_must_be_exactly_one_value(check):
    # The malformed JSON is intentional test data.
    invalid_inputs = [
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1,]",
        "[1",
        "1",
        '{"a": 1}',
        "",
        "null",
        None,
    ]
    check(
        json_value("x", "array<int>"),
        {" [1, 2]\n": [1, 2], "[]": []} | dict.fromkeys(invalid_inputs),
    )


def test_ratio_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [(1005, 1000), (-1005, 1000), (-1, 1000), (10**18 + 5, 10**6)]
    pairs += [(3618 * 10**12 + offset, 3600 * 10**12) for offset in (-1, 0, 1)]
    pairs += [
        (rng.randint(-9999, 9999), rng.choice([8, 200, 3600, 7])) for _ in range(500)
    ]
    rows = (
        create_small_df(spark, pairs, "a bigint, b bigint")
        .select("*", ratio("a", "b", 2))
        .collect()
    )
    for numerator, denominator, actual in rows:
        hundredths = floor(abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2))
        assert repr(actual) == repr(
            (-hundredths if numerator < 0 else hundredths) / 100
        )


def test_percent_change_is_null_for_zero_or_null_baseline(check):
    check(
        percent_change("15", "x"), {10: 50.0, 0: None, None: None, 16: -6.3}, "bigint"
    )


def test_unweighted_mean_is_exact_and_ignores_nulls(spark):
    df = create_small_df(spark, zip([0.1, 0.2, 1.15, 1.15, None]), "x double")
    assert df.select(unweighted_mean("x")).first()[0] == 0.7


def test_surrogate_keys_are_never_null(check):
    check(surrogate_key("x", "7"), {None: "4b7c1eb1692ef6e26481d87a2e0f1a11"})
    check(surrogate_key("x"), {None: NULL_KEY})


def test_duration_bucket_upper_bounds_are_inclusive(check):
    cases = {None: None, 0.0: "SAME_DAY", 24.0: "SAME_DAY", 24.01: "WITHIN_3_DAYS"}
    cases |= {72.0: "WITHIN_3_DAYS", 168.0: "WITHIN_1_WEEK", 720.0: "WITHIN_1_MONTH"}
    check(times.duration_bucket("x"), cases | {720.1: "OVER_1_MONTH"}, "double")


def test_elapsed_hours_uses_whole_wall_clock_seconds(check):
    start = literal(at("2024-03-10 01:30:00.9"))
    cases = {at("2024-03-10 01:30:02.1"): 1 / 3600, at("2024-03-10 03:30:00.9"): 2.0}
    check(times.elapsed_hours(start, "x"), cases, "timestamp_ntz")


def test_literals_and_identifiers_escape_special_characters(spark):
    text = "it's a \\ `${env:HOME}` \n é -- 😀"
    row = (
        spark.range(1).selectExpr(f"{literal(text)} AS {identifier('a `b`.c')}").first()
    )
    assert row.asDict() == {"a `b`.c": text}


def test_grid_cells_decode_in_every_hemisphere(spark):
    points = [(40.7, -73.9), (-33.9, 151.2), (-0.001, -0.001), (0.0, 0.0)]
    cells_df = create_small_df(spark, points, "latitude double, longitude double")
    cells_df = cells_df.withColumn("cell", geo.grid_cell(512))
    actual = cells_df.select(geo.cell_row("cell"), geo.cell_column("cell")).collect()
    assert actual == [(floor(lat * 512), floor(lon * 512)) for lat, lon in points]
