"""Fuzzy matching tests against a dynamic programming reference. All texts are synthetic."""

import random

import numpy as np
import pytest

from civiclake.llm import decontamination as leaks
from civiclake.session import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def reference_edit_distance(pattern: str, text: str) -> int:
    codepoints = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (codepoints != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        num_deleted, inserted = rng.choice([(1, ""), (0, "x"), (1, "é"), (1, "😀")])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def test_bit_parallel_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(200):
        pattern, text = (
            "".join(rng.choices("abé", k=rng.randint(n, 150))) for n in (1, 0)
        )
        assert leaks.substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize(
    ("percent", "chars_per_pass"), [(10, 10**6), (25, 500), (0, 10**6)]
)
def test_matches_equal_brute_force_results(spark, percent, chars_per_pass):
    rng = random.Random(percent)
    items = [
        (n, generate_text(n, num_words))
        for n, num_words in enumerate([8, 9, 14, 25, 40, 70])
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(150):
        _, item = rng.choice(items)
        passage = apply_random_edits(
            item, len(item) * percent // 100 + rng.randint(-2, 3), rng
        )
        prefix, suffix = (
            generate_text(rng.randrange(99, 999), rng.choice([0, 9])) for _ in "ab"
        )
        rows.append(
            (doc_id, f"{prefix} {rng.choice([passage, passage.upper()])}! {suffix}")
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in rows
        for item_id, item in items
        if (distance := reference_edit_distance(item, leaks.normalise(text or "")))
        <= len(item) * percent // 100
    ]
    benchmark_df = benchmark(
        spark, [*items, items[0], (7, None), (8, ""), (9, "the same")]
    )
    matches_df = leaks.find_benchmark_matches(
        documents(spark, rows),
        benchmark_df,
        percent / 100,
        chars_per_pass=chars_per_pass,
    )
    assert 30 < len(expected)
    assert sort_rows(
        matches_df["doc_id", "item_id", "distance"].collect()
    ) == sort_rows(expected)


def test_flags_and_drops_only_rows_containing_full_item(spark):
    item = generate_text(1, 30)
    partial_rows = [(3, item[: len(item) // 2]), (4, item[len(item) // 2 :])]
    contaminated = [
        (1, f"{generate_text(2, 60_000)} {item}"),
        (None, item),
        (9006, item),
        (9006, item),
    ]
    docs_df = (
        documents(spark, [*contaminated, *partial_rows, *EDGE_CASE_ROWS])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    matches_df = leaks.find_benchmark_matches(docs_df, benchmark(spark, [(None, item)]))
    flagged_df = leaks.flag_contaminated(docs_df, matches_df)
    assert flagged_df.count() == docs_df.count()
    assert sort_rows(
        flagged_df.filter("contaminated")["doc_id",].collect()
    ) == sort_rows(row[:1] for row in contaminated)
    clean_df = leaks.drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df["doc_id", "text"].collect()) == sort_rows(
        partial_rows + EDGE_CASE_ROWS
    )


def test_empty_documents_or_benchmark_returns_no_matches(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        leaks.find_benchmark_matches(
            documents(spark, rows), benchmark(spark, [])
        ).count()
        == 0
    )
    assert (
        leaks.find_benchmark_matches(
            documents(spark, []), benchmark(spark, rows)
        ).count()
        == 0
    )
