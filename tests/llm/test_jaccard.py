"""Tests for the Jaccard similarity join against a brute-force reference. Texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations, islice, permutations
from unittest.mock import patch

import pytest

from civiclake.llm import set_join
from civiclake.llm.jaccard import (
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_documents,
)
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import reference_components

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        tokens = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWER))
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        return {tuple(tokens[start : start + shingle_size]) for start in starts}

    sets = [get_shingles(text) for _, text in rows]
    min_similarity = Fraction(threshold)
    links = [
        (a, b)
        for a, b in permutations(range(len(rows)), 2)
        if sets[a] and len(sets[a] & sets[b]) >= min_similarity * len(sets[a] | sets[b])
    ]
    components = {
        index: component
        for component in reference_components(links)
        for index in component
    }
    expected = []
    for index, (doc_id, _) in enumerate(rows):
        member_ids = {rows[member][0] for member in components.get(index, [index])} - {
            None
        }
        n_links = sum(a == index for a, _ in links)
        expected.append(
            (doc_id, len(sets[index]), min(member_ids, default=None), n_links)
        )
    return sort_rows(expected)


def generate_near_duplicates() -> list[tuple]:
    """Generate edited, truncated and extended near-threshold copies, and a sliding-window chain."""
    rng = random.Random(1)
    texts = ["x", "X", "x y", "x y z", "a " * 50, "a " * 9]
    for group_seed in range(12):
        original = generate_text(group_seed, rng.choice([8, 30, 60, 120])).split()
        for _ in range(14):
            words = (
                original[rng.randrange(3) :]
                + generate_text(99, rng.randrange(6)).split()
            )
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(["p", "q"])
            texts.append(" ".join(words))
    chain_words = generate_text(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)]
    texts += [
        f"{generate_text(60, 80)} {generate_text(seed, 12)}" for seed in range(61, 70)
    ]
    # Templates with unique suffixes: similar, linked only via the bare template, or dissimilar.
    for template_seed, suffix_len, include_template in [
        (70, 1, 0),
        (71, 8, 1),
        (72, 8, 0),
        (73, 18, 1),
        (74, 18, 0),
    ]:
        for copy in range(4 + include_template):
            suffix = [
                f"value-{template_seed}-{copy}-{n}"
                for n in range(suffix_len * (copy < 4))
            ]
            texts.append(" ".join([generate_text(template_seed, 100), *suffix]))
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *EDGE_CASE_ROWS]


def crowd(words: list[str], size: int) -> list[str]:
    """Build a cluster of near-duplicates, each ending in a unique word pair from a shared pool."""
    suffixes = islice(combinations([f"end{n}" for n in range(40)], 2), size)
    return [" ".join([*words, *suffix]) for suffix in suffixes]


@pytest.mark.parametrize(
    ("session", "words", "threshold", "shape"),
    [
        ("spark", 3, "0.9", {}),
        ("scattered", 5, "0.8", {"fragments": 3, "sets_per_bundle": 2}),
    ],
)
def test_components_and_links_match_brute_force(
    request, session, words, threshold, shape
):
    rows = generate_near_duplicates()
    docs_df = documents(request.getfixturevalue(session), rows)
    result_df = find_similar_documents(docs_df, words, float(threshold), **shape)
    assert sort_rows(result_df.select(*COLUMNS).collect()) == brute_force_components(
        rows, words, threshold
    )


@pytest.fixture
def compared():
    """Record the bundle count and tile count for each pass of the join."""
    pass_counts = []
    original_compare = set_join._compare

    def compare_spy(sets, tiles, *args):
        pass_counts.append((sets.select("bundle").distinct().count(), tiles.count()))
        return original_compare(sets, tiles, *args)

    with patch.object(set_join, "_compare", compare_spy):
        yield pass_counts


def test_grouping_preserves_links_to_and_between_large_clusters(scattered, compared):
    words = [f"w{n}" for n in range(400)]
    # Two clusters bridged by a single text, one just below the threshold, and a transitive chain.
    texts = [
        *crowd(words[:100], 120),
        *crowd(words[14:114], 120),
        *crowd(words[27:127], 120),
    ]
    texts += [" ".join(words[7:107]), *crowd(words[200:300], 120)]
    texts += [" ".join(words[start : start + 100]) for start in range(208, 280, 8)]
    texts += [" ".join(words[200 : 200 + size]) for size in (60, 81, 82)]
    rows = [*enumerate(texts, 20_000), *generate_near_duplicates()]
    groups_df = find_duplicate_groups(
        documents(scattered, rows), 1, 0.8, fragments=3, sets_per_bundle=3
    )
    expected = sort_rows(row[:3] for row in brute_force_components(rows, 1, "0.8"))
    assert sort_rows(groups_df.select(*COLUMNS[:3]).collect()) == expected
    assert len(compared) == 2


def test_grouping_large_cluster_compares_one_tile_per_bundle(spark, compared):
    docs_df = documents(spark, enumerate(crowd([f"w{n}" for n in range(100)], 700)))
    groups_df = find_duplicate_groups(docs_df, words=1, sets_per_bundle=8)
    assert groups_df.groupBy("component_id").count().collect() == [(0, 700)]
    (num_bundles, first_pass_tiles), (_, second_pass_tiles) = compared
    assert num_bundles > 80 and (first_pass_tiles, second_pass_tiles) == (
        num_bundles,
        0,
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = [f"w{n}" for n in range(60_000)]
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
        (4, " ".join(tokens)),
        (5, " ".join(tokens[:54_000])),
        (6, " ".join(tokens[6_001:])),
    ]
    result_df = find_similar_documents(documents(spark, rows), words=1, threshold=0.9)
    assert dict(result_df["doc_id", "component_id"].collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
    }


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_text(1, 200)
    docs_df = documents(
        spark, [(5, text), (4, f"{text} more"), (None, text), *EDGE_CASE_ROWS]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df["doc_id", "text"].collect()) == sort_rows(
        {(4, f"{text} more"), *EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []
    assert find_duplicate_groups(documents(spark, [])).collect() == []
