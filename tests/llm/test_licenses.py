"""Tests for the containment join against brute-force template matching. Documents are synthetic."""

import random
import re

import pytest

from civiclake.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


@pytest.mark.parametrize("percent", [60, 90, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = random.Random(percent)
    templates = [
        (f"t{n}", generate_text(n, rng.randint(2, 25), vocabulary=40))
        for n in range(25)
    ]
    blocks = {
        doc_id: [
            generate_text(rng.randrange(10**6), rng.randint(1, 60), 60)
            for _ in range(4)
        ]
        for doc_id in range(60)
    }
    expected = [
        (doc_id, block_index, template_index, len(overlap) / len(template_words))
        for doc_id, texts in blocks.items()
        for block_index, text in enumerate(texts)
        for template_index, template_words in enumerate(
            set(words(template)) for _, template in templates
        )
        if 100 * len(overlap := template_words & set(words(text)))
        >= percent * len(template_words)
    ]
    docs_df = documents(
        spark, [(doc_id, ".\n".join(texts)) for doc_id, texts in blocks.items()]
    )
    matches_df = find_matching_blocks(
        docs_df, [*templates, ("wordless", "...")], percent / 100
    )
    assert expected and sort_rows(expected) == sort_rows(
        matches_df.select(
            "document.doc_id", "block", "template", "containment"
        ).collect()
    )


def test_labels_license_phrases_and_notices(spark):
    wrapped_notice = (
        "# Redistribution and use in source and binary forms, with or without\n"
        "# modification, are allowed provided that the following conditions are met:"
    )
    cases = {
        "Ünder UNDER the\n\nMIT-license; cc_by nc": (
            [("mit", 1), ("cc-by-nc", 5)],
            ["cc-by-nc", "mit"],
            0,
        ),
        f"{generate_text(1, 50_000)}.\nApache License, Version 2.0": (
            [("apache-2", 50_000)],
            ["apache-2"],
            1,
        ),
        "See the GNU Lesser General Public License, version 3.": ([], ["lgpl-3"], 1),
        wrapped_notice: ([], ["bsd"], 18 / 19),
        "Released under the.\nMIT is a school. cc by": ([], [], 0),
    }
    result_df = scan_licenses(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert result_df["mentions", "labels", "score"].collect() == list(cases.values())


def test_edge_case_rows_are_counted_and_labelled_independently(spark):
    notice_rows = [(9006, "All rights reserved"), (None, "All rights reserved")] * 2
    result_df = scan_licenses(documents(spark, EDGE_CASE_ROWS + notice_rows))
    expected = [(doc_id, len(words(text)), []) for doc_id, text in EDGE_CASE_ROWS]
    expected += [(doc_id, 3, ["all-rights-reserved"]) for doc_id, _ in notice_rows]
    assert sort_rows(result_df["doc_id", "n_words", "labels"].collect()) == sort_rows(
        expected
    )


def test_empty_input_or_template_list_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        find_matching_blocks(documents(spark, EDGE_CASE_ROWS), templates=[]).collect()
        == []
    )
