"""Tests for quality signals against pure Python, and for cutoff guarantees. Texts are synthetic."""

import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql.functions import col

from civiclake.llm import quality
from civiclake.session import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_signals_match_reference_implementation(spark):
    rng = random.Random(2)
    parts = ["a ", "b ", "A ", "#|", "\n", "\r\n", " \n", "😀", "\u2003"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(150)]
    at_repeat_limit = " ".join(["a b c d e"] * 2 + [f"w{n}" for n in range(40)])
    texts += ["x " * n for n in range(4, 8)] + [
        at_repeat_limit,
        generate_text(1, 50_000),
        "a b " * 20_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    signals_df = quality.compute_quality_signals(documents(spark, rows)).select(
        "doc_id", *SIGNALS
    )
    assert sort_rows(signals_df.collect()) == sort_rows(
        (n, *reference_signals(text)) for n, text in rows
    )


def test_max_allowed_errors_matches_exact_binomial_tail(spark):
    def reference_max_errors(trials: int) -> int:
        outcomes, tail, errors = 20**trials, 0, -1
        while 1000 * tail <= outcomes:
            errors += 1
            tail += comb(trials, errors) * 19 ** (trials - errors)
        return errors - 1

    sample_sizes = [0, 1, 134, 135, 500, 20_000]
    trials_df = create_small_df(spark, zip(sample_sizes), "n long")
    result_df = trials_df.select("n", quality.max_allowed_errors(col("n"), 0.05, 0.001))
    assert dict(result_df.collect()) == {
        n: reference_max_errors(n) for n in sample_sizes
    }


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels, where low-quality documents have one symbol per two words.

    In the "code" stratum, about a tenth of the good documents have the same ratio.
    """
    rows, labels = [], []
    for lang, size in {"en": 400, None: 400, "code": 400, "rare": 40}.items():
        for index in range(size):
            is_low_quality = index % 4 == 0
            has_symbols = is_low_quality or (lang == "code" and index % 10 == 1)
            labels.append((len(rows), int(not is_low_quality)))
            rows.append(
                (len(rows), generate_text(len(rows), 40) + "#" * 20 * has_symbols, lang)
            )
    edge_case_labels = [(None, 1), (1, None), (1, 1), (77_777, 0)]
    return documents(spark, rows + EDGE_CASE_ROWS), make_labels_df(
        spark, labels + edge_case_labels
    )


def test_rule_applies_only_to_strata_with_certified_false_rejection_rate(corpus):
    assessed_df = quality.assess_quality(*corpus)
    rejected_df = assessed_df.filter("NOT kept AND doc_id BETWEEN 0 AND 9000")
    assert sort_rows(
        rejected_df.groupBy("stratum", "broken_rules").count().collect()
    ) == sort_rows([("en", "symbols_per_word", 100), (None, "symbols_per_word", 100)])
    assert rejected_df.filter("doc_id % 4 != 0").count() == 0
    assert assessed_df.filter("base_failed AND NOT kept").count() == len(EDGE_CASE_ROWS)


def test_higher_false_rejection_limit_enables_rule_in_noisy_stratum(corpus):
    docs_df, labels_df = corpus
    risk = quality.RiskControl(
        max_false_rejection=0.3, grid={"symbols_per_word": (0.5, 0.25)}
    )
    cutoffs_df = quality.calibrate_cutoffs(
        quality.compute_quality_signals(docs_df), labels_df, risk
    )
    (row,) = cutoffs_df.filter("stratum = 'code'").collect()
    assert row.cutoffs == {"symbols_per_word": 0.25}
    assert (row.good, row.good_rejected, row.bad_rejected) == (300, 40, 100)
    assert 40 <= row.tolerated < 0.3 * 300


def test_calibration_certifies_cutoffs_at_minimum_sample_size(spark):
    # With two strata the significance level is 0.0125, between 0.95 ** 86 and 0.95 ** 85.
    rows, labels = [], []
    for lang, num_good in {"enough": 86, "one short": 85}.items():
        for is_low_quality in [False] * num_good + [True] * 5:
            labels.append((len(rows), int(not is_low_quality)))
            rows.append(
                (
                    len(rows),
                    generate_text(len(rows), 40) + "#" * 20 * is_low_quality,
                    lang,
                )
            )
    signals_df = quality.compute_quality_signals(documents(spark, rows))
    (row,) = quality.calibrate_cutoffs(
        signals_df, make_labels_df(spark, labels)
    ).collect()
    assert (row.stratum, row.good, row.tolerated, row.bad_rejected) == (
        "enough",
        86,
        0,
        5,
    )
    assert row.cutoffs == {
        rule: min(cutoffs) for rule, cutoffs in quality.CUTOFF_GRID.items()
    }


def test_filtering_keeps_all_columns(corpus):
    filtered_df = quality.drop_low_quality(*corpus)
    assert filtered_df.columns == corpus[0].columns
    assert filtered_df.filter("kept = 'extra'").count() == 1240 - 200


def test_only_base_rules_apply_without_labels(spark):
    low_quality_row, empty_labels_df = (
        1,
        generate_text(1, 40) + "#" * 99,
    ), make_labels_df(spark, [])
    assert (
        quality.assess_quality(
            documents(spark, [low_quality_row] * 2), empty_labels_df
        )[
            "kept",
        ].collect()
        == [(True,)] * 2
    )
    assert quality.assess_quality(documents(spark, []), empty_labels_df).collect() == []
