"""Tests for the language model against pure-Python n-gram counts. Texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from civiclake.llm.language_model import BUCKETS_PER_LENGTH, score_documents
from civiclake.llm.ngram_counts import pack, unpack
from tests.llm.corpora import ASCII_LOWER, EDGE_CASE_ROWS, documents, generate_text

TRAINING_FILTER = "doc_id % 5 != 0"


def trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWER)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class Counts:
    def __init__(self, texts: list):
        self.grams = Counter(
            g[n:] for text in texts for g in trigrams(text) for n in range(3)
        )
        self.contexts = Counter(gram[:-1] for gram in self.grams.elements())
        self.outcomes = 1 + sum(len(gram) == 1 for gram in self.grams)

    def event(self, gram: tuple, held_out: "Counts") -> tuple[int, list[float]]:
        bucket, estimates = 0, [1 / self.outcomes]
        for suffix in (gram[2:], gram[1:], gram):
            context_count = self.contexts[suffix[:-1]] - held_out.contexts[suffix[:-1]]
            estimates.append(
                (self.grams[suffix] - held_out.grams[suffix]) / max(context_count, 1)
            )
            if context_count and len(suffix) > 1:
                bucket = (
                    (len(suffix) - 1) * BUCKETS_PER_LENGTH
                    + context_count.bit_length()
                    - 1
                )
        return bucket, estimates


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    phrases = [generate_text(seed, 4, vocabulary=200) for seed in range(60)]
    texts = [
        f"{' '.join(rng.choices(phrases, k=15))} {generate_text(n, 10)}"
        for n in range(100)
    ]
    shuffled = " ".join(rng.sample(texts[0].split(), 70))
    return [
        *enumerate(texts),
        (100, shuffled),
        (101, generate_text(7, 30_000)),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def training(rows):
    return [text for doc_id, text in rows if doc_id is not None and doc_id % 5]


@pytest.fixture(scope="module")
def scored(scattered, rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("civiclake.llm.ngram_counts.WORDS_PER_SHARD", 5000)
        return score_documents(documents(scattered, rows), expr(TRAINING_FILTER))


def test_scores_match_reference_implementation(scored, rows, training):
    counts = Counts(training)
    empty_counts = Counts([])
    expected = {}
    total = counts.contexts[()]
    for doc_id, text in rows:
        score = 0
        for bucket, estimates in (
            counts.event(gram, empty_counts) for gram in trigrams(text)
        ):
            num_components = bucket // BUCKETS_PER_LENGTH + 2
            uniform_weights = [1 / num_components] * num_components + [0] * (
                4 - num_components
            )
            score += log10(
                np.dot(scored.weights.get(bucket, uniform_weights), estimates)
            )
        token_counts = [counts.grams[gram[2:]] for gram in trigrams(text)]
        unigram_score = sum(
            log10((n + 0.1) / (total + 0.1 * counts.outcomes)) for n in token_counts
        )
        expected[doc_id, len(token_counts)] = (
            sum(map(bool, token_counts)),
            total,
            unigram_score,
            score,
        )
    score_rows = scored.scores.collect()
    assert len(score_rows) == len(rows)
    for row in score_rows:
        actual = row.n_known, row.train_tokens, row.unigram_score, row.score
        assert actual == pytest.approx(expected[row.doc_id, row.n_tokens], rel=1e-9)


def test_weights_match_exact_em_on_leave_one_out_likelihood(scored, training):
    counts = Counts(training)
    events = defaultdict(list)
    for text in training:
        doc_counts = Counts([text])
        for bucket, estimates in (
            counts.event(gram, doc_counts) for gram in trigrams(text)
        ):
            events[bucket].append(estimates)
    assert scored.weights.keys() == events.keys()
    log_likelihood_gap = 0
    for bucket, estimates in events.items():
        probs = np.array(estimates)
        em_weights = np.full(4, 0.25)
        for _ in range(500):
            em_weights = (probs * em_weights / (probs @ em_weights)[:, None]).mean(
                axis=0
            )
        assert sum(scored.weights[bucket]) == pytest.approx(1)
        log_likelihood_gap += np.log2(
            (probs @ em_weights) / (probs @ scored.weights[bucket])
        ).sum()
    assert log_likelihood_gap / counts.contexts[()] < 0.005


def test_conditional_probabilities_sum_to_one(scored, training):
    counts = Counts(training)
    empty_counts = Counts([])
    vocabulary = [gram[0] for gram in counts.grams if len(gram) == 1] + ["unseen"]
    for context in [
        (0, 0),
        trigrams(training[0])[3][:2],
        ("unseen", "de"),
        ("de", "unseen"),
    ]:
        events = [counts.event((*context, word), empty_counts) for word in vocabulary]
        total = sum(
            np.dot(scored.weights[bucket], estimates) for bucket, estimates in events
        )
        assert total == pytest.approx(1)


def test_context_improves_scores_on_held_out_but_not_shuffled_text(scored):
    held_out = {
        row.doc_id: row for row in scored.scores.filter("NOT trained").collect()
    }
    assert all(held_out[n].score > held_out[n].unigram_score for n in range(0, 100, 5))
    assert held_out[100].perplexity > 2 * held_out[0].perplexity


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    untrained_df = score_documents(
        documents(spark, [(1, "a b")]), lit(None), order=2
    ).scores
    assert untrained_df["n_known", "unigram_score", "score"].collect() == [(0, 0, 0)]
    assert (
        score_documents(documents(spark, []), lit(True), order=1).scores.collect() == []
    )


@pytest.mark.parametrize("values", [[], [0], [1, 2**63 - 1, -(2**63), 256]])
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values
