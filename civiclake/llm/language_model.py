"""Score documents with a word n-gram language model trained on the corpus itself.

The model uses deleted interpolation (Jelinek and Mercer, 1980). A token's probability is a mixture
of the uniform distribution and the maximum-likelihood estimates of each order. The weights are
bucketed by the length of the longest context seen in training and by that context's count, in
powers of two. They are fitted with expectation-maximisation (EM) on leave-one-out event counts:
each training document is removed from the counts in turn and predicted from the rest.

No n-grams are pruned, and only the weights (a few hundred numbers) are collected to the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from civiclake.llm.corpus import saved, temporary_steps
from civiclake.llm.ngram_counts import (
    WordBlock,
    aggregate_corpus_counts,
    extend_ngrams,
    map_with_totals,
    build_word_blocks,
)
from civiclake.llm.words import find_run_starts
from civiclake.storage.scratch import MaterializedResult

# Arbitrary hash values for the start-of-document and end-of-document tokens.
START = np.uint64(0x243F6A8885A308D3)
END = np.uint64(0x13198A2E03707344)

BUCKETS_PER_LENGTH = 64
UNIGRAM_SMOOTHING = 0.1

# Held-out events are grouped by their estimates, each quantised to half a bit and stored in 7 bits.
LEVELS_PER_BIT, LEVEL_BITS = 2, 7
UNSEEN_LEVEL = 2**LEVEL_BITS - 1
MAX_ORDER = 5

EM_STEPS, EM_TOLERANCE = 200, 1e-6

SCORES_SCHEMA = (
    "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long,"
    " unigram_score double, score double"
)


@dataclass(frozen=True)
class ScoringResult:
    """Document scores and per-bucket weights for the uniform component and each n-gram order."""

    scores: DataFrame
    weights: dict[int, list[float]]


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3
) -> ScoringResult:
    """Train on the documents where ``is_training`` is true, then score all documents.

    Text is split on ASCII whitespace, A-Z is lower-cased, and an end token is appended. Each row of
    ``docs`` produces ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``unigram_score`` (log10 probability under add-0.1 unigrams, as a baseline),
    ``score`` (log10 probability under the model) and ``perplexity``. Training documents contribute
    to their own counts, so only compare scores between documents with the same ``trained`` value.

    Null or empty text has only the end token; long text is not truncated. A null ``is_training`` is
    treated as false. IDs may be null or duplicated, and duplicate rows are counted each time. Other
    columns are ignored. With no training documents every score is 0. Empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    trained = coalesce(is_training, lit(False)).alias("trained")
    document = struct(col("doc_id").cast("long").alias("doc_id"), trained)
    with temporary_steps() as materialize:
        blocks = build_word_blocks(
            docs.select(document.alias("document"), "text"), materialize
        )
        count_fns = [partial(_count_training_ngrams, n) for n in range(1, order + 1)]
        totals = [
            aggregate_corpus_counts(blocks, count_fn, materialize)
            for count_fn in count_fns
        ]
        train_tokens = totals[0].metrics["total"]
        vocab_size = totals[0].metrics["distinct_keys"] + 1
        weights = _fit_weights(blocks, totals, train_tokens, vocab_size)
        score_fn = partial(
            _score_block, _build_weight_table(weights, order), train_tokens, vocab_size
        )
        scores = saved(map_with_totals(blocks, totals, score_fn, SCORES_SCHEMA)).rows
    return ScoringResult(
        scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)")), weights
    )


class _Tokens:
    """The tokens of all documents in a block, flattened into one array."""

    def __init__(self, block: WordBlock):
        self.lengths = block.lengths + 1
        self.values = np.insert(block.words, np.cumsum(block.lengths), END)
        self.owners = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.last = np.cumsum(self.lengths) - 1
        self.first = self.last - block.lengths
        self.trained = np.repeat(
            np.asarray(block.documents.field("trained")), self.lengths
        )

    def grams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
        ngrams = self.values
        yield ngrams
        for _ in range(1, order):
            ngrams = extend_ngrams(self._previous(ngrams, START), self.values)
            yield ngrams

    def places(self, order: int) -> Iterator[np.ndarray]:
        """Like ``grams``, but yield indices into the block's sorted distinct n-grams."""
        for ngrams in self.grams(order):
            yield np.unique(ngrams, return_inverse=True)[1]

    def own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Count how often each token's n-gram occurs in its own document."""
        sorted_keys = np.sort(ngram_indices << 32 | np.arange(len(ngram_indices)))
        positions = sorted_keys & 0xFFFFFFFF
        run_starts = find_run_starts(sorted_keys - positions + self.owners[positions])
        run_lengths = np.diff(run_starts, append=len(ngram_indices))
        counts = np.empty_like(ngram_indices)
        counts[positions] = np.repeat(run_lengths, run_lengths)
        return counts

    def estimates(
        self, counts: Sequence[np.ndarray], total_tokens: np.ndarray | int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Compute each token's bucket and per-order probability estimates from n-gram counts."""
        buckets = np.zeros(len(self.values), np.int64)
        estimates = [counts[0] / np.maximum(total_tokens, 1)]
        for context_length in range(1, len(counts)):
            # The context count is the preceding n-gram's count; START occurs as often as END.
            context_counts = self._previous(
                counts[context_length - 1], counts[0][self.last]
            )
            estimates.append(counts[context_length] / np.maximum(context_counts, 1))
            bucket = (
                context_length * BUCKETS_PER_LENGTH + np.frexp(context_counts)[1] - 1
            )
            buckets = np.where(context_counts > 0, bucket, buckets)
        return buckets, estimates

    def _previous(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.first] = fill_value
        return shifted


def _count_training_ngrams(
    order: int, block: WordBlock
) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(block)
    *_, ngrams = tokens.grams(order)
    keys, ngram_indices = np.unique(ngrams, return_inverse=True)
    return keys, np.bincount(ngram_indices[tokens.trained], minlength=len(keys))


def _fit_weights(
    blocks: MaterializedResult,
    totals: Sequence[MaterializedResult],
    train_tokens: int,
    vocab_size: int,
) -> dict[int, list[float]]:
    order = len(totals)

    def fit_bucket(events: pa.Table) -> pa.Table:
        packed_levels = events["levels"].to_numpy()
        levels = np.stack(
            [packed_levels >> LEVEL_BITS * n & UNSEEN_LEVEL for n in range(order)]
        )
        estimates = np.where(levels == UNSEEN_LEVEL, 0, 2 ** (-levels / LEVELS_PER_BIT))
        component_probs = np.vstack([np.full(len(events), 1 / vocab_size), estimates])
        bucket = events["bucket"][0].as_py()
        weights = _run_em(
            component_probs,
            events["tokens"].to_numpy(),
            _uniform_weights(bucket, order),
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    events = map_with_totals(
        blocks,
        totals,
        partial(_count_held_out_events, train_tokens),
        "bucket long, levels long, tokens long",
    )
    weights_df = (
        events.groupBy("bucket", "levels")
        .agg(F.sum("tokens").alias("tokens"))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    fallback_weights = {0: [1.0] + [0.0] * order}
    return dict(sorted(saved(weights_df).rows.collect())) or fallback_weights


def _count_held_out_events(
    train_tokens: int, block: WordBlock, totals: list[np.ndarray]
) -> pa.Table:
    tokens, order = _Tokens(block), len(totals)
    leave_one_out_counts = [
        total[indices] - tokens.own_counts(indices) * tokens.trained
        for total, indices in zip(totals, tokens.places(order), strict=True)
    ]
    buckets, estimates = tokens.estimates(
        leave_one_out_counts, train_tokens - tokens.lengths[tokens.owners]
    )
    event_keys = buckets << LEVEL_BITS * order
    for n, estimate in enumerate(estimates):
        bits = -np.log2(np.maximum(estimate, 2 ** (-UNSEEN_LEVEL / LEVELS_PER_BIT)))
        event_keys |= np.rint(bits * LEVELS_PER_BIT).astype(np.int64) << LEVEL_BITS * n
    distinct_keys, counts = np.unique(event_keys[tokens.trained], return_counts=True)
    bucket, levels = np.divmod(distinct_keys, 1 << LEVEL_BITS * order)
    return pa.table({"bucket": bucket, "levels": levels, "tokens": counts})


def _run_em(
    component_probs: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit mixture weights with EM; the prior adds one pseudo-count to keep them above zero."""
    weights = prior
    for _ in range(EM_STEPS):
        expected_counts = (
            weights * (component_probs @ (counts / (weights @ component_probs))) + prior
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < EM_TOLERANCE:
            break
    return weights


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    is_active = np.arange(order + 1) <= bucket // BUCKETS_PER_LENGTH + 1
    return is_active / is_active.sum()


def _build_weight_table(
    weights: Mapping[int, Sequence[float]], order: int
) -> np.ndarray:
    buckets = range(order * BUCKETS_PER_LENGTH)
    return np.column_stack(
        [weights.get(bucket, _uniform_weights(bucket, order)) for bucket in buckets]
    )


def _score_block(
    weights: np.ndarray,
    train_tokens: int,
    vocab_size: int,
    block: WordBlock,
    totals: list[np.ndarray],
) -> pa.Table:
    tokens = _Tokens(block)
    ngram_indices = tokens.places(len(totals))
    counts = [
        total[indices] for total, indices in zip(totals, ngram_indices, strict=True)
    ]
    buckets, estimates = tokens.estimates(counts, train_tokens)
    components = zip(weights, [1 / vocab_size, *estimates], strict=True)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in components
    )
    unigram_probs = (counts[0] + UNIGRAM_SMOOTHING) / (
        train_tokens + UNIGRAM_SMOOTHING * vocab_size
    )
    return pa.table(
        {
            "doc_id": block.documents.field("doc_id"),
            "trained": block.documents.field("trained"),
            "n_tokens": tokens.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, tokens.first, dtype=np.int64),
            "train_tokens": np.full(len(tokens.lengths), train_tokens),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), tokens.first),
            "score": np.add.reduceat(np.log10(interpolated_probs), tokens.first),
        }
    )
