"""Detect license notices with an exact set-containment join of text blocks against templates.

Blocks and templates are treated as word sets, sorted by ascending block frequency in the corpus.
The PPJoin filters (Xiao et al., WWW 2008) prune the candidate pairs: a block must contain one of a
template's rarest words (prefix filter), enough words overall (length filter), and enough words
after that one (positional filter). The filters produce no false negatives.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect

from civiclake.functions.sql import aliased_exprs
from civiclake.llm.corpus import column_ddl, select_keyed_texts, saved
from civiclake.llm.license_templates import PHRASES, TEMPLATES
from civiclake.llm.words import (
    group_into_lists,
    find_run_starts,
    split_words,
    slice_text_batches,
)
from civiclake.session import create_small_df

# A block ends at a blank line or where a line ends a sentence, so wrapped lines stay together.
BLOCK_END = r"[.!?\n][ \t\r]*\n"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Label each row of ``docs`` with the licenses it mentions or quotes.

    Returns ``doc_id``, ``n_words``, ``mentions`` (phrase matches in text order, each with a
    ``label`` and zero-based starting ``word``), ``labels`` (sorted, from mentions and matching
    templates) and ``score`` (highest containment of a matching template, or 0). If a block matches
    both a template and a strict superset of it, such as the GPL and the Lesser GPL, only the
    superset's label is kept; other ties keep all labels.

    Null or empty text has no words or labels; long text is not truncated. IDs may be null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    mentions_ddl = "n_words long, mentions array<struct<label: string, word: long>>"
    mentions_df = texts.mapInArrow(
        partial(_find_mentions, dict(phrases)),
        f"{column_ddl(texts, 'document')}, {mentions_ddl}",
    )
    most_specific_labels = (
        "filter(found, each -> NOT arrays_overlap(each.wider, found.template)).label"
    )
    template_matches_df = (
        find_matching_blocks(docs, templates, threshold)
        .groupBy("document", "block")
        .agg(
            *aliased_exprs(
                found="collect_set(struct(template, wider, label))",
                best="max(containment)",
            )
        )
        .selectExpr("document", "best", f"explode({most_specific_labels}) AS label")
        .groupBy("document")
        .agg(*aliased_exprs(quoted="collect_set(label)", score="max(best)"))
    )
    return mentions_df.join(template_matches_df, "document", "left").selectExpr(
        "document.doc_id",
        "n_words",
        "mentions",
        "sort_array(array_union(mentions.label, coalesce(quoted, array()))) AS labels",
        "coalesce(score, 0) AS score",
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find every block containing at least a ``threshold`` fraction of a template's distinct words.

    ``templates`` are (label, text) pairs. Returns the ``document`` key, the zero-based ``block``
    and ``template`` indices, ``label``, ``containment`` and ``wider`` (templates whose words are a
    strict superset of this one's). A template with no words never matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    word_sets = [set(_tokenise(text)) for _, text in templates]
    vocabulary = sorted(set().union(*word_sets))
    texts = select_keyed_texts(docs)
    # Words outside the template vocabulary cannot add to an overlap, so drop them from the blocks.
    schema = f"{column_ddl(texts, 'document')}, block long, words array<int>"
    blocks = saved(texts.mapInArrow(partial(_split_blocks, vocabulary), schema)).rows
    block_counts = dict(
        blocks.selectExpr("explode(words) AS word").groupBy("word").count().collect()
    )
    ranks = np.argsort(
        np.argsort(
            [block_counts.get(word_id, 0) for word_id in range(len(vocabulary))],
            kind="stable",
        )
    ).tolist()
    rank_by_word = dict(zip(vocabulary, ranks, strict=True))

    prefix_rows = []
    for template_id, ((label, _), words) in enumerate(
        zip(templates, word_sets, strict=True)
    ):
        sorted_ranks = sorted(map(rank_by_word.get, words))
        required_overlap = ceil(round(threshold * len(words), 9))
        superset_ids = [
            other_id
            for other_id, other_words in enumerate(word_sets)
            if other_words > words
        ]
        for rank in sorted_ranks[: len(sorted_ranks) - required_overlap + 1]:
            prefix_rows.append(
                (rank, template_id, label, superset_ids, sorted_ranks, required_overlap)
            )
    prefix_index = create_small_df(
        docs.sparkSession,
        prefix_rows,
        "rank int, template int, label string, wider array<int>, wanted array<int>, needed int",
    )
    min_overlap = min(
        (required_overlap for *_, required_overlap in prefix_rows), default=1
    )
    rank_lookup = f"cast(array({', '.join(map(str, ranks))}) AS array<int>)"
    return (
        blocks.filter(f"size(words) >= {min_overlap}")
        .selectExpr(
            "document",
            "block",
            f"sort_array(transform(words, n -> {rank_lookup}[n])) AS ranks",
        )
        .selectExpr(
            "*",
            f"posexplode(slice(ranks, 1, size(ranks) - {min_overlap} + 1)) AS (position, rank)",
        )
        .join(prefix_index, "rank")
        .filter("size(ranks) >= needed AND size(ranks) - position >= needed")
        .withColumn("common", array_intersect("ranks", "wanted"))
        # The join emits a pair once per shared prefix word; deduplicate by keeping the first.
        .filter("size(common) >= needed AND get(common, 0) = rank")
        .selectExpr(
            "document",
            "block",
            "template",
            "label",
            "size(common) / size(wanted) AS containment",
            "wider",
        )
    )


def _tokenise(text: str) -> list[str]:
    return split_words(pa.array([text]), at_punctuation=True)[0].to_pylist()


def _encode_words(words: pa.Array, vocabulary: Sequence[str]) -> np.ndarray:
    return pc.index_in(words, pa.array(vocabulary, words.type)).fill_null(-1).to_numpy()


def _split_blocks(
    vocabulary: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        blocks = pc.split_pattern_regex(batch["text"], BLOCK_END)
        words, block_indices = split_words(blocks.flatten(), at_punctuation=True)
        word_ids = _encode_words(words, vocabulary)
        packed_pairs = np.sort((block_indices << 32 | word_ids)[word_ids >= 0])
        block_indices, word_ids = np.divmod(
            packed_pairs[find_run_starts(packed_pairs)], 1 << 32
        )
        nonempty_blocks, group_indices = np.unique(block_indices, return_inverse=True)
        doc_indices = pc.list_parent_indices(blocks).to_numpy()[nonempty_blocks]
        yield pa.record_batch(
            {
                "document": batch["document"].take(doc_indices),
                "block": nonempty_blocks - blocks.offsets.to_numpy()[doc_indices],
                "words": group_into_lists(
                    word_ids.astype(np.int32), group_indices, len(nonempty_blocks)
                ),
            }
        )


def _find_mentions(
    phrases: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenised_phrases = [
        (words, label)
        for phrase, label in phrases.items()
        if (words := _tokenise(phrase))
    ]
    vocabulary = sorted({word for words, _ in tokenised_phrases for word in words})
    mention_type = pa.struct({"label": pa.string(), "word": pa.int64()})
    for batch in slice_text_batches(batches):
        words, doc_indices = split_words(batch["text"], at_punctuation=True)
        word_ids = _encode_words(words, vocabulary)
        word_counts = np.bincount(doc_indices, minlength=len(batch))
        doc_ends = np.cumsum(word_counts)
        matches = []
        for phrase, label in tokenised_phrases:
            starts = np.flatnonzero(word_ids == vocabulary.index(phrase[0]))
            starts = starts[starts + len(phrase) <= doc_ends[doc_indices[starts]]]
            for offset, word in enumerate(phrase):
                starts = starts[word_ids[starts + offset] == vocabulary.index(word)]
            matches += [(start, label) for start in starts]
        mentions = [[] for _ in range(len(batch))]
        for start, label in sorted(matches):
            doc_index = doc_indices[start]
            mentions[doc_index].append(
                (label, start - doc_ends[doc_index] + word_counts[doc_index])
            )
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_words": word_counts,
                "mentions": pa.array(mentions, pa.list_(mention_type)),
            }
        )
