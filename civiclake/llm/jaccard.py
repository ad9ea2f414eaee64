"""An exact Jaccard self-join on word n-grams, by vertical partitioning.

After Rong and others, "Fast and scalable distributed set similarity joins for big data analytics",
ICDE 2017: the global order of the n-grams (shingles) is cut into fragments, the overlap of two sets
is counted in each fragment separately, and the partial overlaps are summed per pair.

Shingles are ordered by how many documents have them, rarest first. A set with too many shingles of
its own can match nothing and is done. Sets of one size that differ only in shingles of their own
overlap every other set alike, so they become one set with a number of copies: exact copies, and
forms that are filled in with unique values, cost linear time. ``set_join`` compares what is left.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from civiclake.functions.sql import aliased_exprs
from civiclake.llm.corpus import (
    column_ddl,
    document_key,
    select_keyed_texts,
    saved,
    temporary_steps,
)
from civiclake.llm.ngram_counts import (
    WordBlock,
    aggregate_corpus_counts,
    extend_ngrams,
    map_with_totals,
    build_word_blocks,
)
from civiclake.llm.set_join import count_links, find_spanning_links
from civiclake.llm.words import find_run_starts
from civiclake.operators.components import connected_components

# A shingle's rank in the global order is the bit length of its frequency, then its fingerprint.
FINGERPRINT_BITS = 57


def find_similar_documents(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    fragments: int = 8,
    sets_per_bundle: int = 256,
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles reach a Jaccard ``threshold``.

    Words lie between ASCII white space, A-Z lower-cased; a shorter text is one shingle. Each row of
    ``docs`` gives ``doc_id``, ``n_shingles``, ``component_id`` (the least id that links lead to),
    ``n_links`` (the other rows that it is similar to), and its own key and that of its component's
    first document as ``document`` and ``first_document``. A similarity of exactly ``threshold``
    links. ``fragments`` and ``sets_per_bundle`` only shape the work.

    A null or blank text has no shingles and no links; a long text is compared whole. Repeated rows
    are copies of each other, and different texts under one id are separate documents. A null id
    comes after all others. Other columns are ignored, and an empty table gives no rows.
    """
    least = _as_fraction(threshold)
    members = _build_document_sets(docs, words, least)
    return _assign_components(
        members, count_links(members, least, fragments, sets_per_bundle), least
    )


def find_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    fragments: int = 8,
    sets_per_bundle: int = 256,
) -> DataFrame:
    """Return exactly the rows of ``similar_documents``, odd cases included, without ``n_links``.

    As no links are counted, near copies that are already known to be connected are not compared. A
    large group of them that resemble each other so costs linear time instead of quadratic.
    """
    least = _as_fraction(threshold)
    members = _build_document_sets(docs, words, least)
    links = find_spanning_links(members, least, fragments, sets_per_bundle)
    return _assign_components(members, links, least).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row of each component of ``duplicate_groups``: that with the least id.

    All columns are kept. Of rows that are equal in id and text one stays, also if they have no
    words; otherwise documents without words resemble nothing and stay.
    """
    found = find_duplicate_groups(docs, words, threshold)
    firsts = found.filter("document = first_document").select("document").distinct()
    rows = docs.select(document_key(docs).alias("document"), struct("*").alias("row"))
    kept = rows.dropDuplicates(["document"]).join(
        saved(firsts).rows, "document", "left_semi"
    )
    return kept.select("row.*")


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_document_sets(docs: DataFrame, words: int, least: Fraction) -> DataFrame:
    """Rank the shingles over the whole corpus, and describe each document's set."""
    if words < 1:
        raise ValueError("a shingle must have at least one word")
    texts = select_keyed_texts(docs)
    columns = (
        "n_shingles long, n_shared long, set_id string, anchor long, shared array<long>"
    )
    with temporary_steps() as save:
        blocks = build_word_blocks(texts, save)
        frequencies = aggregate_corpus_counts(
            blocks, partial(_count_document_frequencies, words), save
        )
        ranked = map_with_totals(
            blocks,
            [frequencies],
            partial(_rank_shingle_sets, words, least),
            f"{column_ddl(texts, 'document')}, {columns}",
        )
        return saved(ranked).rows


def _build_shingle_sets(
    words: int, block: WordBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles, and its distinct pairs of document and shingle."""
    counts = np.maximum(block.lengths - words + 1, block.lengths > 0)
    owners = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(block.lengths)
    starts = (
        np.arange(len(owners))
        + (ends - block.lengths - np.cumsum(counts) + counts)[owners]
    )
    lengths = block.lengths[owners]
    shingles = block.words[starts]
    for step in range(1, words):
        following = block.words.take(starts + step, mode="clip")
        shingles = extend_ngrams(shingles, following * (step < lengths))
    keys, places = np.unique(shingles, return_inverse=True)
    pairs = np.sort(owners << 32 | places)
    pairs = pairs[find_run_starts(pairs)]
    return keys, pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(
    words: int, block: WordBlock
) -> tuple[np.ndarray, np.ndarray]:
    keys, _, places = _build_shingle_sets(words, block)
    return keys, np.bincount(places)


def _rank_shingle_sets(
    words: int, least: Fraction, block: WordBlock, totals: list[np.ndarray]
) -> pa.Table:
    """Give each set that may have a partner an id and the ranks of the shingles that it shares."""
    keys, owners, places = _build_shingle_sets(words, block)
    frequencies = totals[0]
    documents = len(block.lengths)
    sizes = np.bincount(owners, minlength=documents)
    n_shared = np.bincount(owners[frequencies[places] > 1], minlength=documents)
    may_match = (sizes > 0) & (n_shared * least.denominator >= sizes * least.numerator)
    ends = np.cumsum(sizes)
    set_ids, anchors, ranks = ([None] * documents for _ in range(3))
    seen = set()
    for row in np.flatnonzero(may_match):
        own = places[ends[row] - sizes[row] : ends[row]]
        shared = own[frequencies[own] > 1]
        set_ids[row] = xxhash.xxh3_128_hexdigest(keys[shared].tobytes(), seed=len(own))
        if set_ids[row] not in seen:
            seen.add(set_ids[row])
            fingerprints = (keys[shared] >> 64 - FINGERPRINT_BITS).astype(np.int64)
            rarity = np.frexp(frequencies[shared])[1].astype(np.int64)
            anchors[row] = fingerprints[0]
            ranks[row] = np.sort(rarity << FINGERPRINT_BITS | fingerprints)
    return pa.table(
        {
            "document": block.documents,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "set_id": pa.array(set_ids, pa.string()),
            "anchor": pa.array(anchors, pa.int64()),
            "shared": pa.array(ranks, pa.list_(pa.int64())),
        }
    )


def _assign_components(
    members: DataFrame, links: DataFrame, least: Fraction
) -> DataFrame:
    labels = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    earliest = "min(struct(document.doc_id IS NULL AS unnumbered, document))"
    alike = f"n_shared * {least.denominator} >= (2 * n_shingles - n_shared) * {least.numerator}"
    candidates = members.filter("set_id IS NOT NULL")
    linked = saved(
        candidates.groupBy("set_id")
        .agg(
            *aliased_exprs(
                among_copies=f"greatest(count_if({alike}) - 1, 0)", earliest=earliest
            )
        )
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .join(labels, "set_id", "left")
        .selectExpr(
            "set_id",
            "earliest",
            "coalesce(component, set_id) AS component",
            "among_copies + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    ).rows
    firsts = linked.groupBy("component").agg(
        *aliased_exprs(first_document="min(earliest).document")
    )
    # Joined from files rather than straight from the aggregate, a huge component can be split.
    return (
        candidates.join(linked.join(saved(firsts).rows, "component"), "set_id", "left")
        .unionByName(members.filter("set_id IS NULL"), allowMissingColumns=True)
        .withColumn("first_document", coalesce("first_document", "document"))
        .selectExpr(
            "document.doc_id",
            "n_shingles",
            "first_document.doc_id AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "document",
            "first_document",
        )
    )
