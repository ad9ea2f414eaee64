"""Detect benchmark contamination in documents using approximate substring matching.

An item that allows up to k edits is split into k + 1 pieces. By the pigeonhole principle, any
substring within k edits contains one piece exactly. A single Aho-Corasick pass finds all pieces,
and Myers' bit-parallel edit distance (JACM 1999) verifies the surrounding text.

Most hits are false positives, so verification is hierarchical (Navarro and Baeza-Yates, 1999).
Pieces are grouped into sections of up to 64 characters. By the same principle, some section must
match with fewer edits than it has pieces, which takes one machine word per hit to check. Only hits
that pass are compared against the full item. Neither stage produces false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, islice
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civiclake.functions.sql import aliased_exprs
from civiclake.llm.corpus import column_ddl, document_key, select_keyed_texts, saved
from civiclake.llm.words import PUNCTUATION_TO_SPACE, slice_text_batches

WORD_BITS = 64
# Section checks compare code points modulo this value; collisions only add false positives.
ALPHABET_SIZE = 128
HITS_PER_BATCH = 16_384


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    chars_per_pass: int = 4_000_000,
) -> DataFrame:
    """Find (document, item) pairs where the document contains a fuzzy match of the full item.

    Both texts are preprocessed with ``normalise``. The maximum edit distance is ``error_rate``
    times the item length, rounded down. The output has ``doc_id``, ``item_id``, the minimum
    ``distance``, ``item_chars`` and the ``document`` key. Each task holds about ``chars_per_pass``
    benchmark characters at a time; larger benchmarks require multiple passes over the documents.

    Null items and items shorter than ``min_chars`` are not evidence of contamination and never
    match, nor do null or empty documents. Long texts are not truncated. Ids may be null. Items are
    deduplicated, but documents are not. Other columns are ignored; empty input returns no rows.
    """
    if not 0 <= error_rate < 0.5 or min_chars < 1:
        raise ValueError(
            "error_rate must be from 0 to below 0.5, and min_chars positive"
        )
    texts = select_keyed_texts(docs)
    non_null_items = benchmark.filter("text IS NOT NULL").selectExpr(
        "bigint(item_id) AS item_id", "text"
    )
    items = saved(non_null_items.distinct(), chars="coalesce(sum(length(text)), 0)")
    num_passes = items.metrics["chars"] // chars_per_pass + 1
    schema = (
        f"{column_ddl(texts, 'document')}, item_id long, distance long, item_chars long"
    )
    pass_results = []
    for pass_idx in range(num_passes):
        pass_items = items.rows.filter(
            f"pmod(xxhash64(item_id, text), {num_passes}) = {pass_idx}"
        ).collect()
        normalised_items = [(item_id, normalise(text)) for item_id, text in pass_items]
        eligible_items = [
            (item_id, text)
            for item_id, text in normalised_items
            if len(text) >= min_chars
        ]
        pass_results.append(
            saved(
                texts.mapInArrow(
                    partial(_search_batches, eligible_items, error_rate), schema
                )
            ).rows
        )
    matches = reduce(DataFrame.union, pass_results)
    return matches.select(
        "document.doc_id", "item_id", "distance", "item_chars", "document"
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, matched item ids and minimum distance per row of ``docs``."""
    matches_by_doc = matches.groupBy("document").agg(
        *aliased_exprs(
            item_ids="sort_array(collect_set(item_id))", min_distance="min(distance)"
        )
    )
    return (
        select_keyed_texts(docs)
        .join(matches_by_doc, "document", "left")
        .selectExpr(
            "document.doc_id",
            "min_distance IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "min_distance",
        )
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark match, preserving all columns."""
    contaminated_keys = matches.select("document")
    return docs.join(
        contaminated_keys,
        document_key(docs) == contaminated_keys["document"],
        "left_anti",
    )


def normalise(text: str) -> str:
    """Case-fold text and collapse each run of ASCII punctuation and whitespace to one space."""
    return b" ".join(
        text.casefold().encode().translate(PUNCTUATION_TO_SPACE).split()
    ).decode()


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    distances = _myers_distances(
        map(masks.__getitem__, text), len(pattern), 1 << len(pattern) - 1
    )
    return min(distances, default=len(pattern))


def _myers_distances(masks: Iterable, pattern_length, high_bit) -> Iterator:
    """Yield the minimum edit distance over substrings ending at each text position.

    Accepts Python integers for one pattern of any length, or arrays for many short patterns.
    Bit vector names follow Myers' paper: p/m for +1/-1 deltas, v/h for vertical/horizontal.
    """
    all_ones = high_bit | high_bit - 1
    pv, mv, distance = all_ones, 0, pattern_length
    for eq in masks:
        xv = eq | mv
        xh = ((eq & pv) + pv ^ pv) | eq
        ph = mv | ~(xh | pv)
        mh = pv & xh
        distance = distance + (ph & high_bit != 0) - (mh & high_bit != 0)
        ph, mh = ph << 1, mh << 1
        pv = (mh | ~(xv | ph)) & all_ones
        mv = ph & xv
        yield distance


class _PieceIndex:
    """Aho-Corasick index that maps each piece to the items and sections it occurs in."""

    def __init__(self, items: Sequence[str], edit_limits: Sequence[int]):
        postings, sections = defaultdict(list), []
        for idx, (item, max_edits) in enumerate(zip(items, edit_limits, strict=True)):
            num_pieces = max_edits + 1
            boundaries = [
                len(item) * piece // num_pieces for piece in range(num_pieces + 1)
            ]
            pieces_per_section = max(WORD_BITS // ceil(len(item) / num_pieces), 1)
            for group in np.array_split(
                range(num_pieces), ceil(num_pieces / pieces_per_section)
            ):
                section_start = boundaries[group[0]]
                section_end = boundaries[group[-1] + 1]
                for piece in group:
                    start = boundaries[piece]
                    stop = boundaries[piece + 1]
                    postings[item[start:stop]] += [
                        idx,
                        stop,
                        len(sections),
                        stop - section_start,
                    ]
                sections.append(
                    (item[section_start:section_end][:WORD_BITS], len(group) - 1)
                )
        self.uses = pa.array(postings.values(), pa.list_(pa.int64()))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self.automaton.add_word(piece, idx)
        self.automaton.make_automaton()
        self.lengths = np.array([len(text) for text, _ in sections], np.int8)
        self.budgets = np.array([max_edits for _, max_edits in sections])
        self.masks = np.zeros(len(sections) * ALPHABET_SIZE, np.uint64)
        bits = 1 << np.arange(WORD_BITS, dtype=np.uint64)
        for idx, (text, _) in enumerate(sections):
            np.bitwise_or.at(
                self.masks[idx * ALPHABET_SIZE :],
                _encode_symbols(text),
                bits[: len(text)],
            )

    def candidates(self, text: str) -> Iterator[list[int]]:
        """Yield [item index, last hit position, item start] for hits passing the section check."""
        symbols = _encode_symbols(text)
        hit_stream = chain.from_iterable(self.automaton.iter(text))
        while len(
            hits := np.fromiter(islice(hit_stream, 2 * HITS_PER_BATCH), np.int64)
        ):
            postings = self.uses.take(hits[1::2])
            item_idx, item_offset, section_idx, section_offset = (
                postings.flatten().to_numpy().reshape(-1, 4).T
            )
            hit_end = np.repeat(hits[::2] + 1, postings.value_lengths().to_numpy() // 4)
            is_candidate = self._section_fits(
                symbols, section_idx, hit_end - section_offset
            )
            yield from np.column_stack([item_idx, hit_end - 1, hit_end - item_offset])[
                is_candidate
            ].tolist()

    def _section_fits(
        self, symbols: np.ndarray, section_idx: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        length = self.lengths[section_idx]
        max_edits = self.budgets[section_idx]
        mask_offset = section_idx * ALPHABET_SIZE
        window_start = start - max_edits
        masks = (
            self.masks[mask_offset + symbols.take(window_start + offset, mode="clip")]
            for offset in range((length + 2 * max_edits).max())
        )
        high_bit = 1 << (length - 1).astype(np.uint64)
        return (
            reduce(np.minimum, _myers_distances(masks, length, high_bit)) <= max_edits
        )


def _encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] % ALPHABET_SIZE


def _search_batches(
    items: Sequence[tuple[int | None, str]],
    error_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not items:
        return
    item_ids, patterns = zip(*items, strict=True)
    edit_limits = [int(round(error_rate * len(pattern), 9)) for pattern in patterns]
    index = _PieceIndex(patterns, edit_limits)
    for batch in slice_text_batches(batches):
        texts = list(map(normalise, batch["text"].to_pylist()))
        doc_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        windows = defaultdict(list)
        for item_idx, hit_position, item_start in index.candidates("\n".join(texts)):
            row_idx = doc_offsets.searchsorted(hit_position, "right") - 1
            start = item_start - doc_offsets[row_idx] - edit_limits[item_idx]
            _add_or_merge_window(
                windows[row_idx, item_idx],
                max(start, 0),
                start + len(patterns[item_idx]) + 2 * edit_limits[item_idx],
            )
        matches = []
        for (row_idx, item_idx), spans in windows.items():
            pattern = patterns[item_idx]
            distance = min(
                substring_edit_distance(pattern, texts[row_idx][start:end])
                for start, end in spans
            )
            if distance <= edit_limits[item_idx]:
                matches.append((row_idx, item_ids[item_idx], distance, len(pattern)))
        if matches:
            row_indices, *match_columns = (
                pa.array(column, pa.int64()) for column in zip(*matches, strict=True)
            )
            column_names = ["document", "item_id", "distance", "item_chars"]
            yield pa.record_batch(
                [batch["document"].take(row_indices), *match_columns], column_names
            )


def _add_or_merge_window(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a window, merging it with the previous one on overlap to avoid rechecking text."""
    if spans and start <= spans[-1][1]:
        prev_start, prev_end = spans.pop()
        start = min(start, prev_start)
        end = max(end, prev_end)
    spans.append((start, end))
