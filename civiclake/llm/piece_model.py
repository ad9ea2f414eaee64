"""Executor-side SentencePiece model wrapper and the segmentation lattice for a text chunk.

Both model types select the best path through the lattice. For a unigram model, this is the path
with the highest sum of piece scores. A BPE model has no such scores, but its output is the unique
path on which every adjacent pair of pieces, encoded in isolation, yields the same two pieces. Any
other transition scores negative infinity.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
UNKNOWN_PENALTY = 10

# Appending this protobuf field to a model disables its normaliser (no character map, leading space
# or whitespace collapsing), so the model can encode substrings of already normalised text.
WITHOUT_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """Encodes and decodes with a serialised unigram or BPE model."""

    def __init__(self, model_proto: bytes):
        self.whole = processor = SentencePieceProcessor(model_proto=model_proto)
        self.partial = SentencePieceProcessor(
            model_proto=model_proto + WITHOUT_NORMALISER
        )
        ids = list(range(len(processor)))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        ).tolist()
        self.ids = dict(zip(processor.id_to_piece(normal_ids), normal_ids, strict=True))
        self.longest = max(map(len, self.ids))
        self.unknown_score = min(processor.get_score(normal_ids)) - UNKNOWN_PENALTY
        self.spans_words = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.is_unigram = _supports_nbest(processor)

    def encode(self, normalised_texts: Sequence[str]) -> list[np.ndarray]:
        """Encode normalised texts. Unless pieces span words, each distinct word is encoded once."""
        if self.spans_words or not any(normalised_texts):
            return [
                np.array(self.partial.encode(text), np.int32)
                for text in normalised_texts
            ]
        _, offsets, data = pa.array(normalised_texts, pa.large_string()).buffers()
        text_offsets = np.frombuffer(offsets, np.int64, len(normalised_texts) + 1)
        word_offsets = _find_word_boundaries(
            np.frombuffer(data, np.uint8, text_offsets[-1]), text_offsets
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data
        )
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = pa.array(
            self.partial.encode(distinct_words, num_threads=1),
            pa.large_list(pa.int32()),
        )
        ids = ids_by_word.take(dict_encoded.indices)
        split_indices = ids.offsets.to_numpy()[
            word_offsets.searchsorted(text_offsets[1:-1])
        ]
        return np.split(ids.values.to_numpy(), split_indices)

    def decode(self, encoded: Sequence[np.ndarray]) -> list[str]:
        """Decode each array of token IDs into text."""
        return [self.whole.decode(ids.tolist()) if len(ids) else "" for ids in encoded]

    def score(self, piece: str) -> float:
        """Return a piece's contribution to the path score."""
        if not self.is_unigram:
            return -1.0
        return (
            self.whole.get_score(self.ids[piece])
            if piece in self.ids
            else self.unknown_score
        )

    def may_follow(self, prev_piece: str, piece: str) -> bool:
        """Return whether ``piece`` can follow ``prev_piece`` (empty at the start of a path)."""
        if self.is_unigram or (prev_piece not in self.ids and piece not in self.ids):
            return True
        return self.partial.encode(prev_piece + piece) == self.spell(
            prev_piece
        ) + self.spell(piece)

    def spell(self, piece: str) -> list[int]:
        """Return a piece's token ID, or the fallback IDs for an unknown character."""
        return [self.ids[piece]] if piece in self.ids else self.partial.encode(piece)


class Chunk:
    """The span ``text[begin:end]``, where ``text`` includes context on either side.

    The state at a boundary is the (start, end) span of the piece covering the preceding character.
    A document's initial and final states are empty pieces.
    """

    def __init__(self, model: PieceModel, text: str, begin: int, end: int):
        self.model = model
        self.text = text
        self.begin = begin
        self.end = end
        self._ends = cache(self._piece_ends)
        self._may_follow = cache(model.may_follow)
        self.entries = self._covering(begin - 1) if begin else [(0, 0)]
        self.exits = self._covering(end - 1) if end < len(text) else [(end, end)]

    def transfer_matrix(self) -> np.ndarray:
        """Score the best path from each entry state to each exit state, up to a constant.

        All paths pass through every cut point (a position that no piece spans). The segment between
        the first and last cut points adds a constant to every score, so it is deferred to the
        backtrace.
        """
        inner_positions = range(self.begin + 1, self.end)
        first_cut = next(filter(self._uncrossed, inner_positions), None)
        if first_cut is None:
            matrix = self._best_paths(self.entries, self.end - 1)
        else:
            last_cut = next(filter(self._uncrossed, reversed(inner_positions)))
            prefix_scores = self._best_paths(self.entries, first_cut - 1).max(
                axis=1, keepdims=True
            )
            matrix = prefix_scores + self._best_paths(
                [(last_cut, last_cut)], self.end - 1
            )
        return (
            matrix if self.end < len(self.text) else matrix.max(axis=1, keepdims=True)
        )

    def backtrace(self, entry_state: int, exit_state: int) -> np.ndarray:
        """Return the token IDs on the best path between the ends of the entry and exit pieces."""
        (entry_start, entry_end), (_, exit_end) = (
            self.entries[entry_state],
            self.exits[exit_state],
        )
        (ids,) = self.model.encode([self.text[entry_end:exit_end]])
        # A run of unknown characters is one token, which may have started in the previous chunk.
        unk_ids = [self.model.whole.unk_id()]
        continues_unk = (
            self.model.spell(self.text[entry_start:entry_end])
            == unk_ids
            == ids[:1].tolist()
        )
        return ids[1:] if continues_unk else ids

    def _piece_ends(self, start: int) -> list[int]:
        candidate_ends = range(
            start + 2, min(start + self.model.longest, len(self.text)) + 1
        )
        return [
            start + 1,
            *(end for end in candidate_ends if self.text[start:end] in self.model.ids),
        ]

    def _covering(self, position: int) -> list[tuple[int, int]]:
        starts = range(max(position + 1 - self.model.longest, 0), position + 1)
        return [
            (start, end)
            for start in starts
            for end in self._ends(start)
            if end > position
        ]

    def _uncrossed(self, position: int) -> bool:
        return all(end == position for _, end in self._covering(position - 1))

    def _best_paths(
        self, sources: Sequence[tuple[int, int]], target: int
    ) -> np.ndarray:
        """Run Viterbi from all ``sources`` at once to the pieces that cover ``target``."""
        unreachable = np.full(len(sources), -np.inf)
        scores_by_end: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for state, (start, end) in enumerate(sources):
            scores_by_end[end][start] = np.where(
                np.arange(len(sources)) == state, 0, unreachable
            )
        for start in range(min(scores_by_end), target + 1):
            predecessors = [
                (self.text[s:start], scores)
                for s, scores in scores_by_end.pop(start, {}).items()
            ]
            for end in self._ends(start):
                piece = self.text[start:end]
                candidates = [
                    scores
                    for prev, scores in predecessors
                    if self._may_follow(prev, piece)
                ]
                if candidates:
                    scores_by_end[end][start] = np.maximum.reduce(
                        candidates
                    ) + self.model.score(piece)
        target_scores = [
            scores_by_end[end].get(start, unreachable)
            for start, end in self._covering(target)
        ]
        return np.column_stack(target_scores)


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where each text or run of spaces starts, plus the end offset."""
    space = SPACE.encode()
    space_offsets = np.flatnonzero(data == space[0])
    space_offsets = space_offsets[
        (data[space_offsets + 1] == space[1]) & (data[space_offsets + 2] == space[2])
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = True
    is_boundary[space_offsets + len(space)] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
