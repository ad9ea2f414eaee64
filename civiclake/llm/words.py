"""Splitting Arrow batches of texts into words inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# Maps each ASCII byte that is neither a letter nor a digit to a space.
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that the arrays derived from each slice stay small."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64)
        for start, stop in pairwise(
            [*find_run_starts(ends // SLICE_BYTES), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def split_words(
    texts: pa.Array, at_punctuation: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Return all words with A-Z in lower case, and for each the number of its text.

    Words end at ASCII white space and, if asked, at ASCII punctuation and control characters.
    """
    lowered = pc.ascii_lower(texts.fill_null(""))
    if at_punctuation:
        validity, offsets, data = lowered.buffers()
        spaced = pa.py_buffer(bytes(data or b"").translate(PUNCTUATION_TO_SPACE))
        lowered = pa.Array.from_buffers(
            lowered.type,
            len(lowered),
            [validity, offsets, spaced],
            offset=lowered.offset,
        )
    pieces = pc.ascii_split_whitespace(lowered)
    words = pieces.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), pc.list_parent_indices(pieces).filter(real).to_numpy()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the positions at which a run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def group_into_lists(
    values: pa.Array | np.ndarray, owners: np.ndarray, count: int
) -> pa.ListArray:
    """Gather values, which are in the order of their ``owners``, into ``count`` lists."""
    offsets = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
