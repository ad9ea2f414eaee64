"""Compute corpus-wide frequencies for the n-grams in each document.

A join would shuffle one row per word. Instead, the corpus is tokenised once into blocks of a few
megabytes. Each block pre-aggregates its n-gram counts, which are sorted, compressed and partitioned
into shards by hash range. Each shard sums the partial counts and returns the totals to each block
in that block's key order. This shuffles about six bytes per distinct n-gram in a block, needs no
broadcast, and limits skew: even the most frequent n-gram reaches its shard only once per block.

Words and n-grams are identified by 64-bit hashes. With a trillion distinct n-grams, about one in
twenty million shares its count with another because of a hash collision.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from civiclake.llm.words import find_run_starts, split_words, slice_text_batches
from civiclake.storage.scratch import MaterializedResult

WORDS_PER_SHARD = 1_000_000


@dataclass(frozen=True)
class WordBlock:
    """A batch of complete documents, with per-document word counts and the hash of every word."""

    documents: pa.Array
    lengths: np.ndarray
    words: np.ndarray


def build_word_blocks(
    texts_df: DataFrame, save: Callable[..., MaterializedResult]
) -> MaterializedResult:
    """Tokenise ``text`` on whitespace and ``save`` it in blocks, preserving ``document``."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, doc_indices = split_words(batch["text"])
            encoded = words.cast(pa.large_binary()).dictionary_encode()
            distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
            vocabulary = np.fromiter(
                map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
            )
            yield pa.record_batch(
                {
                    "documents": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["document"]
                    ),
                    "size": [len(words) + len(batch)],
                    "lengths": [pack(np.bincount(doc_indices, minlength=len(batch)))],
                    "vocabulary": [pack(vocabulary)],
                    "codes": [pack(encoded.indices.to_numpy())],
                }
            )

    document_type = texts_df.schema["document"].dataType.simpleString()
    columns_ddl = "size long, lengths binary, vocabulary binary, codes binary"
    blocks_df = texts_df.mapInArrow(
        tokenise, f"documents array<{document_type}>, {columns_ddl}"
    )
    blocks_with_id_df = blocks_df.withColumn("block", monotonically_increasing_id())
    return save(blocks_with_id_df, size="coalesce(sum(size), 0)")


def aggregate_corpus_counts(
    blocks: MaterializedResult,
    count_fn: Callable[[WordBlock], tuple[np.ndarray, np.ndarray]],
    save: Callable[..., MaterializedResult],
) -> MaterializedResult:
    """Sum per-block counts across the corpus; ``count_fn`` returns sorted keys and their counts.

    The result rows are the input to ``map_with_totals``. The metrics are ``total``, the sum of all
    counts, and ``distinct_keys``, the number of keys with a positive count.
    """
    num_shards = blocks.metrics["size"] // WORDS_PER_SHARD + 1

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in _read_blocks(batches):
            keys, counts = count_fn(block)
            if not len(keys):
                continue
            shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int64)
            shard_starts = find_run_starts(shard_ids)
            key_deltas = np.diff(keys, prepend=keys[:1])
            key_deltas[shard_starts] = keys[shard_starts]
            yield pa.record_batch(
                {
                    "block": np.full(len(shard_starts), block_id),
                    "shard": shard_ids[shard_starts],
                    "gaps": list(map(pack, np.split(key_deltas, shard_starts[1:]))),
                    "counts": list(map(pack, np.split(counts, shard_starts[1:]))),
                }
            )

    def sum_partial_counts(partials: pa.Table) -> pa.Table:
        keys = [
            unpack(key_deltas).cumsum() for key_deltas in partials["gaps"].to_pylist()
        ]
        counts = list(map(unpack, partials["counts"].to_pylist()))
        _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(key_indices, np.concatenate(counts)).astype(np.int64)
        totals_by_block = np.split(
            totals[key_indices], np.cumsum(list(map(len, keys)))[:-1]
        )
        return pa.table(
            {
                "block": partials["block"],
                "shard": partials["shard"],
                "totals": list(map(pack, totals_by_block)),
                "sent": [block_counts.sum() for block_counts in counts],
                "distinct_keys": [np.count_nonzero(totals)] + [0] * (len(partials) - 1),
            }
        )

    totals_df = (
        blocks.rows.mapInArrow(
            emit_partial_counts, "block long, shard long, gaps binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(
            sum_partial_counts,
            "block long, shard long, totals binary, sent long, distinct_keys long",
        )
    )
    return save(
        totals_df,
        total="coalesce(sum(sent), 0)",
        distinct_keys="coalesce(sum(distinct_keys), 0)",
    )


def map_with_totals(
    blocks: MaterializedResult,
    totals: Sequence[MaterializedResult],
    map_fn: Callable[[WordBlock, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block and its keys' corpus counts from each entry in ``totals``."""
    num_sources = len(totals)

    def map_block(block_table: pa.Table, totals_table: pa.Table) -> pa.Table:
        ((_, block),) = _read_blocks([block_table])
        totals_by_source = [[np.empty(0, np.int64)] for _ in range(num_sources)]
        for row in totals_table.sort_by("shard").to_pylist():
            totals_by_source[row["source"]].append(unpack(row["totals"]))
        return map_fn(block, list(map(np.concatenate, totals_by_source)))

    totals_df = reduce(
        DataFrame.union,
        [
            result.rows.select(
                "block", "shard", "totals", lit(source_index).alias("source")
            )
            for source_index, result in enumerate(totals)
        ],
    )
    cogrouped = blocks.rows.groupBy("block").cogroup(totals_df.groupBy("block"))
    return cogrouped.applyInArrow(map_block, schema)


def extend_ngrams(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine n-gram hashes with word hashes to produce (n+1)-gram hashes."""
    # The multipliers and shifts come from the SplitMix64 finaliser.
    mixed = (ngram_hashes ^ ngram_hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ word_hashes


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress integers so that leading zeros take almost no space."""
    byte_planes = values.astype("<i8").reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into a flat array of signed 64-bit integers."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view("<i8").ravel()


def _read_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[int, WordBlock]]:
    for batch in batches:
        for row in range(len(batch)):
            lengths, vocabulary, codes = (
                unpack(batch[name][row].as_py())
                for name in ("lengths", "vocabulary", "codes")
            )
            word_hashes = vocabulary.view(np.uint64)[codes]
            documents = batch["documents"][row].values
            yield batch["block"][row].as_py(), WordBlock(
                documents, lengths, word_hashes
            )
