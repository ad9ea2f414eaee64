"""Distributed SentencePiece encoding that splits very large documents across tasks.

Long documents are split into chunks at fixed offsets, regardless of token boundaries. Each chunk
produces a transfer matrix: the best score from each entry state to each exit state. Max-plus matrix
multiplication is associative, so a parallel scan multiplies the matrices in groups, resolves the
states between groups, and then resolves those within each group. Once its entry and exit states are
known, each chunk is backtraced independently. For single-chunk documents both states are known up
front, so they are encoded map-side without a shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    struct,
)

from civiclake.functions.sql import aliased_exprs
from civiclake.llm.corpus import column_ddl, saved
from civiclake.llm.piece_model import Chunk, PieceModel
from civiclake.llm.words import slice_text_batches

TOKEN_IDS_TYPE = pa.list_(pa.int32())
MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))
STATES_SCHEMA = "key string, position long, entry long, exit long"


def encode_documents(
    docs: DataFrame,
    model_path: str | Path,
    keep: Sequence[str] = ("doc_id",),
    chunk_chars: int = 32_768,
    fan_in: int = 256,
) -> DataFrame:
    """Encode each ``text`` and return the ``keep`` columns, ``token_ids`` and ``n_tokens``.

    The token IDs match the model's output for the whole text, without BOS and EOS tokens; ties
    between unigram segmentations are broken arbitrarily. ``round_trip`` indicates whether decoding
    reproduces the text. It is false if the model's normaliser changed the text or the text contains
    the whitespace marker U+2581. Texts of at least ``2 * chunk_chars`` characters are chunked, and
    each task combines ``fan_in`` matrices at a time; neither setting affects the result.

    Null text is treated as empty and has no tokens. Document IDs may be null or duplicated, and
    duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    model_proto = Path(model_path).read_bytes()
    if chunk_chars < PieceModel(model_proto).longest:
        raise ValueError(
            "a chunk must be at least as long as the model's longest piece"
        )
    texts = docs.select(
        struct(*keep).alias("row"), coalesce("text", lit("")).alias("text")
    )
    row_ddl = column_ddl(texts, "row")
    # Check the byte length first: it is cheap and rules out nearly all texts.
    is_long = (octet_length("text") >= 2 * chunk_chars) & (
        length("text") >= 2 * chunk_chars
    )
    encoded_short_df = texts.filter(~is_long).mapInArrow(
        partial(_encode_whole, model_proto),
        f"{row_ddl}, token_ids array<int>, round_trip boolean",
    )
    encoded_long_df = _encode_in_chunks(
        texts.filter(is_long), model_proto, chunk_chars, fan_in
    )
    return encoded_short_df.union(encoded_long_df).selectExpr(
        "row.*", "token_ids", "bigint(size(token_ids)) AS n_tokens", "round_trip"
    )


def decode_documents(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` into ``text``. Null or empty arrays decode to an empty string."""
    return encoded_df.withColumn(
        "text", _decode_column(Path(model_path).read_bytes(), "token_ids")
    )


def find_boundary_states(matrices: DataFrame, fan_in: int) -> DataFrame:
    """Find the ``entry`` and ``exit`` state of each chunk on its document's best path.

    ``matrices`` has the document's ``key``, the chunk's ``position`` and its ``matrix``.
    """

    def multiply_matrices(chunks: pa.Table) -> pa.Table:
        product = reduce(_max_plus, _sort_chunks(chunks)[1])
        group_key = (
            chunks.slice(0, 1)
            .select(["key", "group"])
            .rename_columns(["key", "position"])
        )
        return group_key.append_column(
            "matrix", pa.array([product.tolist()], MATRIX_TYPE)
        )

    def resolve_states(chunks: pa.Table) -> pa.Table:
        sorted_chunks, chunk_matrices = _sort_chunks(chunks)
        states = _find_best_path(
            chunk_matrices, chunks["entry"][0].as_py(), chunks["exit"][0].as_py()
        )
        columns = {"key": sorted_chunks["key"], "position": sorted_chunks["position"]}
        return pa.table(columns | {"entry": states[:-1], "exit": states[1:]})

    grouped_df = matrices.withColumn("group", expr(f"position div {fan_in}"))
    group_states_df = (
        grouped_df.groupBy("key", "group")
        .applyInArrow(
            multiply_matrices, "key string, position long, matrix array<array<double>>"
        )
        .selectExpr("*", "0 AS entry", "0 AS exit")
        .groupBy("key")
        .applyInArrow(resolve_states, STATES_SCHEMA)
        .withColumnRenamed("position", "group")
    )
    joined_df = grouped_df.join(group_states_df, ["key", "group"])
    return joined_df.groupBy("key", "group").applyInArrow(resolve_states, STATES_SCHEMA)


def _encode_in_chunks(
    texts: DataFrame, model_proto: bytes, chunk_chars: int, fan_in: int
) -> DataFrame:
    """Encode each distinct text once, then join the token IDs back to the input rows."""
    keyed_texts = texts.selectExpr("row", "sha2(text, 256) AS key", "text")
    chunk_ddl = "key string, position long, text string, begin long, end long"
    all_chunks = saved(
        keyed_texts.mapInArrow(
            partial(_split_into_chunks, model_proto, chunk_chars),
            f"{column_ddl(texts, 'row')}, {chunk_ddl}",
        )
    ).rows
    distinct_chunks = all_chunks.drop("row").dropDuplicates(["key", "position"])
    scored_chunks = saved(
        distinct_chunks.mapInArrow(
            partial(_add_matrices, model_proto),
            f"{chunk_ddl}, matrix array<array<double>>",
        )
    ).rows
    states_df = find_boundary_states(
        scored_chunks.select("key", "position", "matrix"), fan_in
    )
    encoded_df = (
        scored_chunks.drop("matrix")
        .join(states_df, ["key", "position"])
        .mapInArrow(
            partial(_backtrace, model_proto),
            "key string, position long, ids array<int>",
        )
        .groupBy("key")
        .agg(
            *aliased_exprs(
                token_ids="flatten(sort_array(collect_list(struct(position, ids))).ids)"
            )
        )
        .withColumn(
            "round_trip",
            sha2(_decode_column(model_proto, "token_ids"), 256) == col("key"),
        )
    )
    row_keys_df = all_chunks.filter("position = 0").select("row", "key")
    return row_keys_df.join(encoded_df, "key").select("row", "token_ids", "round_trip")


def _decode_column(model_proto: bytes, token_ids_col: str) -> Column:
    @arrow_udf("string")
    def decode(encoded: pa.Array) -> pa.Array:
        id_arrays = [
            ids.values.to_numpy() if ids.is_valid else np.empty(0) for ids in encoded
        ]
        return pa.array(PieceModel(model_proto).decode(id_arrays), pa.string())

    return decode(token_ids_col)


def _encode_whole(
    model_proto: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for model, batch in _with_model(model_proto, batches):
        texts = batch["text"].to_pylist()
        encoded = model.encode(list(map(model.whole.normalize, texts)))
        round_trip = [
            decoded == text
            for decoded, text in zip(model.decode(encoded), texts, strict=True)
        ]
        yield pa.record_batch(
            {
                "row": batch["row"],
                "token_ids": pa.array(encoded, TOKEN_IDS_TYPE),
                "round_trip": round_trip,
            }
        )


def _split_into_chunks(
    model_proto: bytes, chunk_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for model, batch in _with_model(model_proto, batches):
        for row_index, raw_text in enumerate(batch["text"]):
            text = model.whole.normalize(raw_text.as_py())
            starts = range(
                0, max(len(text) // chunk_chars, 1) * chunk_chars, chunk_chars
            )
            chunks = []
            for position, (begin, end) in enumerate(pairwise([*starts, len(text)])):
                offset = max(begin - model.longest, 0)
                chunks.append(
                    (
                        position,
                        text[offset : end + model.longest],
                        begin - offset,
                        end - offset,
                    )
                )
            doc_keys = batch.select(["row", "key"]).take([row_index] * len(chunks))
            columns = [*doc_keys.columns, *map(pa.array, zip(*chunks, strict=True))]
            yield pa.record_batch(
                columns, ["row", "key", "position", "text", "begin", "end"]
            )


def _add_matrices(
    model_proto: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for model, batch in _with_model(model_proto, batches):
        matrices = [
            chunk.transfer_matrix().tolist() for chunk in _iter_chunks(model, batch)
        ]
        yield batch.append_column("matrix", pa.array(matrices, MATRIX_TYPE))


def _backtrace(
    model_proto: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for model, batch in _with_model(model_proto, batches):
        entry_states = batch["entry"].to_pylist()
        exit_states = batch["exit"].to_pylist()
        ids = list(
            map(Chunk.backtrace, _iter_chunks(model, batch), entry_states, exit_states)
        )
        yield batch.select(["key", "position"]).append_column(
            "ids", pa.array(ids, TOKEN_IDS_TYPE)
        )


def _with_model(
    model_proto: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[PieceModel, pa.RecordBatch]]:
    """Yield each batch with the model, loaded lazily once per task so empty partitions skip it."""
    model = None
    for batch in slice_text_batches(batches):
        model = model or PieceModel(model_proto)
        yield model, batch


def _iter_chunks(model: PieceModel, batch: pa.RecordBatch) -> Iterator[Chunk]:
    for row in batch.select(["text", "begin", "end"]).to_pylist():
        yield Chunk(model, **row)


def _sort_chunks(chunks: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    sorted_chunks = chunks.sort_by("position")
    return sorted_chunks, list(map(np.array, sorted_chunks["matrix"].to_pylist()))


def _max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right).max(axis=1)


def _find_best_path(
    matrices: Sequence[np.ndarray], entry_state: int, exit_state: int
) -> list[int]:
    """Return the boundary states on a best path from ``entry_state`` to ``exit_state``."""
    scores = [matrices[0][[entry_state]]]
    for matrix in matrices[1:-1]:
        scores.append(_max_plus(scores[-1], matrix))
    states = [exit_state]
    for step in range(len(matrices) - 1, 0, -1):
        states.append(
            int((scores[step - 1][0] + matrices[step][:, states[-1]]).argmax())
        )
    return [entry_state, *reversed(states)]
