"""Tests for chunked encoding against whole-text SentencePiece encoding. Texts are synthetic."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from civiclake.llm.pieces import decode_documents, encode_documents
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a minimal SentencePiece model: <unk>, followed by each piece and its score."""
    entries = [b"\x0a\x05<unk>\x18\x02"] + [
        b"\x0a%c%s\x15%s"
        % (len(piece.encode()), piece.encode(), struct.pack("<f", score))
        for piece, score in scores.items()
    ]
    return b"".join(b"\x0a%c%s" % (len(entry), entry) for entry in entries)


@pytest.mark.parametrize(("chunk_chars", "fan_in"), [(16, 3), (101, 256)])
def test_bpe_ids_are_independent_of_chunk_boundaries(
    spark, piece_model, chunk_chars, fan_in
):
    rng = random.Random(0)
    parts = [
        "the",
        "in",
        "er",
        "ation",
        " ",
        " ",
        "\n",
        "😀",
        "𒀀",
        "梦",
        "é",
        "=",
        "<s>",
        "12",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(25)]
    # These texts have no guaranteed token boundary, so the chunk states depend on each other.
    texts += [
        "a" * 701,
        "b" + " " * 333 + "c",
        "-" * 450,
        "inter" * 90,
        generate_text(1, 300),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = SentencePieceProcessor(model_file=str(piece_model))
    docs_df = documents(spark, rows)
    encoded_df = encode_documents(
        docs_df, piece_model, chunk_chars=chunk_chars, fan_in=fan_in
    )
    decoded_df = decode_documents(encoded_df, piece_model)[
        "doc_id", "token_ids", "text", "round_trip"
    ]
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (doc_id, tokenizer.encode(text or ""), text or "", True)
        for doc_id, text in rows
    )


def test_chunked_unigram_encoding_matches_optimal_whole_text_score(spark, tmp_path):
    rng = random.Random(1)
    pieces = {"".join(rng.choices("ab▁", k=rng.randint(1, 5))) for _ in range(80)}
    scores = {piece: -rng.randint(4, 40) / 4 for piece in sorted({*pieces, *"ab▁"})}
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model(scores))
    tokenizer = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ["ab", "a", "aab ", "ab??"] * 4
    ]

    def score_and_decode(token_ids: list[int]) -> tuple[float, str]:
        return sum(tokenizer.get_score(token_ids)), tokenizer.decode(token_ids)

    encoded_df = encode_documents(
        documents(spark, enumerate(texts)), path, chunk_chars=7, fan_in=4
    )
    assert [
        score_and_decode(row.token_ids) for row in sorted(encoded_df.collect())
    ] == [score_and_decode(tokenizer.encode(text)) for text in texts]


def test_long_text_is_not_truncated_and_lossy_encoding_is_flagged(spark, piece_model):
    texts = [generate_text(1, 60_000), "a▁b", "a▁b " * 20_000]
    tokenizer = SentencePieceProcessor(model_file=str(piece_model))
    encoded_df = encode_documents(documents(spark, enumerate(texts)), piece_model)
    assert sorted(encoded_df.collect()) == [
        (n, ids, len(ids), n == 0) for n, ids in enumerate(tokenizer.encode(texts))
    ]


def test_empty_input_returns_no_rows_and_null_ids_decode_to_empty_string(
    spark, piece_model
):
    assert encode_documents(documents(spark, []), piece_model).collect() == []
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids")
    assert decode_documents(null_ids_df, piece_model).first().text == ""
