"""Tests for secret scanning against regexes with no prefilter. All credentials here are fake."""

import hashlib
import random
import re
import zlib

import pytest

from civiclake.llm import secret_scan as scan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

GENERIC_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def without_prefilter(text: str) -> list[tuple]:
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (_, pattern, group, min_length) in enumerate(GENERIC_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [
        (GENERIC_PATTERNS[rule_index][0], start, end)
        for start, rule_index, end in matches
    ]


def encode_base_n(value: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[value // base**power % base] for power in reversed(range(width))
    )


def made_up_token(prefix: str) -> str:
    body = "MadeUpForTheTestNotRealAtAllXY"
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), scan.BASE62, 6)


def make_fake_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    return encode_base_n(int.from_bytes(with_checksum), scan.BASE58, 111)


def test_generic_spans_match_reference_without_prefilter(spark):
    rng = random.Random(0)
    parts = "token SECRET Api_Key apikey passwd to\u212aen = : ' \" AKIA MADEUP12 0123abcd ABCDEF"
    fragments = [*parts.split(), " ", "=", "0123abcd", "é😀"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    rows = [
        *enumerate([*texts, f"{generate_text(1, 50_000)} {'f' * 100_000}"]),
        *EDGE_CASE_ROWS,
    ]
    actual = scan.find_secrets(documents(spark, rows), scan.GENERIC_RULES).collect()
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in actual
    ) == sort_rows((doc_id, without_prefilter(text or "")) for doc_id, text in rows)


def test_assignment_spans_full_match_and_min_length_applies_to_value(spark):
    texts = [
        'é my_Token": "0123456789abcdef"',
        "password = made-up",
        "secret=AKIAMADEUP12MADEUP",
    ]
    secrets_df = scan.find_secrets(documents(spark, enumerate(texts)))
    assert [spans for _, spans in sorted(secrets_df.collect())] == [
        [("assign", 5, 30), ("hex", 14, 30)],
        [],
        [("assign", 0, 25), ("access", 7, 25)],
    ]


def test_format_rules_require_valid_checksum(spark):
    valid_tokens = {
        "github": made_up_token("ghp_"),
        "npm": made_up_token("npm_"),
        "wallet": make_fake_wallet_key(),
        "card": "4111 1111 1111 1111",
    }
    texts = [f"é {token} and {token[:-2]}27" for token in valid_tokens.values()]
    secrets_df = scan.find_secrets(
        documents(spark, enumerate(texts)), scan.FORMAT_RULES
    )
    assert [spans for _, spans in sorted(secrets_df.collect())] == [
        [(kind, 2, 2 + len(token))] for kind, token in valid_tokens.items()
    ]


@pytest.mark.parametrize(
    "example", ["A12UEL5L", "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"]
)
def test_bech32_accepts_spec_test_vectors(example):
    assert scan.bech32_holds(example) and not scan.bech32_holds(example[:-1] + "q")


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    private_key = (
        f"-----BEGIN PRIVATE KEY-----\n{'MadeUp' * 9}\n-----END PRIVATE KEY-----"
    )
    text = f'😀 token = "{"ab12" * 5}-x", {made_up_token("ghp_")} {private_key}.'
    docs_df = documents(spark, [(1, text), *EDGE_CASE_ROWS])
    redacted_df = scan.redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(1, '😀 token = "[REDACTED]", [REDACTED] [REDACTED].'), *EDGE_CASE_ROWS]
    assert sort_rows(redacted_df["doc_id", "text"].collect()) == sort_rows(expected)
    assert scan.find_secrets(redacted_df).filter("size(secrets) > 0").count() == 0


def test_empty_input_returns_no_rows(spark):
    assert scan.find_secrets(documents(spark, [])).collect() == []
