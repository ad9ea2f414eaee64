"""Tests for the named corpus queries against pure-Python references on the smallest sample."""

import base64
import hashlib
import html
import re
import zlib

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from civiclake.llm import queries
from civiclake.llm.decontamination import normalise
from tests.llm.corpora import sort_rows
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_licenses import words
from tests.llm.test_quality import reference_signals
from tests.llm.test_secret_scan import without_prefilter


@pytest.fixture
def table(data_root):
    def read_as_dict(name: str, *columns: str) -> dict:
        arrow_table = pq.read_table(
            data_root / "sf0.001" / f"{name}.parquet", columns=list(columns)
        )
        return dict(zip(*arrow_table.to_pydict().values(), strict=True))

    return read_as_dict


@pytest.fixture
def texts(table) -> dict[int, str]:
    return table("documents", "doc_id", "text")


@pytest.fixture
def result(spark, data_root):
    return lambda query: {
        row[0]: row for row in query(spark, f"{data_root}/sf0.001").collect()
    }


def test_license_scan(result, texts):
    phrases = ["under the mit license", "apache license version 2", "cc by nc"]
    rows = result(queries.license_scan)
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in texts.items()):
        starts = [
            start
            for start in range(len(tokens))
            for phrase in map(str.split, phrases)
            if tokens[start : start + len(phrase)] == phrase
        ]
        first_and_last = min(starts, default=None), max(starts, default=None)
        assert rows[doc_id][1:5] == (len(tokens), len(starts), *first_and_last)
        assert set(rows[doc_id].base_labels.split(",")) <= {
            "",
            *rows[doc_id].labels.split(","),
        }


def test_piece_encoding(result, texts, piece_model):
    tokenizer = SentencePieceProcessor(model_file=str(piece_model))
    actual = {
        doc_id: row.token_ids for doc_id, row in result(queries.piece_encoding).items()
    }
    assert actual == {doc_id: tokenizer.encode(text) for doc_id, text in texts.items()}


def test_quality_rules(result, texts):
    actual = {doc_id: row[1:7] for doc_id, row in result(queries.quality_rules).items()}
    assert actual == {doc_id: reference_signals(text) for doc_id, text in texts.items()}


def test_language_model_scores(result, texts):
    held_out = [
        row for row in result(queries.language_model_scores).values() if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        n for n in texts if zlib.crc32(b"%d" % n) % 10 == 0
    }
    assert sum(row.score - row.base_score for row in held_out) > 0


def test_benchmark_contamination(result, texts, table):
    items = {
        n: normalise(text) for n, text in table("benchmark", "item_id", "text").items()
    }
    rows = result(queries.benchmark_contamination)
    for doc_id, text in zip(texts, map(normalise, texts.values()), strict=True):
        assert rows[doc_id].item_ids == [n for n, item in items.items() if item in text]


def test_article_texts(result, table):
    rows = result(queries.article_texts)
    for page_id, page in table("pages", "page_id", "html").items():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        text = " ".join(html.unescape(article).split())
        assert rows[page_id][2:] == (text, len(text))


def test_warc_round_trip(result, table):
    rows = result(queries.warc_round_trip)
    for page_id, page in table("pages", "page_id", "html").items():
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        assert rows[page_id][1:5] == (len(page.encode()), digest, "response", None)


def test_near_duplicate_groups(result, texts):
    actual = sort_rows(result(queries.near_duplicate_groups).values())
    assert actual == brute_force_components(list(texts.items()), 3, "0.9")


def test_secret_spans(result, texts):
    rows = result(queries.secret_spans)
    for doc_id, spans in zip(
        texts, map(without_prefilter, texts.values()), strict=True
    ):
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert rows[doc_id][1:5] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
