"""Queries that run each corpus operator on a data directory with production parameters."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from civiclake.functions.sql import sql_in
from civiclake.llm.corpus import read_corpus_table, saved
from civiclake.llm.decontamination import find_benchmark_matches, flag_contaminated
from civiclake.llm.html_extraction import extract_articles
from civiclake.llm.jaccard import find_similar_documents
from civiclake.llm.language_model import score_documents
from civiclake.llm.licenses import scan_licenses
from civiclake.llm.pieces import encode_documents
from civiclake.llm.quality import assess_quality
from civiclake.llm.secret_scan import GENERIC_RULES, find_secrets
from civiclake.llm.warc import read_archives, resolve_revisits, write_archives
from civiclake.storage.scratch import new_scratch_path


def default_piece_model() -> Path:
    """Return the path to the default SentencePiece model under ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's phrase-matched licenses, and all licenses it mentions or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), default_piece_model()
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, calibrated per language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assess_quality(docs, labels).select(
        "doc_id", *signal_cols, "base_failed", "kept", "broken_rules"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document log10 probabilities from a trigram model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_training = expr("crc32(binary(string(doc_id))) % 10 != 0")
    return score_documents(docs, is_training).scores.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing one edit per ten characters."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, find_benchmark_matches(docs, items))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles.selectExpr("*", "bigint(length(text)) AS n_chars")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back and return the record metadata."""
    path = new_scratch_path(spark)
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    records = saved(read_archives(spark, path, payloads=False)).rows
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_similar_documents(docs, words=3, threshold=0.9)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the generic-rule spans."""

    def format_spans(secrets_expr: str) -> str:
        spans_expr = (
            f"transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return f"array_join({spans_expr}, ',')"

    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_secrets = f"filter(secrets, s -> {sql_in('s.kind', kinds)})"
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(generic_secrets)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )
