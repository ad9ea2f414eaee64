"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a session, the previous stage's output and the input table directory. All stages
but the last preserve their input columns, including extra ones, and all return an empty result
for empty input. Texts are never truncated, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from civiclake.llm.corpus import read_corpus_table, saved
from civiclake.llm.decontamination import find_benchmark_matches, drop_contaminated
from civiclake.llm.jaccard import drop_near_duplicates
from civiclake.llm.pieces import encode_documents
from civiclake.llm.quality import drop_low_quality
from civiclake.llm.queries import default_piece_model
from civiclake.llm.secret_scan import redact_secrets


def keep_good(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents, using per-language thresholds certified against ``labels``.

    Null and empty texts are dropped. Nulls in other columns and duplicate rows do not affect
    which documents pass.
    """
    return drop_low_quality(docs_df, read_corpus_table(spark, data_dir, "labels"))


def keep_one_of_each(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard >= 0.8), keeping the lowest id per cluster.

    Duplicate rows collapse to one, null ids rank last, and texts without words are all kept.
    """
    return drop_near_duplicates(docs_df, words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, allowing one edit per ten characters.

    Matching uses only the text: null and empty texts are kept, and duplicate rows are kept or
    dropped together.
    """
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return drop_contaminated(docs_df, find_benchmark_matches(docs_df, benchmark_df))


def redact(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``, which is null for null text.

    No rows are dropped.
    """
    return redact_secrets(docs_df).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's id, language, source and token ids; null or empty text has no tokens."""
    return encode_documents(
        docs_df, default_piece_model(), keep=("doc_id", "lang", "source")
    )


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_redaction", redact),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the checkpoint directory."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs_df = saved(stage(spark, docs_df, data_dir)).rows
    return docs_df
