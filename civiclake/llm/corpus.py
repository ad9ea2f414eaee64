"""Shared utilities for the corpus operators: table readers, document keys and checkpointing."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from civiclake.sources.tables import table_path
from civiclake.storage.scratch import MaterializedResult, materialize, staged

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def document_key(docs: DataFrame) -> Column:
    """Build a composite join key of id and text hash that tolerates null or duplicate ids."""
    text_hash = xxhash64(docs["text"]).alias("text_hash")
    return struct(docs["doc_id"].cast("long").alias("doc_id"), text_hash)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and ``text``, replacing null text with an empty string."""
    return docs.select(
        document_key(docs).alias("document"), coalesce("text", lit("")).alias("text")
    )


def column_ddl(rows: DataFrame, name: str) -> str:
    """Return the DDL definition of a pass-through column for use in an output schema."""
    return f"{name} {rows.schema[name].dataType.simpleString()}"


def saved(rows: DataFrame, **metrics: str) -> MaterializedResult:
    """Materialize a DataFrame in the checkpoint directory and clean up its shuffle files.

    Downstream stages read the checkpoint, so they can recover from executor loss without them.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, **metrics)


@contextmanager
def temporary_steps() -> Iterator[Callable[..., MaterializedResult]]:
    """Yield a function like ``saved`` whose checkpoints are deleted when the context exits."""
    with ExitStack() as stack:

        def save(rows: DataFrame, **metrics: str) -> MaterializedResult:
            with _shuffle_cleanup_enabled(rows.sparkSession):
                return stack.enter_context(staged(rows, **metrics))

        yield save


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
