"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, is computed once no matter how often it is read, and
has a known size, so Spark can decide whether to broadcast it.
"""

import atexit
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from civiclake.functions.sql import aliased_exprs
from civiclake.storage.files import Folder


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame, its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(_get_local_temp_dir().name).as_uri()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/civiclake-{uuid4().hex}"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    **metrics: str,
) -> tuple[int, dict[str, Any]]:
    """Write Parquet to a new path; return the row count and metrics observed in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *aliased_exprs(row_count="count(*)", **metrics)
    )
    observed_df.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    metric_values = dict(observation.get)
    return metric_values.pop("row_count"), metric_values


def materialize(df: DataFrame, **metrics: str) -> MaterializedResult:
    """Materialize ``df`` and keep its files so that lazily evaluated results can read them."""
    return _save(df, new_scratch_path(df.sparkSession), metrics)


@contextmanager
def staged(df: DataFrame, **metrics: str) -> Iterator[MaterializedResult]:
    """Materialize ``df`` for the duration of a ``with`` block, then delete its files."""
    spark = df.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary() as temp_dir:
        yield _save(df, f"{temp_dir}/rows", metrics)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local mode, which is deleted on process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="civiclake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir


def _save(df: DataFrame, path: str, metrics: dict[str, str]) -> MaterializedResult:
    row_count, metric_values = write_parquet(df, path, **metrics)
    return MaterializedResult(
        df.sparkSession.read.schema(df.schema).parquet(path), row_count, metric_values
    )
