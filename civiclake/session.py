"""SparkSession setup for the CLI, plus helpers that work with any session."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Tuning only: these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream of the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs apply the same transformations to many tables, so cache the generated code for reuse.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Wide projections generate methods above this size, which the JVM does not JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

CONCURRENT_JOBS = 8


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("civiclake")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_run_timestamp() -> datetime:
    """Return the UTC run timestamp, taken on the driver so it is stable across task retries."""
    return datetime.now(UTC).replace(tzinfo=None)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as run statistics, without triggering a job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Overlapping the jobs keeps the cluster busy while one of them waits on straggler tasks.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
