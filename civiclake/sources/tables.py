"""Readers for input tables, each a ``NAME.parquet`` file or directory in the data directory."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from civiclake.schemas import INPUT_TABLES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Read an input table, or a subset of its columns, with the declared schema."""
    table_schema = INPUT_TABLES[name]
    read_schema = {
        column: dtype
        for column, dtype in table_schema.items()
        if column in (columns or table_schema)
    }
    return spark.read.schema(to_ddl(read_schema)).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the existing and newly arriving files of an input table, oldest first."""
    # The file stream source accepts a single file only if its path is a glob pattern.
    return stream_files(spark, table_path(data_dir, f"{{{name}}}"), INPUT_TABLES[name])


def stream_files(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Stream a directory of Parquet files, using ``columns`` as the schema.

    Each micro-batch reads all available files, because merging a backlog in smaller batches would
    repeatedly rewrite the same month partitions.
    """
    return create_file_stream_reader(spark).schema(to_ddl(columns)).parquet(path)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up every new file regardless of its age.

    By default, Spark silently skips files modified a week or more before the newest file.
    """
    return spark.readStream.option("maxFileAge", "36500d")
