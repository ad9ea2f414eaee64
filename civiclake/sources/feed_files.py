"""Read newline-delimited JSON files as feed lines, keyed by file name and line number."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.sql import aliased_exprs
from civiclake.schemas import FEED_LINES_SCHEMA
from civiclake.sources.tables import create_file_stream_reader

# Micro-batch size limit, so that a stream processes a large backlog in several batches.
BATCH_BYTES = 256 * 2**30


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of files as feed lines."""
    return number_lines(_with_file_metadata(spark.read.text(path)))


def stream_text(spark: SparkSession, path: str) -> DataFrame:
    """Stream a directory of text files; ``number_lines`` turns each micro-batch into feed lines."""
    return _with_file_metadata(
        create_file_stream_reader(spark)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .text(path)
    )


def number_lines(text: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file, regardless of how Spark splits the file.

    A line number is the row number within its block plus the line count of all preceding blocks,
    so no window has to sort more than one block.
    """
    line_offset_sql = "sum(lines) OVER (PARTITION BY file_name ORDER BY block) - lines"
    block_offsets_df = (
        text.groupBy("file_name", "block")
        .agg(*aliased_exprs(lines="count(*)"))
        .select("file_name", "block", *aliased_exprs(earlier_lines=line_offset_sql))
    )
    row_number_sql = (
        "row_number() OVER (PARTITION BY file_name, block ORDER BY read_order)"
    )
    return (
        text.select("*", *aliased_exprs(read_order="monotonically_increasing_id()"))
        .join(block_offsets_df, ["file_name", "block"])
        .select("*", *aliased_exprs(line_id=f"earlier_lines + {row_number_sql}"))
        .select(*FEED_LINES_SCHEMA)
    )


def _with_file_metadata(text: DataFrame) -> DataFrame:
    modified_micros_sql = "unix_micros(_metadata.file_modification_time)"
    return text.select(
        *aliased_exprs(
            payload="value",
            file_name="_metadata.file_path",
            block="_metadata.file_block_start",
            landed_at=f"timestampadd(MICROSECOND, {modified_micros_sql}, TIMESTAMP_NTZ '1970-01-01')",
        )
    )
