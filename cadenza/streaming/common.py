"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``, oldest first, a few files per trigger."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def run(writer, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream with its checkpoint; with ``available_now`` process everything present, then stop."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(writer, checkpoint_path: str) -> None:
    """Process all available input and wait for the stream to finish."""
    query = run(writer, checkpoint_path, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
