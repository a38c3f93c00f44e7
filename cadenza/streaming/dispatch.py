"""Dispatch queue messages continuously, once per message id.

Streaming ``dropDuplicates`` on the message id keeps every id in the state
store for good, so a redelivery in a later trigger is dropped. Each batch
writes its announced files and its failed messages to partitions named by
the batch id, so a replayed batch overwrites exactly its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.arrivals import explode_arrivals
from cadenza.schemas import ARRIVAL_MESSAGE
from cadenza.streaming.common import file_stream, run_to_end

#: The files that messages announced, with the batch that dispatched them.
ANNOUNCED = "message_id string, record_index int, bucket string, object_key string, batch long"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def dispatch_stream(messages: DataFrame, announced_path: str, failed_path: str, checkpoint_path: str) -> None:
    """Announced files to ``announced_path`` and failed messages to ``failed_path``; runs until drained."""
    first_delivery = messages.dropDuplicates(["message_id"])

    def dispatch_batch(batch: DataFrame, batch_id: int) -> None:
        announced, failed = explode_arrivals(batch)
        _write_batch(announced.select("message_id", "record_index", "bucket", "object_key"), announced_path, batch_id)
        _write_batch(failed, failed_path, batch_id)

    run_to_end(first_delivery.writeStream.foreachBatch(dispatch_batch), f"{checkpoint_path}/progress")


def dispatch_folder(spark, messages_folder: str, announced_path: str, failed_path: str, checkpoint_path: str, files_per_trigger: int = 2) -> None:
    """Stream a folder of message files (Parquet) through the dispatcher."""
    stream = file_stream(spark, messages_folder, ARRIVAL_MESSAGE, files_per_trigger)
    dispatch_stream(stream, announced_path, failed_path, checkpoint_path)
