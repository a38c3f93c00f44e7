"""Load each business key once, forever, across a stream of silver records.

The state is the key index: the seed entries plus every key loaded so far;
keys never expire. Records arrive in arrival order (``arrived_at,
source_file, row_ordinal``). A micro-batch keeps the first record per key,
drops keys the index already holds and appends the rest, so a replayed batch
or a restart loads no key twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.loading import loaded_records
from cadenza.schemas import SEEN_KEYS
from cadenza.sources.catalog import read_index, read_or_empty, stage
from cadenza.streaming.common import file_stream, run_to_end

LOADED = T.StructType([*SEEN_KEYS.fields, T.StructField("batch", T.LongType())])


def dedup_stream(records: DataFrame, seed_index: DataFrame, loaded_path: str, checkpoint_path: str) -> None:
    """Append ``business_key, work_id`` of every newly loaded key to ``loaded_path``; runs until drained."""
    spark = records.sparkSession

    def dedup_batch(batch: DataFrame, batch_id: int) -> None:
        loaded_before = read_or_empty(spark, loaded_path, LOADED).where(F.col("batch") != batch_id)
        index = seed_index.select("business_key").unionByName(loaded_before.select("business_key"))
        fresh = loaded_records(batch, index).select("business_key", "work_id", F.lit(batch_id).cast("bigint").alias("batch"))
        staged = stage(fresh, f"{checkpoint_path}/staging/batch={batch_id}")
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(loaded_path)
        )

    run_to_end(records.writeStream.foreachBatch(dedup_batch), f"{checkpoint_path}/progress")


def read_loaded(spark: SparkSession, loaded_path: str) -> DataFrame:
    """Every key the stream loaded, with the work id that loaded it."""
    return read_or_empty(spark, loaded_path, LOADED).select("business_key", "work_id")


def dedup_folder(spark, silver_folder: str, schema: T.StructType, seed_index_path: str, loaded_path: str, checkpoint_path: str, files_per_trigger: int = 2) -> None:
    """Stream a folder of silver record files (Parquet) through the key dedup."""
    stream = file_stream(spark, silver_folder, schema, files_per_trigger)
    dedup_stream(stream, read_index(spark, seed_index_path), loaded_path, checkpoint_path)
