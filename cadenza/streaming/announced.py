"""Ingest each uploaded file once it has both landed and been announced, whichever comes first.

Messages and file versions are two streams of one query. A trigger keeps what came
in as tables: announced paths, and landed versions with their bytes. A version is
ready from the later of its landing and the first message that names its path;
until then either side may wait for any time, restarts included. Ready versions are
ingested in the order in which they became ready. For that, a trigger leaves those
for later that a slower stream could still precede; how the streams are cut makes
no difference to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.arrivals import explode_arrivals
from cadenza.plans.arrivals import message_rejects, write_rejects
from cadenza.plans.ingest import FILE_KEY, IngestStore, ingest_batch, read_states
from cadenza.schemas import ARRIVAL_MESSAGE, FILE_LISTING
from cadenza.session import work_dir
from cadenza.sources.catalog import read_or_empty, stage
from cadenza.streaming.common import run_to_end

ANNOUNCED = "path string, announced_at timestamp, batch long"
LANDED = "path string, version_id string, modification_time timestamp, length long, content binary, batch long"
#: How far each stream had come, by its own times.
CLOCK = "heard_to timestamp, landed_to timestamp, batch long"


def _table(spark: SparkSession, store: IngestStore, name: str, schema: str) -> DataFrame:
    return read_or_empty(spark, f"{store.path}/{name}", schema)


def _keep(batch: DataFrame, batch_id: int, store: IngestStore) -> None:
    """Write what a trigger brought; a repeated trigger replaces its own rows."""
    messages = batch.where("message_id IS NOT NULL").select(*ARRIVAL_MESSAGE.names)
    announced, _ = explode_arrivals(messages)
    paths = announced.groupBy(F.col("object_key").alias("path")).agg(F.min("first_received_at").alias("announced_at"))
    parts = {
        "announced": paths,
        "landed": batch.where("version_id IS NOT NULL").select(*FILE_LISTING.names),
        "clock": batch.agg(F.max("received_at").alias("heard_to"), F.max("modification_time").alias("landed_to")),
    }
    for name, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{store.path}/{name}/batch={batch_id}")
    write_rejects(message_rejects(messages), f"{store.path}/rejects", f"messages-{batch_id}")


def read_ready(spark: SparkSession, store: IngestStore) -> DataFrame:
    """``(path, version_id, ready_at, batch)``: every landed version, ``ready_at`` null while unannounced, and announced paths without one."""
    announced = _table(spark, store, "announced", ANNOUNCED).groupBy("path").agg(F.min("announced_at").alias("announced_at"))
    landed = _table(spark, store, "landed", LANDED).groupBy(*FILE_KEY).agg(F.min("modification_time").alias("landed_at"), F.min("batch").alias("batch"))
    ready = F.when(F.col("announced_at").isNotNull() & F.col("landed_at").isNotNull(), F.greatest("announced_at", "landed_at"))
    return landed.join(announced, "path", "full").select(*FILE_KEY, ready.alias("ready_at"), "batch")


def ingest_ready(spark: SparkSession, store: IngestStore, all_arrived: bool = False) -> None:
    """Ingest the ready versions that nothing still to come can precede, or every ready one if ``all_arrived``."""
    states = read_states(spark, store)
    ready = read_ready(spark, store).where("ready_at IS NOT NULL").join(states.select(*FILE_KEY), FILE_KEY, "left_anti")
    if not all_arrived:
        heard, landed = _table(spark, store, "clock", CLOCK).agg(F.max("heard_to"), F.max("landed_to")).first()
        if heard is None or landed is None:
            return
        ready = ready.where(F.col("ready_at") < F.lit(min(heard, landed)))
    ready = stage(ready, work_dir(spark, "ready-files"))
    batches = [r["batch"] for r in ready.select("batch").distinct().collect()]
    if not batches:
        return
    # Only the triggers that brought a ready file are read again.
    files = _table(spark, store, "landed", LANDED).where(F.col("batch").isin(batches)).drop("batch", "modification_time")
    files = files.join(ready.select(*FILE_KEY, F.col("ready_at").alias("modification_time")), FILE_KEY)
    ingest_batch(files.select(*FILE_LISTING.names), (states.agg(F.max("batch")).first()[0] or 0) + 1, store)


def ingest_announced(messages: DataFrame, listing: DataFrame, store: IngestStore) -> None:
    """Run the ingest over streams of ``messages`` and file versions, each in order of time, until both are drained."""
    spark = messages.sparkSession

    def trigger(batch: DataFrame, batch_id: int) -> None:
        _keep(batch, batch_id, store)
        ingest_ready(spark, store)

    both = messages.unionByName(listing, allowMissingColumns=True)
    run_to_end(both.writeStream.foreachBatch(trigger), f"{store.path}/progress")
    ingest_ready(spark, store, all_arrived=True)


def read_announced(spark: SparkSession, store: IngestStore) -> DataFrame:
    """``(path, version_id, ready_at, count, valid, valid_ratio, loaded)`` of all landed versions, and of announced paths that never landed."""
    return read_ready(spark, store).drop("batch").join(read_states(spark, store).drop("batch"), FILE_KEY, "left")
