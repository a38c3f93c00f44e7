"""The gated upload ingest as a stream of file versions.

Each micro-batch takes the file versions that no earlier batch processed and
ingests them as the batch of its own number. A trigger that was stopped halfway is
repeated under the same number after a restart and loads each work once, so over the
whole stream the run states, the catalog and the index equal those of one batch
ingest of the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans.ingest import FILE_KEY, IngestStore, ingest_batch, read_states
from cadenza.schemas import FILE_LISTING
from cadenza.streaming.common import file_stream, run_to_end


def ingest_trigger(batch: DataFrame, batch_id: int, store: IngestStore) -> None:
    """Ingest one micro-batch, without the versions that earlier ones ingested."""
    done = read_states(batch.sparkSession, store).where(F.col("batch") != batch_id).select(*FILE_KEY)
    ingest_batch(batch.join(done, FILE_KEY, "left_anti"), batch_id, store)


def ingest_stream(listing_stream: DataFrame, store: IngestStore, trigger=ingest_trigger) -> None:
    """Run the gated ingest over a stream of file versions until it is drained; after a stop, go on where it ended."""
    writer = listing_stream.writeStream.foreachBatch(lambda df, batch_id: trigger(df, batch_id, store))
    run_to_end(writer, f"{store.path}/progress")


def ingest_listings(spark: SparkSession, listing_folder: str, store: IngestStore, files_per_trigger: int = 2, trigger=ingest_trigger) -> None:
    """Stream a folder of listing files (Parquet, the listing schema) through the gated ingest."""
    ingest_stream(file_stream(spark, listing_folder, FILE_LISTING, files_per_trigger), store, trigger)
