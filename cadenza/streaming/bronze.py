"""Land file versions into the raw table continuously.

Each micro-batch appends the versions the raw table lacks (an anti join on
``path, version_id``), so a replayed batch adds nothing and a restart resumes
from the checkpoint without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadenza.schemas import FILE_LISTING
from cadenza.sources.bronze import land
from cadenza.streaming.common import file_stream, run_to_end


def land_stream(listing_stream: DataFrame, bronze_path: str, checkpoint_path: str) -> None:
    """Land every file version of ``listing_stream`` into ``bronze_path``; runs until the input is drained."""

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        land(batch, bronze_path, f"{checkpoint_path}/staging/batch={batch_id}")

    run_to_end(listing_stream.writeStream.foreachBatch(land_batch), f"{checkpoint_path}/progress")


def land_folder(spark, listing_folder: str, bronze_path: str, checkpoint_path: str, files_per_trigger: int = 2) -> None:
    """Stream a folder of listing files (Parquet, the listing schema) into the raw table."""
    land_stream(file_stream(spark, listing_folder, FILE_LISTING, files_per_trigger), bronze_path, checkpoint_path)
