"""The raw (bronze) table: every landed file version, bytes unchanged, append-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.schemas import BRONZE
from cadenza.sources.catalog import ensure_table, stage

KEY = ["path", "version_id"]


def as_bronze(listing: DataFrame) -> DataFrame:
    """File versions in the raw table's shape; a version listed twice appears once."""
    rows = listing.dropDuplicates(KEY)
    return rows.select("path", "version_id", F.col("modification_time").alias("arrived_at"), "length", "content")


def land(listing: DataFrame, bronze_path: str, staging_path: str) -> DataFrame:
    """Append the versions the raw table does not hold yet; older versions are never rewritten.

    New rows are staged first, so the append never reads the folder it writes.
    Returns the rows appended.
    """
    spark = listing.sparkSession
    ensure_table(spark, bronze_path, BRONZE)
    existing = spark.read.schema(BRONZE).parquet(bronze_path).select(*KEY)
    new = stage(as_bronze(listing).join(existing, KEY, "left_anti"), staging_path)
    new.write.mode("append").parquet(bronze_path)
    return new


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The raw table."""
    return spark.read.schema(BRONZE).parquet(bronze_path)
