"""The catalog and its key index, each a folder of Parquet files or a table known by name.

A target with a slash is a folder, any other a table name such as ``music.works``.
Both stores are append-only, have one writer, and lie in ``PARTS`` parts by a
hash of the business key, so that a load reads only the parts that its own keys
can be in. New rows are written to a staging folder first and read back, so the
rows reported are exactly the rows appended, even though the store changes
underneath the lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schemas import CATALOG, SEEN_KEYS

#: Parts of a store. A batch of fewer keys than this leaves parts unread.
PARTS = 64
_PART = T.StructField("part", T.IntegerType())


def _is_folder(target: str) -> bool:
    return "/" in target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _part_of(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def _read(spark: SparkSession, target: str, schema: T.StructType, keys: DataFrame | None) -> DataFrame:
    if _is_folder(target):
        rows = spark.read.schema(T.StructType([*schema.fields, _PART])).parquet(target)
    else:
        rows = spark.table(target)
    if keys is not None:
        parts = [r["part"] for r in keys.select(_part_of("business_key").alias("part")).distinct().collect()]  # at most PARTS numbers
        rows = rows.where(F.col("part").isin(parts) | F.col("part").isNull())  # null: a folder of rows that were never dealt to parts
    return rows.select(*schema.names)


def read_catalog(spark: SparkSession, target: str, keys: DataFrame | None = None) -> DataFrame:
    """The catalog with its fixed eight-column schema; with ``keys`` (``business_key``), only the parts that can hold them."""
    return _read(spark, target, CATALOG, keys)


def read_index(spark: SparkSession, target: str, keys: DataFrame | None = None) -> DataFrame:
    """The key index ``business_key -> work_id``; with ``keys`` (``business_key``), only the parts that can hold them."""
    return _read(spark, target, SEEN_KEYS, keys)


def append(rows: DataFrame, target: str) -> None:
    """Append rows with a ``business_key`` to a store, which is created if it is missing."""
    writer = rows.withColumn("part", _part_of("business_key")).repartition("part").write.mode("append").partitionBy("part")
    if _is_folder(target):
        writer.parquet(target)
    else:
        writer.format("parquet").saveAsTable(target)


def ensure_store(spark: SparkSession, target: str, schema: T.StructType) -> None:
    """Create an empty store when there is none yet."""
    if not (exists(spark, target) if _is_folder(target) else spark.catalog.tableExists(target)):
        append(spark.createDataFrame([], schema), target)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet folder at ``path`` when none exists yet."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a fresh staging folder and return it read back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet folder at ``path``, or an empty frame of ``schema`` when nothing was written there yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
