"""Jobs that clean up a grown catalog: merge works that are the same song, and find works that no upload holds any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import gate
from cadenza.operators.linking import link_works
from cadenza.plans.uploads import with_work_ids
from cadenza.schemas import CATALOG, CATALOG_COLUMNS
from cadenza.session import work_dir
from cadenza.sources import uploads
from cadenza.sources.catalog import append, stage
from cadenza.tables import read_table

#: A merged catalog has two columns more: all keys that lead to the work, and how many works it was made of.
MERGED = T.StructType([*CATALOG.fields, T.StructField("business_keys", T.ArrayType(T.StringType())), T.StructField("works", T.LongType()), T.StructField("part", T.IntegerType())])


def merge_works(catalog: DataFrame, index: DataFrame, path: str) -> DataFrame:
    """Write ``catalog`` with linked works merged to ``path/catalog``, the index to match to ``path/index``, and return the merged catalog.

    Works are linked as in ``link_works``. The one with the smallest id stays; it takes
    over a code if it has none, and the earliest year. Every key of a merged work, and
    every other index entry that led to one, leads to the work that stays.
    ``path/merged`` records where each merged work went. ``path`` must be new.
    """
    spark = catalog.sparkSession
    clusters = stage(link_works(catalog).select("work_id", F.col("cluster_id").alias("kept_id")), f"{path}/clusters")
    rows = catalog.select(*CATALOG_COLUMNS).join(clusters, "work_id")
    code, own = F.when(F.length("iswc") > 0, F.col("iswc")), F.col("work_id") == F.col("kept_id")
    # At most one row of a cluster is its own, so max() finds it among nulls.
    merged = rows.groupBy("kept_id").agg(
        F.max(F.when(own, F.struct("business_key", "title_normalized", "title_raw", "artists", code.alias("code"), "confidence_score"))).alias("own"),
        F.min(code).alias("code"),
        F.min("first_release_year").alias("first_release_year"),
        F.array_sort(F.collect_set("business_key")).alias("business_keys"),
        F.count("*").alias("works"),
    )
    merged = merged.select(
        F.col("kept_id").alias("work_id"), "own.business_key", "own.title_normalized", "own.title_raw", F.coalesce("own.code", "code").alias("iswc"),
        "own.artists", "first_release_year", "own.confidence_score", "business_keys", "works",
    )
    append(merged, f"{path}/catalog")
    clusters.where("work_id != kept_id").write.parquet(f"{path}/merged")

    keys = rows.select("business_key", F.col("kept_id").alias("work_id"))
    others = index.join(keys, "business_key", "left_anti").join(clusters, "work_id", "left")
    append(keys.unionByName(others.select("business_key", F.coalesce("kept_id", "work_id").alias("work_id"))), f"{path}/index")
    return spark.read.schema(MERGED).parquet(f"{path}/catalog").drop("part")


def merge_split_works(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge catalog works that are the same song, and lead every key they had to the one that stays."""
    merged = merge_works(read_table(spark, tables_dir, "catalog_works"), read_table(spark, tables_dir, "seen_keys"), path or work_dir(spark, "merged-catalog"))
    return merged.select("work_id", "title_raw", "artists", "iswc", "first_release_year", "business_keys", "works")


def withdrawn(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(work_id, business_key, paths, last_held_at)`` of the catalog works that uploads held, but no current version of an upload does.

    ``listing`` has all file versions ever landed. Those that can't be read or fail
    the gate count for nothing. ``paths`` lists the uploads that held the work.
    """
    version = ["path", "version_id"]
    files = stage(uploads.read_files(listing), work_dir(listing.sparkSession, "held-files"))
    admitted = uploads.works(files).join(gate.file_outcomes(files).where("valid").select(*version), version, "left_semi")
    held = with_work_ids(admitted).select(*version, "modification_time", "business_key").distinct()
    age = F.struct("modification_time", "version_id")
    newest = held.groupBy("path").agg(F.max(age).alias("newest"))
    holds = held.join(newest, "path").groupBy("business_key").agg(
        F.max(age == F.col("newest")).alias("current"), F.array_sort(F.collect_set("path")).alias("paths"), F.max("modification_time").alias("last_held_at")
    )
    return catalog.select("work_id", "business_key").join(holds.where("NOT current").drop("current"), "business_key").select("work_id", "business_key", "paths", "last_held_at")


def withdrawn_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog works that uploads once held and no current version of any upload still holds."""
    columns = ["path", "version_id", "modification_time", "length", "content"]
    listing = [read_table(spark, tables_dir, name).select(*columns) for name in ("upload_files", "later_uploads")]
    return withdrawn(listing[0].union(listing[1]), read_table(spark, tables_dir, "catalog_works"))
