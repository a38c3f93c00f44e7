"""The published catalog: every row on its page in title order, so that readers go on from any row at the same cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.numbering import numbered
from cadenza.schemas import CATALOG, CATALOG_COLUMNS
from cadenza.session import work_dir
from cadenza.sources import versions
from cadenza.sources.catalog import read_catalog, stage

ORDER = ("title_normalized", "business_key", "work_id")
#: Pages that are stored together. Reading on from a row opens at most two such blocks.
BLOCK_PAGES = 2000

_PLACE = [T.StructField("position", T.LongType()), T.StructField("page", T.LongType()), T.StructField("next_work_id", T.StringType())]
PAGES = T.StructType([*CATALOG.fields, *_PLACE, T.StructField("block", T.LongType())])


def write_pages(catalog: DataFrame, pages_path: str, page_size: int = 50) -> int:
    """Publish ``catalog`` in title order (code points, then key and id) as the next version at ``pages_path``; returns its number.

    Adds ``position`` from 1 without gaps, the ``page`` of ``page_size`` rows, and the
    ``next_work_id``. Sorting and numbering go in ranges, so no task gets the whole catalog.
    """
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    spark = catalog.sparkSession
    placed = numbered(catalog.select(*CATALOG_COLUMNS), [], [F.col(c) for c in ORDER], "position")
    page = F.floor((F.col("position") - 1) / page_size) + 1
    placed = stage(placed.withColumn("page", page).withColumn("block", F.floor((F.col("page") - 1) / BLOCK_PAGES)), work_dir(spark, "catalog-order"))
    following = F.lead("work_id").over(Window.partitionBy("block").orderBy("position"))
    starts = placed.groupBy((F.col("block") - 1).alias("block")).agg(F.min_by("work_id", "position").alias("start"))
    linked = placed.withColumn("following", following).join(starts, "block", "left").withColumn("next_work_id", F.coalesce("following", "start"))
    folder = versions.new_folder(pages_path)
    linked.select(*PAGES.names).repartition("block").sortWithinPartitions("block", "position").write.partitionBy("block").parquet(folder)
    return versions.publish(spark, pages_path, folder)


def read_pages(spark: SparkSession, pages_path: str) -> DataFrame:
    """The catalog as last published, with each row's place."""
    return versions.read_version(spark, pages_path, PAGES)


def rows_after(spark: SparkSession, pages_path: str, position: int, count: int) -> DataFrame:
    """The ``count`` rows after the one at ``position``, which may be any; 0 starts at the first. Blocks before it are not read."""
    rows = read_pages(spark, pages_path)
    size = rows.where("block = 0").agg(F.count("*")).first()[0] or 1  # rows of a full block, or of the only one
    blocks = list(range(position // size, (position + count - 1) // size + 1))
    return rows.where(F.col("block").isin(blocks) & F.col("position").between(position + 1, position + count)).drop("block").orderBy("position")


def publish_catalog_pages(spark: SparkSession, tables_dir: str, page_size: int = 50, pages_path: str | None = None) -> DataFrame:
    """Publish the whole catalog in pages; every work with its place, read back from the published copy."""
    pages_path = pages_path or work_dir(spark, "catalog-pages")
    write_pages(read_catalog(spark, f"{tables_dir.rstrip('/')}/catalog_works.parquet"), pages_path, page_size)
    return read_pages(spark, pages_path).select("work_id", "position", "page", "next_work_id")
