"""Catalog operators: projections, paging, key lookups, index drift and split-work reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.keys import primary_artist
from cadenza.schemas import CANONICAL_ARTIST, CATALOG_COLUMNS, STORED_ARTISTS


def entity_columns() -> list[Column]:
    """Columns of the six-field public view: id, both titles, code, raw artist names in order, year."""
    return [
        F.col("work_id"),
        F.col("title_raw").alias("title"),
        F.col("title_normalized"),
        F.col("iswc"),
        F.coalesce(F.transform("artists", lambda a: a["raw"]), F.array().cast("array<string>")).alias("artists"),
        F.col("first_release_year").alias("year"),
    ]


def project_entities(catalog: DataFrame) -> DataFrame:
    """The public entity view of every catalog row."""
    return catalog.select(*entity_columns())


TITLE_ORDER = ("title_normalized", "business_key")


def page(df: DataFrame, order: list[Column], limit: int = 50, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` under ``order``, numbered by ``position``.

    Planned as a top-k (``TakeOrderedAndProject`` with an offset): each task
    keeps at most ``offset + limit`` rows, so the page never needs a global sort.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must be >= 0")
    rows = df.orderBy(*order).offset(offset).limit(limit)
    # The page holds at most `limit` rows, so numbering it in one partition is bounded.
    numbered = rows.withColumn("position", F.row_number().over(Window.orderBy(*order)) + F.lit(offset))
    return numbered.withColumn("position", F.col("position").cast("bigint"))


def page_by_title(catalog: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of full catalog rows by normalized title, then key, in binary order."""
    order = [F.col(c).asc_nulls_first() for c in TITLE_ORDER]
    return page(catalog, order, limit, offset).select("position", *CATALOG_COLUMNS)


def list_entities(catalog: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of the public entity view in normalized-title order."""
    order = [F.col(c).asc_nulls_first() for c in TITLE_ORDER]
    return page(catalog, order, limit, offset).select("position", *entity_columns())


def lookup_by_key(catalog: DataFrame, keys: DataFrame, key: str = "business_key") -> DataFrame:
    """One row per distinct requested key: whether the catalog holds it exactly, and that work's fields."""
    wanted = keys.select(F.col(key).alias("business_key")).where(F.col("business_key").isNotNull()).distinct()
    found = catalog.select(
        "business_key", F.lit(True).alias("_hit"), "work_id", "title_raw", "title_normalized", "iswc", "first_release_year"
    )
    return wanted.join(found, "business_key", "left").select(
        "business_key",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        "work_id",
        "title_raw",
        "title_normalized",
        "iswc",
        "first_release_year",
    )


def lookup_keys(spark: SparkSession, catalog: DataFrame, keys: list[str]) -> DataFrame:
    """``lookup_by_key`` for a list of key strings."""
    frame = spark.createDataFrame([(k,) for k in keys], T.StructType([T.StructField("business_key", T.StringType())]))
    return lookup_by_key(catalog, frame)


def seen_index(catalog: DataFrame) -> DataFrame:
    """The key index as the catalog implies it: each key with its work id."""
    return catalog.select("business_key", "work_id")


def index_drift(catalog: DataFrame, index: DataFrame) -> DataFrame:
    """Keys only in the index, only in the catalog, or in both with different work ids."""
    i = index.select("business_key", F.col("work_id").alias("index_work_id"))
    c = catalog.select("business_key", F.col("work_id").alias("catalog_work_id"))
    both = i.join(c, "business_key", "full_outer")
    drift = (
        F.when(F.col("catalog_work_id").isNull(), F.lit("index_only"))
        .when(F.col("index_work_id").isNull(), F.lit("catalog_only"))
        .when(F.col("index_work_id") != F.col("catalog_work_id"), F.lit("mismatch"))
    )
    return both.select("business_key", drift.alias("drift"), "index_work_id", "catalog_work_id").where(
        F.col("drift").isNotNull()
    )


def split_works(catalog: DataFrame) -> DataFrame:
    """Songs (normalized title and primary artist) held under two or more business keys.

    The key list of a group is part of the answer, so it is collected per
    group; it is bounded by the distinct codes one song carries.
    """
    rows = catalog.where(F.length("title_normalized") > 0).select(
        "title_normalized", primary_artist("artists").alias("primary_artist"), "business_key"
    )
    groups = rows.groupBy("title_normalized", "primary_artist").agg(
        F.count(F.lit(1)).alias("works"), F.array_sort(F.collect_list("business_key")).alias("business_keys")
    )
    return groups.where(F.col("works") >= 2).select(
        "title_normalized", "primary_artist", F.col("works").cast("bigint"), "business_keys"
    )


ARTISTS_JSON_SCHEMA = STORED_ARTISTS


def artists_to_json(artists: Column | str) -> Column:
    """A JSON array of ``{"raw", "norm"}`` objects in list order; ``[]`` for none."""
    c = F.col(artists) if isinstance(artists, str) else artists
    return F.to_json(F.coalesce(c, F.array().cast(STORED_ARTISTS)))


def artists_from_json(text: Column | str) -> Column:
    """The artist list back from its JSON text."""
    return F.from_json(F.col(text) if isinstance(text, str) else text, ARTISTS_JSON_SCHEMA)


def artists_json(catalog: DataFrame) -> DataFrame:
    """Each work's artists as JSON text, and whether parsing it gives the list back exactly."""
    with_json = catalog.select("work_id", "artists", artists_to_json("artists").alias("artists_json"))
    same = F.coalesce(artists_from_json("artists_json") == F.coalesce("artists", F.array().cast(STORED_ARTISTS)), F.lit(False))
    return with_json.select("work_id", "artists_json", same.alias("round_trip"))


def to_canonical_artists(artists: Column | str) -> Column:
    """Stored ``{raw, norm}`` artists to canonical ones with role ``unknown``."""
    c = F.col(artists) if isinstance(artists, str) else artists
    return F.transform(
        F.coalesce(c, F.array().cast(STORED_ARTISTS)),
        lambda a: F.struct(
            a["raw"].alias("name_raw"), a["norm"].alias("name_normalized"), F.lit("unknown").alias("role")
        ).cast(CANONICAL_ARTIST),
    )
