"""Merge all records of a work, from uploads and the bulk export, into one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.keys import work_key
from cadenza.operators.dedup import best_score_per_key
from cadenza.operators.recordings import candidates
from cadenza.plans.uploads import RECORD_ORDER

GOLD = (
    "business_key string, title_raw string, artists array<string>, first_release_year int, isrcs array<string>, "
    "musicbrainz_ids array<string>, source_records array<string>, records long"
)
#: Merged works as they are stored: with the upload record that names them, so that later records can be merged in.
STORED_GOLD = f"{GOLD}, first_record struct<modification_time: timestamp, path: string, version_id: string, row_ordinal: long>"


def _merged_list(lists: Column | str) -> Column:
    """The distinct non-null values of all lists of a group, in ascending order."""
    return F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set(lists)))))


def _uploaded(works: DataFrame) -> DataFrame:
    """Titled upload records by business key, as rows that ``_merged`` takes."""
    names = F.transform("artists", lambda a: a["name_raw"])
    return works.where("title_normalized != ''").select(
        work_key("iswc", "title_normalized", "artists", field="name_normalized").alias("business_key"),
        F.struct(F.struct(*RECORD_ORDER).alias("at"), "title_raw", names.alias("names")).alias("upload"),
        "first_release_year",
        "isrcs",
        F.map_values("identifiers").alias("ids"),
        F.array("source_format").alias("sources"),
        F.lit(1).cast("long").alias("records"),
    )


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("business_key").agg(
        F.min("upload").alias("upload"),
        F.min("first_release_year").alias("first_release_year"),
        _merged_list("isrcs").alias("isrcs"),
        _merged_list("ids").alias("musicbrainz_ids"),
        _merged_list("sources").alias("source_records"),
        F.sum("records").alias("records"),
    )


def merge_records(works: DataFrame, recordings: DataFrame) -> DataFrame:
    """One row per business key over parsed uploads (``works``) and export rows (``recordings``); records without a title are left out.

    Title and artists come from the key's first upload record, or from the best
    export row where no upload has the key. The year is the smallest known; codes,
    identifiers and kinds of source are collected, and ``records`` counts what was
    merged. ``first_record`` is the place of the first upload record. Groups are merged
    map-side first, so a work with very many records costs its reducer only what
    ends up in its row.
    """
    uploaded, exported = _uploaded(works), candidates(recordings, "unicode")
    year = F.substring("release_date", 1, 4)
    dumped = exported.select(
        "business_key",
        F.lit(None).cast(uploaded.schema["upload"].dataType).alias("upload"),
        F.when(year.rlike(r"\A[0-9]{4}\z"), year).cast("int").alias("first_release_year"),
        F.array().cast("array<string>").alias("isrcs"),
        F.array("recording_mbid").alias("ids"),
        F.array(F.lit("dump")).alias("sources"),
        F.lit(1).cast("long").alias("records"),
    )
    best = best_score_per_key(exported).select("business_key", "recording_name", F.array("artist_credit_name").alias("credit"))
    from_upload = F.col("upload").isNotNull()
    return _merged(uploaded.union(dumped)).join(best, "business_key", "left").select(
        "business_key",
        F.when(from_upload, F.col("upload.title_raw")).otherwise(F.col("recording_name")).alias("title_raw"),
        F.when(from_upload, F.col("upload.names")).otherwise(F.col("credit")).alias("artists"),
        "first_release_year", "isrcs", "musicbrainz_ids", "source_records", "records", F.col("upload.at").alias("first_record"),
    )


def add_works(merged: DataFrame, works: DataFrame) -> DataFrame:
    """What ``merge_records`` gives for the business keys of ``works`` once these are added to the records behind ``merged``."""
    new = _uploaded(works)
    named = F.struct(F.col("first_record").alias("at"), "title_raw", F.col("artists").alias("names"))
    before = merged.join(new.select("business_key").distinct(), "business_key", "left_semi").select(
        "business_key",
        F.when(F.col("first_record").isNotNull(), named).alias("upload"),
        "first_release_year",
        "isrcs",
        F.col("musicbrainz_ids").alias("ids"),
        F.col("source_records").alias("sources"),
        "records",
    )
    return _merged(new.union(before)).select(
        "business_key", "upload.title_raw", F.col("upload.names").alias("artists"),
        "first_release_year", "isrcs", "musicbrainz_ids", "source_records", "records", F.col("upload.at").alias("first_record"),
    )
