"""Fixed schemas of the catalog's records."""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()

# An artist as stored in silver records and the catalog.
STORED_ARTIST = T.StructType([T.StructField("raw", STRING), T.StructField("norm", STRING)])
STORED_ARTISTS = T.ArrayType(STORED_ARTIST)

# An artist as parsed from an upload, before the role is attached.
PARSED_ARTIST = T.StructType([T.StructField("name_raw", STRING), T.StructField("name_normalized", STRING)])
PARSED_ARTISTS = T.ArrayType(PARSED_ARTIST)

# An artist of the full canonical work.
CANONICAL_ARTIST = T.StructType(
    [T.StructField("name_raw", STRING), T.StructField("name_normalized", STRING), T.StructField("role", STRING)]
)

SILVER_FIELDS = T.StructType(
    [
        T.StructField("work_id", STRING),
        T.StructField("business_key", STRING),
        T.StructField("title_raw", STRING),
        T.StructField("title_normalized", STRING),
        T.StructField("iswc", STRING),
        T.StructField("artists", STORED_ARTISTS),
        T.StructField("first_release_year", T.IntegerType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("work_id", STRING),
        T.StructField("business_key", STRING),
        T.StructField("title_normalized", STRING),
        T.StructField("title_raw", STRING),
        T.StructField("iswc", STRING),
        T.StructField("artists", STORED_ARTISTS),
        T.StructField("first_release_year", T.IntegerType()),
        T.StructField("confidence_score", T.DoubleType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

SEEN_KEYS = T.StructType([T.StructField("business_key", STRING), T.StructField("work_id", STRING)])

# Columns of the bulk path's silver dataset, in their written order.
BULK_SILVER_COLUMNS = [
    "business_key",
    "title_normalized",
    "recording_name",
    "artist_primary",
    "artist_credit_name",
    "release_name",
    "recording_mbid",
    "release_mbid",
    "score",
]
BULK_SILVER = T.StructType([T.StructField(c, STRING) for c in BULK_SILVER_COLUMNS])

# The bulk export's columns; every one is text.
BULK_EXPORT_COLUMNS = [
    "recording_mbid",
    "recording_name",
    "artist_credit_name",
    "release_mbid",
    "release_name",
    "score",
    "recording_length",
    "release_date",
]
BULK_EXPORT = T.StructType([T.StructField(c, STRING) for c in BULK_EXPORT_COLUMNS])

# A landed file version: the raw (bronze) table and a file listing share it.
FILE_LISTING = T.StructType(
    [
        T.StructField("path", STRING),
        T.StructField("version_id", STRING),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
BRONZE = T.StructType(
    [
        T.StructField("path", STRING),
        T.StructField("version_id", STRING),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ARRIVAL_MESSAGE = T.StructType(
    [
        T.StructField("message_id", STRING),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("receive_count", T.IntegerType()),
        T.StructField("body", STRING),
    ]
)
