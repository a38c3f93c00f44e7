"""Jobs of the upload path: read uploaded file versions, key and stamp their works, land and load them.

Input is the ``upload_files`` listing (path, version_id, modification_time,
length, content). Files are ordered by ``modification_time, path,
version_id`` and records by their position in the file.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.keys import file_keys as file_key_columns
from cadenza.functions.keys import stable_uuid, work_key as work_key_of
from cadenza.functions.text import strip_whitespace
from cadenza.functions.text import year_from_text as year_of
from cadenza.schemas import CANONICAL_ARTIST, STORED_ARTIST
from cadenza.session import work_dir
from cadenza.sources import uploads
from cadenza.sources.bronze import land, read_bronze
from cadenza.sources.catalog import stage
from cadenza.sources.silver import silver_with_order, write_silver_json as write_silver
from cadenza.tables import read_table

FILE_ORDER = ("modification_time", "path", "version_id")
RECORD_ORDER = (*FILE_ORDER, "row_ordinal")


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload listing table."""
    return read_table(spark, tables_dir, "upload_files")


def parsed_works(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(works, rejects)`` of every uploaded file version."""
    files = uploads.read_files(listing(spark, tables_dir))
    return uploads.works(files), uploads.rejects(files)


def _works_of(spark: SparkSession, tables_dir: str, source_format: str) -> DataFrame:
    files = listing(spark, tables_dir).where(uploads.file_format() == source_format)
    return uploads.works(uploads.read_files(files))


def with_work_ids(works: DataFrame) -> DataFrame:
    """Add ``work_id`` (stable per file version and position) and ``business_key``."""
    return works.withColumns(
        {
            "work_id": stable_uuid("path", "version_id", "row_ordinal"),
            "business_key": work_key_of("iswc", "title_normalized", "artists", field="name_normalized"),
        }
    )


def silver_artists(artists: str = "artists"):
    """Parsed artists as stored ``{raw, norm}`` pairs, in order."""
    return F.transform(artists, lambda a: F.struct(a["name_raw"].alias("raw"), a["name_normalized"].alias("norm")).cast(STORED_ARTIST))


def silver_records(works: DataFrame) -> DataFrame:
    """Works in the seven-field silver shape, with their file columns and arrival order."""
    return with_work_ids(works).select(
        "path",
        "version_id",
        "modification_time",
        "row_ordinal",
        "work_id",
        "business_key",
        "title_raw",
        "title_normalized",
        "iswc",
        silver_artists().alias("artists"),
        "first_release_year",
    )


def scan_mixed_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works of all uploaded file versions, each read by the reader its extension picks."""
    works, _ = parsed_works(spark, tables_dir)
    return works.select(*uploads.MIXED_COLUMNS)


def scan_mixed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file versions that could not be read, with the reason."""
    _, rejects = parsed_works(spark, tables_dir)
    return rejects


def scan_csv_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works of every uploaded CSV file version."""
    return _works_of(spark, tables_dir, "csv").select(*uploads.WORK_COLUMNS)


def scan_json_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works of every uploaded JSON file version, with recording codes and external ids."""
    return _works_of(spark, tables_dir, "json").select(*uploads.WORK_COLUMNS, "isrcs", "identifiers")


def scan_xml_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works of every uploaded XML file version."""
    return _works_of(spark, tables_dir, "xml").select(*uploads.WORK_COLUMNS)


def work_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business key of every parsed upload record."""
    works, _ = parsed_works(spark, tables_dir)
    return with_work_ids(works).select("path", "version_id", "row_ordinal", "business_key")


def year_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw year text of CSV and XML records and its integer value."""
    cells = uploads.text_cells(listing(spark, tables_dir))
    return cells.select("path", "version_id", "row_ordinal", F.col("year").alias("year_text"), year_of("year").alias("first_release_year"))


def clean_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped title and artist, and the code (null when empty), of CSV and XML records."""
    cells = uploads.text_cells(listing(spark, tables_dir))
    return cells.select(
        "path",
        "version_id",
        "row_ordinal",
        strip_whitespace(F.coalesce("title", F.lit(""))).alias("title"),
        strip_whitespace(F.coalesce("artist", F.lit(""))).alias("artist"),
        F.when(F.length("iswc") > 0, F.col("iswc")).alias("iswc"),
    )


def year_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer year of every JSON item, following truthiness fallbacks."""
    return _works_of(spark, tables_dir, "json").select("path", "version_id", "row_ordinal", "first_release_year")


def artist_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered artist list of every JSON item."""
    return _works_of(spark, tables_dir, "json").select("path", "version_id", "row_ordinal", "artists")


def external_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External identifier map and recording codes of every JSON item."""
    return _works_of(spark, tables_dir, "json").select("path", "version_id", "row_ordinal", "identifiers", "isrcs")


def file_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extension, base name, bronze and silver keys of every distinct uploaded path."""
    paths = listing(spark, tables_dir).select("path").distinct()
    return paths.select("path", *[c.alias(n) for n, c in file_key_columns("path").items()])


def project_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records in the seven-field silver shape (without the id)."""
    works, _ = parsed_works(spark, tables_dir)
    return silver_records(works).select(
        "path", "version_id", "row_ordinal", "business_key", "title_raw", "title_normalized", "iswc", "artists", "first_release_year"
    )


def _run_time(run_time: datetime | None):
    return F.lit(run_time or datetime.now(timezone.utc)).cast("timestamp")


def stamp_works(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """A stable UUID-form id per record and the run's timestamps."""
    works, _ = parsed_works(spark, tables_dir)
    stamp = _run_time(run_time)
    return with_work_ids(works).select(
        "path", "version_id", "row_ordinal", "work_id", stamp.alias("created_at"), stamp.alias("updated_at")
    )


def project_canonical(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The full 14-field canonical work of every parsed record."""
    works, _ = parsed_works(spark, tables_dir)
    stamp = _run_time(run_time)
    return with_work_ids(works).select(
        "path",
        "version_id",
        "row_ordinal",
        "work_id",
        "title_raw",
        "title_normalized",
        "iswc",
        "first_release_year",
        F.transform(
            "artists", lambda a: F.struct(a["name_raw"], a["name_normalized"], F.lit("unknown").alias("role")).cast(CANONICAL_ARTIST)
        ).alias("artists"),
        "identifiers",
        "isrcs",
        F.lit(None).cast("string").alias("language"),
        F.array().cast("array<string>").alias("genres"),
        F.array("source_format").alias("source_records"),
        F.lit(1.0).alias("confidence_score"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )


def write_silver_json(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Write every parsed file version's records as silver JSON and return those written, read back."""
    silver_path = silver_path or work_dir(spark, "upload-silver")
    records = stage(silver_records(parsed_works(spark, tables_dir)[0]), work_dir(spark, "silver-staging"))
    write_silver(records, silver_path)
    back = silver_with_order(spark, silver_path, uploads.FILE_KEY, [T.StructField("row_ordinal", T.LongType())])
    return back.join(records.select(*uploads.FILE_KEY).distinct(), uploads.FILE_KEY, "left_semi").select(
        "path", "version_id", "row_ordinal", "work_id", "business_key", "title_raw", "title_normalized", "iswc", "artists", "first_release_year"
    )


def land_bronze(spark: SparkSession, tables_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Land every file version in the raw table (append-only) and return the table."""
    bronze_path = bronze_path or work_dir(spark, "bronze")
    land(listing(spark, tables_dir), bronze_path, work_dir(spark, "bronze-staging"))
    return read_bronze(spark, bronze_path)
