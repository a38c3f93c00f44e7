"""Datasets that are replaced whole: every write is a new version, which readers see once it is complete.

A version's rows lie in a folder of their own. Publishing it adds an empty marker
file whose name holds the version's number and folder; the highest number is the
current version. A write that breaks off has no marker, so the version before it
stays current, and older versions stay readable. A dataset has one writer at a time.

A version may also hold only the rows that differ from the one before it. Its folder
is named after the whole version that it goes back to, and ``parts`` lists them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _place(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _published(spark: SparkSession, path: str) -> dict[int, str]:
    files, markers = _place(spark, f"{path}/versions")
    names = [status.getPath().getName() for status in files.listStatus(markers)] if files.exists(markers) else []
    return {int(number): folder for number, folder in (name.split("-") for name in names)}


def new_folder(path: str) -> str:
    """A fresh folder for the rows of the next version."""
    return f"{path}/data/{uuid.uuid4().hex}"


def new_changes_folder(spark: SparkSession, path: str) -> str:
    """A fresh folder for the rows in which the next version differs from the current one."""
    folder = _published(spark, path).get(current(spark, path))
    return f"{path}/data/{folder.split('.')[0]}.{uuid.uuid4().hex}" if folder else new_folder(path)


def publish(spark: SparkSession, path: str, folder: str) -> int:
    """Make the complete ``folder`` the current version and return its number, counted from 1."""
    number = current(spark, path) + 1
    files, marker = _place(spark, f"{path}/versions/{number:09d}-{folder.rsplit('/', 1)[-1]}")
    files.create(marker, False).close()
    return number


def current(spark: SparkSession, path: str) -> int:
    """The number of the current version, 0 while there is none."""
    return max(_published(spark, path), default=0)


def parts(spark: SparkSession, path: str, number: int | None = None) -> list[str]:
    """The folders that make up a version, by default the current one: changes from the newest to the oldest, then the whole version below them."""
    published = _published(spark, path)
    number = max(published, default=0) if number is None else number
    whole = published[number].split(".")[0] if number else None
    return [f"{path}/data/{published[n]}" for n in sorted(published, reverse=True) if n <= number and published[n].split(".")[0] == whole]


def read_version(spark: SparkSession, path: str, schema: StructType, number: int | None = None) -> DataFrame:
    """The rows of a version, by default the current one; version 0 is empty."""
    number = current(spark, path) if number is None else number
    if number == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/data/{_published(spark, path)[number]}")
