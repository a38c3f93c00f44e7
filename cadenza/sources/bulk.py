"""The bulk export as CSV: a folder of files with a header, every column text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Reader and writer options that let every text value survive a round trip:
# RFC 4180 quoting (doubled quotes) and edge spaces kept.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def scan_bulk_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read an export folder; names come from the header and no type is inferred, so all columns are strings.

    Files are split over tasks. An export with line breaks inside values needs
    ``multi_line``, which reads each file in one task.
    """
    return spark.read.options(**CSV_OPTIONS, multiLine=multi_line, inferSchema=False).csv(path)


def write_bulk_csv(df: DataFrame, path: str) -> None:
    """Write rows as export CSV; nulls and empty strings both become empty fields."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", "").option("nullValue", "").csv(path)
