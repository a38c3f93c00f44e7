"""The ingest of a folder of files made up for the test, its run after run, and its stores."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from cadenza.sources import uploads
from cadenza.sources.catalog import append, read_index


def _write(folder, path, text, time=None):
    file = folder / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(text)
    if time:
        os.utime(file, (time, time))


def test_a_small_load_reads_few_parts(spark, tmp_path):
    path = f"{tmp_path}/index"
    keys = spark.range(1000).select(F.concat(F.lit("k"), "id").alias("business_key"), F.lit("w").alias("work_id"))
    append(keys, path)
    few = spark.createDataFrame([("k7",), ("none",)], "business_key string")
    found = read_index(spark, path, few)
    assert found.join(few, "business_key").count() == 1
    assert found.count() < 100
    plan = found._jdf.queryExecution().toString()
    assert "PartitionFilters: [(part" in plan
    assert read_index(spark, path).count() == 1000
