"""Laws of the bulk path on built rows and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.operators import recordings
from cadenza.plans import bulk
from cadenza.schemas import BULK_EXPORT


def _export(spark, rows):
    full = [(mbid, name, credit, "rel", "r", score, None, None) for mbid, name, credit, score in rows]
    return spark.createDataFrame(full, BULK_EXPORT)


def test_text_and_numeric_score_orders(spark):
    export = _export(spark, [("m1", "Song", "A", "9"), ("m2", "Song", "A", "100"), ("m3", "Song", "A", None), ("m4", "Song", "A", "1e2")])
    text = recordings.survivors(export).collect()
    numeric = recordings.survivors(export, score_order="numeric").collect()
    assert [r.recording_mbid for r in text] == ["m1"]
    assert [r.recording_mbid for r in numeric] == ["m2"]


def test_unicode_refinement_laws(spark, tmp_path):
    export = _export(spark, [("m1", "Été", "Zoé", "5"), ("m2", "ETE!!", "ZOE", "7"), ("m3", "東京", "Мир", "1"), ("m4", None, "X", "2")])
    silver = bulk.refine_export(spark, export, str(tmp_path / "silver"), text="unicode").collect()
    keys = sorted(r.business_key for r in silver)
    assert keys == ["tn:ete|ar:zoe", "tn:東京|ar:мир"]
    assert {r.business_key: r.recording_mbid for r in silver}["tn:ete|ar:zoe"] == "m2"


def test_refinement_gate_keeps_earlier_output(spark, tmp_path):
    good = _export(spark, [("m1", "Song", "A", "9")])
    silver_path = str(tmp_path / "silver")
    bulk.refine_export(spark, good, silver_path)
    dup = _export(spark, [("m1", "Song", "A", "9"), ("m2", "Song", "A", "8")])
    with pytest.raises(Exception, match="Uniqueness"):
        recordings.refine(dup, silver_path, dedup=False)
    assert [r.recording_mbid for r in recordings.read_silver(spark, silver_path).collect()] == ["m1"]
    nulls = _export(spark, [("m1", "Song", None, "9")]).withColumn("artist_credit_name", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="IsComplete"):
        recordings.refine(nulls, silver_path)


def test_approx_distinct_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    approx = bulk.approx_distinct_keys(spark, tables).first()
    rows = recordings.normalize_recordings(spark.read.parquet(f"{tables}/dump_recordings.parquet"))
    keys = rows.where(F.length("title_normalized") > 0).select("business_key").where(F.col("business_key").isNotNull()).distinct().count()
    credits = rows.select("artist_credit_name").where(F.col("artist_credit_name").isNotNull()).distinct().count()
    assert abs(approx.approx_keys - keys) <= 0.05 * keys
    assert abs(approx.approx_credits - credits) <= 0.05 * credits


def test_funnel_law(spark, data_dir):
    row = bulk.funnel_counts(spark, f"{data_dir}/odd").first()
    assert row.rows_in == row.discarded + row.duplicates + row.rows_out
