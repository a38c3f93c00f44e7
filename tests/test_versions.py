"""The versioned silver dataset: what readers see, the record of runs, and what changed between versions."""

from __future__ import annotations

import pytest

from cadenza.operators import quality, recordings
from cadenza.operators.changes import changes
from cadenza.plans import bulk
from cadenza.schemas import BULK_EXPORT, BULK_SILVER
from cadenza.sources import versions
from cadenza.sources.catalog import read_catalog, read_index


def _export(spark, rows):
    full = [(mbid, name, credit, "rel", "r", score, None, None) for mbid, name, credit, score in rows]
    return spark.createDataFrame(full, BULK_EXPORT)


SONGS = [("m1", "Song", "A", "9"), ("m2", "Song", "A", "8"), ("m3", "Other", "B", None), ("m4", "!!", "B", "1")]


def test_an_unfinished_version_is_not_seen(spark, tmp_path):
    path = f"{tmp_path}/silver"
    assert recordings.read_silver(spark, path).collect() == []
    recordings.refine(_export(spark, SONGS), path)
    spark.createDataFrame([("k",) + (None,) * 8], BULK_SILVER).write.parquet(versions.new_folder(path))  # never published
    assert versions.current(spark, path) == 1
    recordings.refine(_export(spark, SONGS[:1]), path)
    assert {r.recording_mbid for r in recordings.read_silver(spark, path).collect()} == {"m1"}
    assert {r.recording_mbid for r in recordings.read_silver(spark, path, 1).collect()} == {"m1", "m3"}


def test_every_run_is_recorded(spark, tmp_path):
    path = f"{tmp_path}/silver"
    recordings.refine(_export(spark, SONGS), path)
    with pytest.raises(quality.DataQualityGateFailed, match="Uniqueness"):
        recordings.refine(_export(spark, SONGS), path, dedup=False)
    with pytest.raises(quality.DataQualityGateFailed, match="RowCount"):
        recordings.refine(_export(spark, []), path)
    runs = recordings.read_runs(spark, path).orderBy("run").collect()
    assert [(r.run, r.dedup, r.rows_in, r.discarded, r.duplicates, r.rows_out, r.version, r.silver_rows) for r in runs] == [
        (1, True, 4, 1, 1, 2, 1, 2),
        (2, False, 4, 1, 0, 3, None, 2),
        (3, True, 0, 0, 0, 0, None, 2),
    ]
    assert [[o.rule for o in r.outcomes if o.failure_reason] for r in runs] == [[], ['Uniqueness "business_key" = 1.0'], ["RowCount > 0"]]


def test_changes(spark, tmp_path):
    old = spark.createDataFrame([("a", 1, None), ("b", 1, None), ("c", 1, "x")], "k string, n int, t string")
    new = spark.createDataFrame([("a", 1, None), ("b", 2, "y"), ("d", 3, None)], "k string, n int, t string")
    found = {r.k: tuple(r)[1:] for r in changes(old, new, "k", "n").collect()}
    assert found == {"b": ("changed", 1, 2, ["n", "t"]), "c": ("removed", 1, None, []), "d": ("added", None, 3, [])}
    path = f"{tmp_path}/silver"
    found = bulk.refined_changes(spark, [_export(spark, SONGS), _export(spark, SONGS[1:])], path).collect()
    assert [(r.business_key, r.change, r.old_recording_mbid, r.new_recording_mbid, r.changed_columns) for r in found] == [("tn:song|ar:a", "changed", "m1", "m2", ["recording_mbid", "score"])]
    assert bulk.refined_changes(spark, [_export(spark, SONGS[1:]), _export(spark, [])], path).count() == 0  # a stopped run changes nothing


def test_load_of_an_export(spark, tmp_path):
    catalog, index = f"{tmp_path}/catalog", f"{tmp_path}/index"
    rows = [("m1", " Été ", " Zoé feat. B ", "9"), ("m2", "Song", "", "8")]
    added = {r.business_key: r for r in bulk.load_refined(spark, _export(spark, rows), catalog, index).collect()}
    assert set(added) == {"tn:ete|ar:zoe feat b", "tn:song|ar:"}
    song = added["tn:ete|ar:zoe feat b"]
    assert (song.title_raw, [tuple(a) for a in song.artists], song.iswc, song.confidence_score) == ("Été", [("Zoé feat. B", "zoe feat b")], None, 1.0)
    assert added["tn:song|ar:"].artists == []
    assert bulk.load_refined(spark, _export(spark, rows), catalog, index).count() == 0
    assert read_catalog(spark, catalog).count() == read_index(spark, index).count() == 2
    with pytest.raises(quality.DataQualityGateFailed):
        bulk.load_refined(spark, _export(spark, []), catalog, index)
