"""Operators on small built rows: rules, the file gate, messages, upserts, paging, clustering."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cadenza.operators import arrivals, catalog, loading, quality
from cadenza.operators.linking import link_works
from cadenza.schemas import CATALOG


def test_rules_on_empty_input_and_missing_column(spark):
    empty = spark.createDataFrame([], "business_key string, title_normalized string, artist_primary string")
    outcomes = {o.rule: o.outcome for o in quality.evaluate(empty)}
    assert outcomes == {
        'ColumnExists "business_key"': "Passed",
        'ColumnExists "title_normalized"': "Passed",
        'IsComplete "title_normalized"': "Passed",
        'IsComplete "artist_primary"': "Passed",
        'ColumnLength "title_normalized" > 0': "Passed",
        'Uniqueness "business_key" = 1.0': "Passed",
        "RowCount > 0": "Failed",
    }
    missing = spark.createDataFrame([("k",)], "business_key string")
    by_rule = {o.rule: o for o in quality.evaluate(missing)}
    assert by_rule['ColumnExists "title_normalized"'].outcome == "Failed"
    assert by_rule['IsComplete "title_normalized"'].outcome == "Failed"
    assert by_rule["RowCount > 0"].outcome == "Passed"


def test_rules_null_and_empty_values(spark):
    rows = [("a", "", "x"), ("b", None, "y"), (None, "t", None), (None, "u", "z")]
    df = spark.createDataFrame(rows, "business_key string, title_normalized string, artist_primary string")
    by_rule = {o.rule: o for o in quality.evaluate(df)}
    assert by_rule['IsComplete "title_normalized"'].metric == 0.75
    assert by_rule['IsComplete "artist_primary"'].outcome == "Failed"
    assert by_rule['ColumnLength "title_normalized" > 0'].metric == 0.5
    assert by_rule['Uniqueness "business_key" = 1.0'].metric == 0.5
    with pytest.raises(quality.DataQualityGateFailed, match="4 rule"):
        quality.enforce(list(by_rule.values()))


def _silver(spark, files):
    rows = []
    for name, titled, blank in files:
        for i in range(titled + blank):
            rows.append((f"{name}-{i}", name, i, "t" if i < titled else ""))
    return spark.createDataFrame(rows, "work_id string, source_file string, row_ordinal long, title_normalized string")


def test_explode_arrivals_cases(spark):
    rec = lambda b, k: {"s3": {"bucket": {"name": b}, "object": {"key": k}}}
    bodies = {
        "two": json.dumps({"Records": [rec("b", "k1"), rec("b", "k2")]}),
        "test-event": json.dumps({"Event": "s3:TestEvent"}),
        "not-json": "not json at all",
        "null": "null",
        "array": "[]",
        "empty": "",
        "repeated": '{"Records": 1, "Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "k5", "key": "\\ud800"}}}]}',
        "junk": '[],0] junk',
        "half": json.dumps({"Records": [rec("b", "k3"), {"s3": {"bucket": {"name": "b"}}}, rec("b", "k4")]}),
    }
    rows = [(m, b) for m, b in bodies.items()] + [("two", bodies["two"])]
    df = spark.createDataFrame(rows, "message_id string, body string").withColumns(
        {"received_at": F.current_timestamp(), "receive_count": F.lit(1)}
    )
    announced, failed = arrivals.explode_arrivals(df)
    got = sorted((r.message_id, r.record_index, r.object_key) for r in announced.collect())
    assert got == [("half", 0, "k3"), ("repeated", 0, "?"), ("two", 0, "k1"), ("two", 1, "k2")]
    assert {r.message_id for r in failed.collect()} == {"not-json", "null", "empty", "junk", "half"}


CAT_SCHEMA = CATALOG.simpleString()


def _works(spark, rows):
    full = [(w, k, t, t, iswc, [(a, a)] if a else [], None, 1.0) for w, k, t, iswc, a in rows]
    return spark.createDataFrame(full, CATALOG)


def test_upsert_latest_and_arrival_paging(spark):
    cat = _works(spark, [("w0", "a", "old", None, "x")])
    writes = spark.createDataFrame(
        [("w1", "a", "first", 1), ("w2", "b", "bee", 2), ("w3", "a", "latest", 3)],
        "work_id string, business_key string, title_raw string, row_ordinal long",
    ).withColumns(
        {
            "arrived_at": F.lit("2026-01-05").cast("timestamp"),
            "source_file": F.lit("f"),
            "title_normalized": F.col("title_raw"),
            "iswc": F.lit(None).cast("string"),
            "artists": F.array().cast("array<struct<raw:string,norm:string>>"),
            "first_release_year": F.lit(None).cast("int"),
        }
    )
    snap = {r.business_key: r.work_id for r in loading.upsert_latest(cat, writes).collect()}
    assert snap == {"a": "w3", "b": "w2"}


def test_pages_cover_every_row_once(spark):
    cat = _works(spark, [(f"w{i}", f"k{i:02d}", f"t{i % 4}", None, "a") for i in range(23)])
    seen = []
    for offset in range(0, 30, 5):
        page = catalog.page_by_title(cat, limit=5, offset=offset).collect()
        assert [r.position for r in page] == list(range(offset + 1, offset + 1 + len(page)))
        seen += [r.work_id for r in page]
    assert sorted(seen) == sorted(f"w{i}" for i in range(23))
    assert catalog.page_by_title(cat, limit=10, offset=5).count() == 10


def _union_find(rows):
    parent = {w: w for w, *_ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for w, title, artist, iswc in rows:
        tokens = []
        if title:
            tokens.append(("song", title, artist))
        if iswc:
            tokens.append(("code", "".join(ch for ch in iswc if not ch.isspace() and ch not in ".-").upper()))
        for t in tokens:
            if t in by_token:
                a, b = find(w), find(by_token[t])
                parent[max(a, b)] = min(a, b)
            else:
                by_token[t] = w
    return {w: find(w) for w in parent}


def test_link_works_matches_union_find(spark, data_dir):
    cat = spark.read.parquet(f"{data_dir}/odd/catalog_works.parquet")
    rows = [(r.work_id, r.title_normalized, r.artists[0].norm if r.artists else "", r.iswc) for r in cat.collect()]
    expected = _union_find(rows)
    got = {r.work_id: (r.cluster_id, r.cluster_size) for r in link_works(cat).collect()}
    assert {w: c for w, (c, _) in got.items()} == expected
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(size == sizes[c] for c, size in got.values())


def test_artists_json_round_trip(spark):
    cat = _works(spark, [("w1", "k1", "t", None, 'Quote " and \\ back'), ("w2", "k2", "t", None, None)])
    rows = {r.work_id: r for r in catalog.artists_json(cat).collect()}
    assert rows["w2"].artists_json == "[]"
    assert all(r.round_trip for r in rows.values())
