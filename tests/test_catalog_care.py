"""Published pages, merged works and withdrawn works on small catalogs made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from cadenza.operators.catalog import page_by_title
from cadenza.plans import merging, pages
from cadenza.schemas import CATALOG, SEEN_KEYS
from cadenza.sources.catalog import read_catalog, read_index


def _catalog(spark, rows):
    """Works given as id, key, title, code, artist and year."""
    return spark.createDataFrame([(i, k, t, t.title(), c, [(a, a)] if a else [], y, 1.0) for i, k, t, c, a, y in rows], CATALOG)


def test_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pages, "BLOCK_PAGES", 2)
    deal, path = random.Random(4), f"{tmp_path}/pages"
    rows = [(f"w{k}", f"k{deal.random()}", deal.choice(["", "a", "é", "z", "𝒳", "b c"]), None, "", None) for k in range(37)]
    catalog = _catalog(spark, rows)
    order = [r[0] for r in sorted(rows, key=lambda r: (r[2], r[1], r[0]))]
    pages.write_pages(catalog.repartition(3), path, 5)
    found = sorted((r.position, r.page, r.work_id, r.next_work_id) for r in pages.read_pages(spark, path).collect())
    assert found == [(at + 1, at // 5 + 1, i, after) for at, (i, after) in enumerate(zip(order, [*order[1:], None]))]
    assert [r.work_id for r in page_by_title(catalog, 5, 10).collect()] == order[10:15]
    for position in (0, 5, 8, 19, 34, 37, 99):
        assert [r.work_id for r in pages.rows_after(spark, path, position, 5).collect()] == order[position : position + 5]
    plan = pages.rows_after(spark, path, 20, 5)
    assert re.search(r"PartitionFilters: \[[^]]*block", plan._jdf.queryExecution().toString())
    with pytest.raises(ValueError):
        pages.write_pages(catalog, path, 0)
    pages.write_pages(catalog.limit(0), path)
    assert pages.read_pages(spark, path).count() == pages.rows_after(spark, path, 0, 5).count() == 0


def test_merged_works(spark, tmp_path):
    catalog = _catalog(spark, [
        ("w3", "iswc:T-1", "song", "T-1", "a", 1999),
        ("w2", "tn:song|ar:a", "song", None, "a", 2001),
        ("w4", "iswc:T.1", "other", "T.1", "b", None),
        ("w1", "tn:alone|ar:", "alone", "", None, None),
    ])
    index = spark.createDataFrame([("tn:song|ar:a", "w2"), ("gone", "w4"), ("free", "w9"), ("tn:alone|ar:", "w1")], SEEN_KEYS)
    merged = merging.merge_works(catalog, index, f"{tmp_path}/one")
    assert {(r.work_id, r.title_raw, r.iswc, r.first_release_year, tuple(r.business_keys), r.works) for r in merged.collect()} == {
        ("w2", "Song", "T-1", 1999, ("iswc:T-1", "iswc:T.1", "tn:song|ar:a"), 3),
        ("w1", "Alone", None, None, ("tn:alone|ar:",), 1),
    }
    leads = {r.business_key: r.work_id for r in read_index(spark, f"{tmp_path}/one/index").collect()}
    assert leads == {"iswc:T-1": "w2", "iswc:T.1": "w2", "tn:song|ar:a": "w2", "gone": "w2", "free": "w9", "tn:alone|ar:": "w1"}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/one/merged").collect()} == {("w3", "w2"), ("w4", "w2")}
    again = merging.merge_works(read_catalog(spark, f"{tmp_path}/one/catalog"), read_index(spark, f"{tmp_path}/one/index"), f"{tmp_path}/two")
    assert {r.work_id for r in again.collect()} == {"w1", "w2"} and again.where("works > 1").count() == 0
    assert {r.business_key: r.work_id for r in read_index(spark, f"{tmp_path}/two/index").collect()} == leads


def test_withdrawn_works(spark):
    files = [
        ("a.csv", "v1", 1, "title\nGone\nMoved\nKept\n"),
        ("a.csv", "v2", 2, "title\nKept\n"),
        ("a.csv", "v3", 3, "title\n\n"),  # fails the gate, so v2 stays current
        ("b.csv", "v1", 2, "title\nMoved\n"),
        ("c.csv", "v1", 4, "title\nGone\n"),
        ("c.csv", "v2", 4, "title\nElse\n"),
    ]
    listing = [(p, v, dt.datetime(2026, 1, at), len(text), text.encode()) for p, v, at, text in files]
    listing = spark.createDataFrame(listing + listing[:2], "path string, version_id string, modification_time timestamp, length long, content binary")
    catalog = _catalog(spark, [(t, f"tn:{t}|ar:", t, None, None, None) for t in ("gone", "moved", "kept", "else", "never")])
    assert [tuple(r) for r in merging.withdrawn(listing, catalog).collect()] == [("gone", "tn:gone|ar:", ["a.csv", "c.csv"], dt.datetime(2026, 1, 4))]
