"""Leaks against a containment computed pair by pair."""

from __future__ import annotations

from cadenza.llm.decontamination import drop_leaks, find_leaks
from cadenza.tables import read_table


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_matches_all_pairs_on_documents(spark, data_dir):
    docs, items = (read_table(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "benchmark"))
    known = {r.item_id: shingles(r.text) for r in items.collect()}
    expected = {(r.doc_id, i) for r in docs.collect() for held in [shingles(r.text)] for i, s in known.items() if s and 100 * len(s & held) >= 75 * len(s)}
    assert expected and {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == expected


def test_odd_rows(spark):
    item = "a b c d e f g h"
    docs = spark.createDataFrame([(1, f"x\n {item.upper()}  y", 0), (1, item, 0), (2, None, 0), (None, item, 0), (3, "k l", 0)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "K L"), (None, item)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.n_shared) for r in find_leaks(docs, items).collect()) == [(1, 7, 4), (3, 9, 1)]
    assert drop_leaks(docs, items).columns == docs.columns
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0
