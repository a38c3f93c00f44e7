"""The Jaccard join against all pairs compared one by one."""

from __future__ import annotations

import random
import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cadenza.llm import jaccard_join
from cadenza.llm.jaccard_join import drop_near_duplicates, link_documents
from cadenza.session import ensure_checkpoint_dir


def shingles(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent=75):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b) > 0:
                low, high = sorted((find(i), find(j)), key=lambda k: rows[k][0])
                root[high] = low
    return {rows[i][0]: (len(s), rows[find(i)][0]) for i, s in enumerate(sets)}


def made_up_rows(seed, groups, copies, length):
    """Random words with copies in which a few words are changed, some sharing a passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    passage = " ".join(word() for _ in range(30))
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(rng.randrange(*length))]
        for _ in range(rng.randrange(*copies)):
            changed = [word() if rng.random() < rng.choice([0, 0.02, 0.05]) else w for w in base]
            texts.append(" ".join(changed) + (f"\n {passage}" if rng.random() < 0.3 else ""))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def linked(spark, rows, percent=75):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(df, percent=percent).collect()}


@pytest.mark.parametrize("block", [jaccard_join.BLOCK, 400])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = made_up_rows(1, 25, (1, 12), (3, 150)) + made_up_rows(2, 1, (60, 61), (80, 81))
    rows = [(i, t) for i, (_, t) in enumerate(rows)]
    assert linked(spark, rows) == expected(rows)


@pytest.mark.parametrize("block_sets", [jaccard_join.BLOCK_SETS, 7])
def test_link_counts_match_all_pairs(spark, monkeypatch, block_sets):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    rows = made_up_rows(3, 12, (1, 9), (3, 90)) + made_up_rows(4, 1, (50, 51), (60, 61)) + [(0, None), (0, " "), (0, "same words"), (0, "Same words")]
    rows = [(i, t) for i, (_, t) in enumerate(rows)]
    sets = [shingles(t) for _, t in rows]
    counts = {i: sum(100 * len(a & b) >= 75 * len(a | b) > 0 for k, b in enumerate(sets) if k != i) for i, a in enumerate(sets)}
    found = link_documents(spark.createDataFrame(rows, "doc_id long, text string"), count_links=True).collect()
    assert {r.doc_id: r.n_links for r in found} == counts
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)


def test_short_texts_at_a_lower_similarity(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(3, 9))) for _ in range(120)] + ["p q r s t", "p q r s t u"]
    rows = list(enumerate(texts))
    assert linked(spark, rows, 50) == expected(rows, 50)


def test_many_short_texts_of_one_form(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 40)
    words = [f"w{k}" for k in range(40)]
    rows = [(k, " ".join([*words, f"number {k}", *words[::-1]])) for k in range(300)]
    assert linked(spark, rows) == expected(rows)


def test_odd_texts(spark):
    rows = [(9, None), (8, ""), (7, " \n"), (6, "Same few words"), (5, "same  FEW\nwords"), (4, "É é"), (3, "é é"), (2, "x " * 50_000), (1, "x " * 9)]
    got = linked(spark, rows)
    assert got == {9: (0, 9), 8: (0, 8), 7: (0, 7), 6: (1, 5), 5: (1, 5), 4: (1, 4), 3: (1, 3), 2: (1, 1), 1: (1, 1)}
    assert linked(spark, []) == {}


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(1, "other words here", "a"), (3, text, "b"), (2, text, "c"), (2, text, "c"), (None, text, "d"), (5, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.component_id or "" for r in kept.collect()) == ["", "a", "c", "d"]


def test_blocks_of_a_large_family_are_copied_to_few_tasks(spark):
    rows = spark.range(16).selectExpr("1L family", "10L size_class", "id part", "16L spread", "id set_id", "array(id) shingles", "1L copies")
    one, two = jaccard_join._dealt(rows, rows)
    assert (one.count(), two.count()) == (16 * 3 * 4, 16 * 4)
    met = jaccard_join._met(rows, rows).selectExpr("one[0].set_id a", "two[0].set_id b").collect()
    assert sorted(tuple(r) for r in met) == [(a, b) for a in range(16) for b in range(16)]


def test_leaves_no_sets_of_shingles_behind(spark):
    folder = Path(urlparse(ensure_checkpoint_dir(spark)).path)
    before = set(folder.rglob("*.parquet"))
    texts = [" ".join(f"w{k // 4}x{i}" for i in range(400) if i != k % 4) for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert drop_near_duplicates(docs).count() == 50
    left = [pq.read_schema(file).names for file in set(folder.rglob("*.parquet")) - before]
    assert left and not [names for names in left if "shingles" in names or "shingle" in names or "key" in names]


def test_a_task_gathers_postings_in_little_memory():
    text = " ".join(map(str, range(60_000)))
    texts = (pa.record_batch([pa.array([text.replace("7", f" {k} ")])], ["text"]) for k in range(100, 150))
    tracemalloc.start()
    for _ in jaccard_join._postings(5, 4)(texts):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 << 20
