"""Nearest neighbours against an exact search."""

from __future__ import annotations

import numpy as np

from cadenza.llm.vector_search import nearest
from cadenza.tables import read_table


def exact(ids, vectors, queries, k):
    """Each query's k nearest, as {query: [(vec_id, score)]}."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for q in queries:
        score = unit @ unit[q]
        order = [i for i in np.lexsort((ids, -np.round(score, 12))) if i != q][:k]
        found[int(ids[q])] = [(int(ids[i]), float(score[i])) for i in order]
    return found


def test_recall_on_embeddings(spark, data_dir):
    table = read_table(spark, f"{data_dir}/sf0.1", "embeddings")
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    truth = exact(ids, vectors, np.flatnonzero(ids % 50 == 0), 5)
    got = {}
    for r in nearest(table, "vec_id % 50 = 0").collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert got.keys() == truth.keys() and all(sorted(g) == [1, 2, 3, 4, 5] for g in got.values())
    hits = sum(len({v for v, _ in got[q].values()} & {v for v, _ in truth[q]}) for q in truth)
    assert hits >= 0.9 * 5 * len(truth)
    cosine = {(q, v): s for q, t in truth.items() for v, s in t}
    assert all(abs(s - cosine.get((q, v), s)) < 1e-12 for q, g in got.items() for v, s in g.values())


def test_ties_few_rows_and_useless_vectors(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 2.0], "x") for i in range(0, 40)]
    useless = [(50, None, ""), (51, [0.0, 0.0], ""), (52, [nan, 1.0], ""), (53, [None, 1.0], ""), (54, [inf, 1.0], ""), (None, [1.0, 1.0], "")]
    df = spark.createDataFrame(same + useless + [(60, [-1.0, 1.0], "y"), (3, [1.0, 2.0], "again")], "vec_id long, embedding array<double>, rank string")
    got = {}
    for r in sorted(nearest(df, "vec_id in (0, 7, 50, 60)").collect()):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {0: [1, 2, 3, 4, 5], 7: [0, 1, 2, 3, 4], 60: [0, 1, 2, 3, 4]}
    few = nearest(df.where("vec_id in (1, 60)"), "true").collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in few) == [(1, 1, 60), (60, 1, 1)]
    assert nearest(df.where("vec_id = 50"), "true").count() == 0
