"""Targets by hand, the balance of the cube method, and mixes of small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cadenza.llm import mixing


def test_targets():
    assert mixing.targets({"b": 100, None: 100, "a": 100}) == pytest.approx({"a": 50, "b": 100, None: 150})
    assert mixing.targets({"a": 1000, "b": 10, "c": 10}) == pytest.approx({"a": 960, "b": 30, "c": 30})
    assert mixing.targets({"a": 0, "b": 0}) == {"a": 0, "b": 0}
    assert mixing.targets({}) == {}


def test_balance_keeps_documents_and_words():
    rng = np.random.default_rng(1)
    size, chance = rng.integers(0, 500, 3000), rng.random(3000)
    found = mixing.balance(chance, size, random.Random(2))
    assert ((found > 0) & (found < 1)).sum() <= 2
    assert found.sum() == pytest.approx(chance.sum()) and (found * size).sum() == pytest.approx((chance * size).sum())
    landed = mixing.balance(chance, size, random.Random(2), land=True)
    assert set(landed) == {0, 1} and abs(landed.sum() - chance.sum()) < 3


def test_every_document_is_taken_with_its_chance():
    size, chance = np.array([5, 9, 1, 7, 30, 2, 8]), np.array([0.2, 0.5, 0.9, 0.4, 0.3, 0.6, 0.7])
    runs = [mixing.balance(chance, size, random.Random(seed), land=True) for seed in range(4000)]
    assert np.abs(np.mean(runs, axis=0) - chance).max() < 0.04


@pytest.mark.parametrize("block", [mixing.BLOCK, 40])
def test_sources_meet_their_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice(["a", "a", "a", "b", "c", None]), i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == 3000 and {r.doc_id: r.size for r in plan} == {i: len(t.split()) for i, t, _, _ in rows}
    taken, goal = {}, {}
    for r in plan:
        source = rows[r.doc_id][2]
        taken[source] = taken.get(source, 0) + r.taken
        goal[source] = r.target
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
    assert all(abs(taken[s] - goal[s]) <= 60 for s in goal)
    assert sorted(plan) == sorted(mixing.plan_mix(docs.repartition(7)).collect())


def test_mix_repeats_rows(spark):
    rows = [(None, "a b", "s", 1), (2, None, "s", 2), (3, "c", "t", 3), (3, "c", "t", 3), (4, "d e f", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mixed, plan = mixing.mix(docs), mixing.plan_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan.collect())
    assert mixing.mix(docs.limit(0)).count() == 0
