"""Gradients by finite differences, windows by hand, and scores of documents against a plain count."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from cadenza.llm import lm_scoring
from cadenza.llm.attention_model import CONTEXT, STEP, WINDOW, AttentionModel
from cadenza.llm.lm_scoring import LanguageModel, read_ranks, score_texts
from cadenza.tables import read_table


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    model = AttentionModel(rng.random(6), width=4, hidden=5)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, y = rng.integers(0, 7, (3, WINDOW)), rng.integers(-1, 6, (3, STEP))
    _, found = model.gradients(x, y)
    for name, weight in model.weights.items():
        at = tuple(rng.integers(0, n) for n in weight.shape)
        weight[at] += 1e-5
        up, _ = model.gradients(x, y)
        weight[at] -= 2e-5
        down, _ = model.gradients(x, y)
        weight[at] += 1e-5
        assert (up - down) / 2e-5 == pytest.approx(found[name][at], abs=1e-5), name


def test_scoring_gives_the_loss_of_training():
    rng = np.random.default_rng(3)
    model = AttentionModel(rng.random(50) * 9)
    model.prepare()
    for n in (40, 3, 17):
        x, y = rng.integers(0, 51, (n, WINDOW)), rng.integers(-1, 50, (n, STEP))
        loss, _ = model.gradients(x, y)
        assert -model.score(x, y)[y >= 0].mean() == pytest.approx(loss, abs=1e-4)


def test_every_id_is_predicted_once_from_the_ids_before_it():
    texts = [np.arange(n) % 90 for n in (1, STEP, STEP + 1, 200)]
    x, y = lm_scoring._windows(np.concatenate(texts), np.array([len(t) for t in texts]), 98, 99)
    assert y[y >= 0].tolist() == np.concatenate(texts).tolist()
    padded = [np.concatenate([[99] * CONTEXT, [98], t]) for t in texts]
    window = 0
    for text, inputs in zip(texts, padded):
        for start in range(0, len(text), STEP):
            real = min(STEP, len(text) - start)
            assert x[window][: CONTEXT + real].tolist() == inputs[start : start + CONTEXT + real].tolist()
            window += 1
    assert window == len(x)


def test_probabilities_of_the_next_class_add_up_to_one(ranks):
    model = LanguageModel([b"the cat and the dog"] * 20, ranks, steps=5).model
    x = np.random.default_rng(1).integers(0, 5, (1, WINDOW))
    total = sum(np.exp(model.score(x, np.full((1, STEP), k))) for k in range(len(model.weights["bias"])))
    assert total == pytest.approx(np.ones((1, STEP)), abs=1e-4)


@pytest.mark.parametrize("frequent", [lm_scoring.FREQUENT, 50])
def test_baseline_matches_a_plain_count(spark, data_dir, ranks, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    training = docs.where("doc_id % 10 != 0")
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in docs.collect()}
    count = Counter(w for i, t in texts.items() if i % 10 for w in t)
    total, distinct = sum(count.values()), len(count)
    got = score_texts(docs, training, ranks).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(count[w] > 0 for w in text), total)
        assert r.base_score == pytest.approx(base)


def test_scores_do_not_depend_on_how_many_words_tasks_know(spark, data_dir, ranks, monkeypatch):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents").where("doc_id is not null")
    scores = []
    for frequent in (lm_scoring.FREQUENT, 50):
        monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
        scores.append(sorted((r.doc_id, r.score) for r in score_texts(docs, docs, ranks).collect()))
    assert [s for _, s in scores[0]] == pytest.approx([s for _, s in scores[1]])


def test_context_helps_on_held_out_texts(spark, data_dir, ranks):
    texts = [(r.text or "").encode() for r in read_table(spark, f"{data_dir}/sf0.01", "documents").orderBy("doc_id").collect()]
    model = LanguageModel(texts[100:], ranks)
    (seen, _, _), (ids, totals, _) = (lm_scoring._WordIds(ranks).encode(part) for part in (texts[100:], texts[:100]))
    share = np.bincount(seen, minlength=len(ranks) + 1) + 0.1
    assert model.score(ids, totals).mean() > np.log(share / share.sum())[ids].mean() + 0.1


def test_the_model_learns_from_texts_outside_its_first_sample(spark, ranks, monkeypatch):
    monkeypatch.setattr(lm_scoring, "SAMPLE", 1)
    texts = [w * 1500 for w in ("red green blue ", "one two three ") for _ in range(40)]
    model = lm_scoring.learn(spark.createDataFrame([(t,) for t in texts], "text string"), ranks, steps=30)
    encoded = [lm_scoring._WordIds(ranks).encode([t.encode()])[:2] for t in (texts[0], texts[-1])]
    seen = sum(40.0 * np.bincount(ids, minlength=len(ranks) + 1) for ids, _ in encoded)
    for sample, other in ((texts[0], encoded[1]), (texts[-1], encoded[0])):
        start = LanguageModel([sample.encode()], ranks, steps=30, seen=seen)
        assert model.score(*other).mean() > start.score(*other).mean() + 0.1


def test_null_and_empty_texts_and_no_training(spark, ranks):
    docs = spark.createDataFrame([(1, None, 1.0), (1, None, 1.0), (None, " ", 2.0), (2, "word " * 5000, None)], "doc_id long, text string, score double")
    got = score_texts(docs, docs.limit(0), ranks).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, 0, 0)] * 3 + [(5001, 0, 0)]
    assert all(math.isfinite(r.score) and r.score <= 0 for r in got)
    assert score_texts(docs.limit(0), docs, ranks).count() == 0
