"""Maximal passages against their definition, and held-out accuracy of the language and toxicity models."""

from __future__ import annotations

import random

from cadenza.llm import language_id, toxicity
from cadenza.tables import read_table


def by_definition(scores, start=0):
    """The best run, then the same on either side of it."""
    runs = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best = max(runs, default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    a, b = next((x, y) for t, _, x, y in sorted(runs, key=lambda r: r[3] - r[2]) if t == total)
    return by_definition(scores[:a], start) + [(start + a, start + b, total)] + by_definition(scores[b:], start + b)


def test_passages_match_their_definition():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.randrange(-(10**6), 10**6) for _ in range(rng.randrange(0, 25))]
        assert toxicity.passages(scores) == by_definition(scores)


def test_held_out_toxicity(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.1", t) for t in ("documents", "labels"))
    model = toxicity.train(docs.where("doc_id % 5 != 0"), labels.where("doc_id % 5 != 0"))
    rows = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where("doc_id % 5 = 0 and toxic is not null").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in rows) >= 0.97 * len(rows)
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "a " * 50_000)], "doc_id long, text string")
    assert all(r.score < 0.5 and not r.passages for r in toxicity.score_toxicity(odd, model).collect())
    assert len(toxicity.score_toxicity(odd, toxicity.train(odd, labels.limit(0))).collect()) == 3


def test_words_of_set_phrases_mark_toxic_texts(spark):
    # Made-up words: "zorb" stands in one phrase only, in many different texts.
    rng = random.Random(4)
    filler = lambda: " ".join(f"w{rng.randrange(300)}" for _ in range(20))
    rows = [(i, f"{filler()} zorb quux {filler()}" if i % 2 else filler(), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert b"zorb" in toxicity.train(df, df).weights
    copies = spark.createDataFrame([(i, rows[1][1] if i % 2 else filler(), i % 2) for i in range(400)], df.schema)
    assert b"zorb" not in toxicity.train(copies, copies).weights


def test_held_out_languages(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    model = language_id.train(docs.where("doc_id % 4 != 2"))
    rows = language_id.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 4 = 2 and lang is not null").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify(odd, model).collect()} == {"und"}
    assert language_id.keep_identified(odd, model).count() == 0


def test_copies_do_not_fill_the_sample_of_a_language(spark, monkeypatch):
    # Made-up texts: each language has one text in hundreds of copies, and its hash comes first.
    monkeypatch.setattr(language_id, "SAMPLE", 20)
    fitted = []
    monkeypatch.setattr(language_id, "fit", lambda x, y, languages, idf: fitted.append((x, y)))
    rows = [(f"{lang} {k if k < 40 else copied}", lang) for lang, copied in (("aa", 1), ("bb", 31)) for k in range(400)]
    language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    ((x, y),) = fitted
    assert [int((y == k).sum()) for k in (0, 1)] == [20, 20]
    assert len({row.tobytes() for row in x}) == 40
