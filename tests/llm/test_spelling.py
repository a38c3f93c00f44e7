"""Spelling groups against all pairs of small vocabularies made up for the tests."""

from __future__ import annotations

import random

import pytest

from cadenza.llm import spelling
from cadenza.llm.spelling import count_words, group_spellings
from cadenza.operators import numbering


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_groups(counts: dict[str, int], ratio: int) -> set[tuple]:
    forms, found = {}, {word: [w for w in counts if near(word, w)] for word in counts}
    for word, others in found.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(found[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("ratio", [2, 5])
def test_equals_all_pairs(spark, monkeypatch, ratio):
    monkeypatch.setattr(numbering, "PIECE", 3)
    monkeypatch.setattr(spelling, "BATCH", 7)
    deal = random.Random(ratio)
    words = {"".join(deal.choice("abé") for _ in range(deal.randrange(1, 7))) for _ in range(300)} | {"", "z" * 3000, "z" * 3001, "𝒳y", "y"}
    counts = {w: ratio ** deal.randrange(8) + deal.randrange(2) for w in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").repartition(5)
    found = [tuple(r) for r in group_spellings(rows, ratio).collect()]
    assert len(found) == len(counts)
    assert set(found) == plain_groups(counts, ratio)


def test_words_of_texts(spark):
    texts = ["Étoile ÉTOILE étoile", "letters-LETTERS letters\nLetters'letters short", None, "", "x" * 100_000] + ["x" * 100_000] * 4
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in count_words(docs).collect()} == {("letters", 5), ("x" * 100_000, 5)}
    assert group_spellings(count_words(docs.limit(0))).collect() == []
    with pytest.raises(ValueError):
        group_spellings(count_words(docs), 1)
