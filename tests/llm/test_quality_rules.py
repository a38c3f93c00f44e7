"""Counts of texts against plain versions, and verdicts on held-out documents; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from cadenza.llm.quality_rules import QualityModel, judge, train

DOCS = "doc_id long, text string, quality int, kept string"


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times, inside, lines, repeated = Counter(windows), set(), set(), 0
    for k, window in enumerate(windows):
        inside |= {k, k + 1, k + 2} if times[window] > 1 else set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in lines
            lines.add(line)
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed


def test_counts_equal_plain_ones(spark):
    deal = random.Random(2)
    texts = ["", " \n\t", "a", "a a a a", "é b  c\x1cd", "a\n\na\n a\na\r\n", "x y z " * 17, "<a> | <b> & $5 #1 * 100%", "w " * 100_000, "𝒳 ß\n" * 30]
    texts += ["".join(deal.choice(["a", "b", "ab", "é", " ", " ", "\n", "#"]) for _ in range(deal.randrange(600))) for _ in range(60)]
    rows = [(at, text, None, "x") for at, text in enumerate(texts)] + [(7, None, None, "x"), (None, "a", None, "x")]
    found = judge(spark.createDataFrame(rows, DOCS), QualityModel())
    got = {(r.doc_id, tuple(r)[1:7]) for r in found.collect()}
    assert got == {(at, plain_counts(text or "")) for at, text, _, _ in rows}
    assert found.where("kept = base_failed").count() == 0  # a model without opinion keeps all that pass
    assert judge(spark.createDataFrame([], DOCS), QualityModel()).collect() == []


def test_held_out_documents(spark):
    deal = random.Random(3)
    words = ["".join(deal.choice("aeinrst") for _ in range(deal.randrange(2, 8))) for _ in range(400)]

    def text(good: bool) -> str:
        return " ".join(deal.choice(words) + ("" if good or deal.random() < 0.5 else deal.choice(["$$$", "!!"])) for _ in range(deal.randrange(60, 150)))

    rows = [(at, text(at % 4 > 0), int(at % 4 > 0), "x") for at in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    model = train(docs.where("doc_id < 300"), docs.where("doc_id < 300").union(docs.limit(1)))
    judged = {r.doc_id: r for r in judge(docs.where("doc_id >= 300"), model).collect()}
    right = [judged[at].kept == bool(good) for at, _, good, _ in rows[300:]]
    assert sum(right) >= 97
    assert train(docs, docs.where("quality = 1")).quality(model.weights) > 0.99  # one kind of label teaches nothing
    assert train(docs.limit(0), docs.limit(0)).slope == 0
