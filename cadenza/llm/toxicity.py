"""Toxicity of documents from their highest-scoring passages.

Each word has a weight: its log-odds between toxic and clean documents with a
Dirichlet prior in proportion to the whole corpus, so that rare words need
evidence. One linear scan over a text finds every maximal passage, that is every
run of words whose total can't be raised by making it longer or shorter. How high
such totals get by chance follows an extreme-value law, whose two parameters are
fitted to the words and passages of clean documents. Passages beyond chance are
the toxic ones; their significance adds up to the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import work_dir

#: Labelled documents that the model learns from, about: a sample by a hash of their ids.
SAMPLE = 200_000
#: Words in the model at most: those with the strongest evidence.
LEXICON = 50_000
#: Weight of the prior, as a share of the corpus.
PRIOR = 0.05
#: A word has a weight if its log-odds are at least this, and at least so many standard errors.
ODDS = 1.5
EVIDENCE = 4.0
#: What a word without a weight costs, so that passages end.
GAP = 0.05
#: Passages are toxic when chance makes one as strong in fewer than this share of documents.
SIGNIFICANT = 0.01
#: Bins of the histogram that calibrates the scores.
BINS = 400


def passages(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs as (start, end, total), by the linear scan of Ruzzo and Tompa."""
    found: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low = at, before
        while True:
            back = len(found) - 1
            while back >= 0 and found[back][2] >= low:
                back -= 1
            if back < 0 or found[back][3] >= total:
                found.append((start, at + 1, low, total))
                break
            start, low = found[back][0], found[back][2]
            del found[back:]
    return [(a, b, high - low) for a, b, low, high in found]


@dataclass
class ToxicityModel:
    """Word weights, the extreme-value law of clean text, and the calibration of document scores."""

    weights: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words and the passages (first word, word after the last, total) of a whole text."""
        words = lowered(text).split()
        hits = [(at, w) for at, word in enumerate(words) if (w := self.weights.get(word))]
        # Words without a weight only add gaps, so the scan visits the others and the gaps between them.
        scores, spans, last = [], [], 0
        for at, weight in hits:
            scores += [-GAP * (at - last), weight]
            spans += [(last, at), (at, at + 1)]
            last = at + 1
        return len(words), [(spans[a][0], spans[b - 1][1], total) for a, b, total in passages(scores)]

    def evidence(self, n_words: int, total: float) -> float:
        """Minus the log of the share of clean documents of this length with a passage at least this strong."""
        expected = self.scale * max(n_words, 1) * math.exp(-self.decay * total)
        return -math.log(-math.expm1(-expected)) if expected > 1e-12 else -math.log(max(expected, 1e-300))

    def sum(self, n_words: int, found: list[tuple[int, int, float]]) -> float:
        """The evidence of all significant passages together."""
        return sum(e for _, _, total in found if (e := self.evidence(n_words, total)) > -math.log(SIGNIFICANT))

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * evidence + self.offset))))


def lowered(text: str | None) -> bytes:
    """UTF-8 with A to Z as a to z; splitting it at white space of one byte gives the words."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _rated(found: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Words that are clearly more frequent in toxic documents, the strongest evidence first."""
    prior, total = PRIOR * (F.col("toxic") + F.col("clean")), PRIOR * (toxic + clean)
    one, two = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(one / (toxic + total - one)) - F.log(two / (clean + total - two))
    rated = found.select("word", odds.alias("odds"), (odds / F.sqrt(1 / one + 1 / two)).alias("evidence"))
    return rated.where((F.col("odds") > ODDS) & (F.col("evidence") > EVIDENCE)).orderBy(F.desc("evidence"), "word").limit(LEXICON)


def _weights(rows: DataFrame) -> dict[bytes, float]:
    """Log-odds of the words that mark toxic documents.

    Words count once for each different text that holds them: a document that was
    copied many times proves nothing more than one, and a word proves as much in a
    set phrase as elsewhere.
    """
    first = rows.groupBy("toxic", F.xxhash64("text")).agg(F.min("row").alias("row")).select("row")
    texts = rows.join(F.broadcast(first), "row")  # at most one number for each document of the sample
    spaced = F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+")
    words = texts.select("toxic", F.explode(F.array_distinct(spaced)).alias("word")).where("word != ''")
    found = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    path = work_dir(rows.sparkSession, "toxicity-words")
    found.write.parquet(path)
    found = rows.sparkSession.read.schema(found.schema).parquet(path)
    toxic, clean = found.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return {}
    return {r["word"].encode(): r["odds"] for r in _rated(found, toxic, clean).collect()}


def _scan(docs: DataFrame, model: ToxicityModel, columns: list[str]) -> DataFrame:
    """``columns`` of every row with ``n_words``, ``best`` (its strongest passage's total), ``evidence``, ``score`` and ``passages``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most LEXICON words
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("total", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n, found = model.find(text.as_py())
                evidence = model.sum(n, found)
                toxic = [p for p in found if model.evidence(n, p[2]) > -math.log(SIGNIFICANT)]
                rows.append((n, max((p[2] for p in found), default=0.0), evidence, model.score(evidence), [dict(zip(("first_word", "end_word", "total"), p)) for p in toxic]))
            made = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.float64(), pa.float64(), pa.float64(), kind))]
            yield pa.record_batch([*(batch[c] for c in columns), *made], [*columns, "n_words", "best", "evidence", "score", "passages"])

    kinds = ", ".join(f"{c} long" for c in columns)
    made = "n_words long, best double, evidence double, score double, passages array<struct<first_word: int, end_word: int, total: double>>"
    return docs.select(*(F.col(c).cast("long") for c in columns), "text").mapInArrow(scan, f"{kinds}, {made}")


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``: 0 or 1) covers.

    Beyond ``SAMPLE`` labels, a sample of about that size is used; its bound lets the
    labels go to the texts, so that no text is shuffled.
    Without documents of both kinds the model finds nothing and scores all texts alike.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    share = min(1.0, SAMPLE / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(labels), "doc_id")
    path = work_dir(docs.sparkSession, "toxicity-train")
    rows.select(F.monotonically_increasing_id().alias("row"), "toxic", "text").write.parquet(path)
    rows = docs.sparkSession.read.schema("row long, toxic long, text string").parquet(path)
    model = ToxicityModel(_weights(rows))
    if not model.weights:
        return ToxicityModel({}, slope=0.0, offset=-1.0)

    # Totals of clean documents fall off exponentially; their mean excess gives the decay, their number per word the scale.
    best = _scan(rows, model, ["toxic"]).select("toxic", "n_words", "best")
    clean = best.where("toxic = 0")
    words, n, low = clean.agg(F.sum("n_words"), F.count("*"), F.percentile_approx("best", 0.5, 10_000)).first()
    over, excess = clean.where(F.col("best") > low).agg(F.count("*"), F.avg(F.col("best") - low)).first()
    model.decay = 1 / max(excess or 0.0, 0.25)
    model.scale = max(over, 1) / max(words, 1) * math.exp(model.decay * low)

    # A logistic curve over a histogram of all training documents turns evidence into a probability.
    binned = F.least(F.floor(F.col("evidence") * 4), F.lit(BINS - 1)).cast("int")
    bins = _scan(rows, model, ["toxic"]).groupBy(binned.alias("bin"), "toxic").count().collect()
    x, y, w = (np.array(c, float) for c in zip(*((r["bin"] / 4, r["toxic"], r["count"]) for r in bins)))
    step = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(step[0] * x + step[1], -30, 30)))
        d = np.stack([x, np.ones_like(x)])
        step += np.linalg.solve((d * (w * p * (1 - p))) @ d.T + np.diag([1.0, 0.1]), d @ (w * (y - p)) - np.array([1.0, 0.1]) * step)
    model.slope, model.offset = float(step[0]), float(step[1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, n_words, evidence, passages)`` for every row of ``docs``.

    ``score`` is the probability that a document is toxic, and ``passages`` lists its
    toxic passages as ranges of words. A null or empty text has none and gets the
    score of a document without toxic passages.
    """
    return _scan(docs, model, ["doc_id"]).select("doc_id", "score", "n_words", "evidence", "passages")
