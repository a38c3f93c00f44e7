"""Language identification by sparse logistic regression on character n-grams.

Features are runs of one to three characters, hashed to a fixed number of
columns and weighted by TF-IDF. Inverse document frequencies count every
training document. The multinomial weights are fitted on a bounded, balanced
sample by follow-the-regularised-leader with L1 and L2 penalties, which leaves
most of them at zero; one temperature, fitted on documents that the weights have
not seen, makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.sampling import distinct_texts

#: Columns that n-grams are hashed to.
COLUMN_BITS = 13
COLUMNS = 1 << COLUMN_BITS
#: Different training texts per language at most: the bounded sample that the weights are fitted on.
SAMPLE = 1000
#: Characters counted at once, so that memory does not follow the longest text.
CHUNK = 1 << 18
#: What a text without any letter, or no text at all, is said to be written in.
UNDETERMINED = "und"


def counts(text: str) -> np.ndarray:
    """How often the n-grams of each column occur in a whole text; A to Z count as a to z."""
    found = np.zeros(COLUMNS, np.float32)
    for start in range(0, len(text), CHUNK):
        part = np.frombuffer(text[max(start - 2, 0) : start + CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        part = part + np.where((part >= 65) & (part <= 90), np.uint64(32), np.uint64(0))
        seen = min(start, 2)
        grams = part
        for n in (1, 2, 3):
            if n > 1:
                grams = (grams[:-1] << np.uint64(21)) | part[n - 1 :]
            new = grams[max(seen - n + 1, 0) :]
            columns = (new + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - COLUMN_BITS)
            found += np.bincount(columns.astype(np.int64), minlength=COLUMNS)
    return found


@dataclass
class LanguageModel:
    """Weights per language and column, the columns' inverse document frequencies, and the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def features(self, found: np.ndarray) -> np.ndarray:
        weighted = np.log1p(found) * self.idf
        return weighted / max(float(np.linalg.norm(weighted)), 1e-9)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _softmax((features @ self.weights + self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def fit(x: np.ndarray, y: np.ndarray, languages: list[str], idf: np.ndarray, l1: float = 0.02, l2: float = 0.5, rate: float = 0.5, rounds: int = 6) -> LanguageModel:
    """Fit the weights on five sixths of the rows, the temperature on the rest.

    ``x`` holds feature rows, each with a last column of ones, and ``y`` positions
    in ``languages``. Each column's step shrinks with the gradients it has seen;
    weights below the L1 penalty stay zero.
    """
    order = np.random.default_rng(0).permutation(len(x))
    held, used = (order[: len(x) // 6], order[len(x) // 6 :]) if len(x) >= 60 else (order, order)
    shape = (x.shape[1], len(languages))
    sums, squares, weights = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    truth = np.eye(len(languages))[y]
    for _ in range(rounds):
        for at in range(0, len(used), 32):
            rows = used[at : at + 32]
            gradient = x[rows].T @ (_softmax(x[rows] @ weights) - truth[rows])
            grown = squares + gradient**2
            sums += gradient - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
            squares = grown
            weights = np.where(np.abs(sums) <= l1, 0, (np.sign(sums) * l1 - sums) / ((1 + np.sqrt(squares)) / rate + l2))
    model = LanguageModel(languages, weights[:-1].astype(np.float32), weights[-1], idf)
    scores = x[held] @ weights
    steps, at = np.geomspace(0.05, 5, 60), (np.arange(len(held)), y[held])
    loss = [-np.log(np.maximum(_softmax(scores / step)[at], 1e-12)).mean() for step in steps]
    model.temperature = float(steps[int(np.argmin(loss))])
    return model


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, rows = np.zeros(COLUMNS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            found += counts(text.as_py()) > 0
            rows += 1
    yield pa.record_batch([pa.array(range(-1, COLUMNS), pa.int32()), pa.array([rows, *found.tolist()], pa.int64())], ["part", "docs"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows that have both a text and a language; the weights from at most ``SAMPLE`` different texts of each language."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    known = dict(rows.select("text").mapInArrow(_document_counts, "part int, docs long").groupBy("part").agg(F.sum("docs")).collect())
    total = known.pop(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([known.get(k, 0) for k in range(COLUMNS)]))).astype(np.float32) + 1
    sample = distinct_texts(rows, SAMPLE, "lang")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel([], np.empty(0), np.empty(0), idf)
        for batch in batches:
            found = [model.features(counts(t.as_py())) for t in batch["text"]]
            packed = [(np.flatnonzero(f).astype(np.int16).tobytes(), f[f != 0].astype(np.float16).tobytes()) for f in found]
            yield pa.record_batch([batch["lang"], *(pa.array([p[k] for p in packed], pa.binary()) for k in (0, 1))], ["lang", "columns", "values"])

    found = sorted(sample.select("text", "lang").mapInArrow(features, "lang string, columns binary, values binary").collect())
    languages = sorted({r["lang"] for r in found})
    x = np.ones((len(found), COLUMNS + 1), np.float32)
    x[:, :-1] = 0
    for row, r in zip(x, found):
        row[np.frombuffer(r["columns"], np.int16)] = np.frombuffer(r["values"], np.float16)
    if not languages:
        return LanguageModel([], np.empty(0), np.empty(0), idf)
    return fit(x, np.array([languages.index(r["lang"]) for r in found], int), languages, idf)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row: the likeliest language and its probability.

    Texts that are null or hold no letter get ``und`` and 0, as does every text when
    the model has learned no language. Repeated rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: COLUMNS weights for each language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                if model.languages and any(map(str.isalpha, text)):
                    likely = model.probabilities(model.features(counts(text)))
                    rows.append((model.languages[int(np.argmax(likely))], float(likely.max())))
                else:
                    rows.append((UNDETERMINED, 0.0))
            yield pa.record_batch([batch["doc_id"], pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents whose language is clear, unchanged: those without letters, or with no language above ``least``, go."""
    schema, shared = docs.schema, docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(batch.schema.get_field_index(text_col))]
            clear = [any(map(str.isalpha, t)) and float(shared.value.probabilities(shared.value.features(counts(t))).max()) >= least for t in texts]
            yield batch.filter(pa.array(clear, pa.bool_()))

    return docs.mapInArrow(keep, schema) if model.languages else docs.limit(0)
