"""Which documents are good enough to train on: counts of each text against fixed limits, then a learned verdict.

The verdict is a logistic regression on hashed words, pairs of words and runs of
two to four characters, as they are written, so odd capitals and stray symbols
count. It is fitted on a bounded sample of labelled documents, four fifths of it
for the weights and the rest to turn scores into probabilities that hold for the
labels as a whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A text fails with fewer words, or when more than this percentage of them stand in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: A document is kept when its probability of being good is at least this.
LEAST_QUALITY = 0.5

#: Labelled documents of each kind that the model learns from, about: a sample by a hash of their ids.
SAMPLE = 2000
#: Words, pairs and character runs are hashed to this many columns.
COLUMN_BITS = 14
COLUMNS = 1 << COLUMN_BITS
#: Characters whose runs are counted at once, so that memory does not follow the longest text.
CHUNK = 1 << 18
#: Words in a window that may repeat.
WINDOW = 3

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _numbered_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number among the distinct words of the text, and a checksum of each distinct word."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for w in text.encode("utf-8", "surrogatepass").split()], np.int64)
    return words, np.fromiter(map(zlib.crc32, numbers), np.uint64, len(numbers))


def repeated_words(words: np.ndarray) -> int:
    """How many words stand in windows of ``WINDOW`` words that the text holds at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = words[:n]
    for k in range(1, WINDOW):
        _, windows = np.unique(windows * (words.max() + 1) + words[k : n + k], return_inverse=True)
    again = np.bincount(windows)[windows] > 1
    inside = np.zeros(len(words), bool)
    for k in range(WINDOW):
        inside[k : n + k] |= again
    return int(inside.sum())


def text_counts(text: str, words: np.ndarray) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    spaces, symbols = (sum(map(text.count, kind)) for kind in (SPACES, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def features(text: str, words: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """Damped counts of a text's hashed words, pairs of words and character runs, scaled to length 1."""

    def columns(keys: np.ndarray, kind: int) -> np.ndarray:
        mixed = (keys * np.uint64(8) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - COLUMN_BITS)).astype(np.int64)

    plain = checksums[words]
    found = np.bincount(columns(plain, 0), minlength=COLUMNS)
    found += np.bincount(columns(plain[:-1] * np.uint64(31) + plain[1:], 1), minlength=COLUMNS)
    for start in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[start : start + CHUNK + 3].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        runs = codes
        for n in (2, 3, 4):
            runs = (runs[:-1] * np.uint64(0x100000001B3)) ^ codes[n - 1 :]
            found += np.bincount(columns(runs[:CHUNK], n), minlength=COLUMNS)
    damped = np.log1p(found, dtype=np.float32)
    return damped / max(float(np.linalg.norm(damped)), 1e-9)


@dataclass
class QualityModel:
    """Weights of the columns, and the slope and offset that make probabilities of scores."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(COLUMNS, np.float32))
    slope: float = 0.0
    offset: float = 10.0

    def quality(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * float(found @ self.weights) + self.offset, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, share: np.ndarray, rounds: int = 12, rate: float = 0.5, decay: float = 1e-5) -> QualityModel:
    """Fit a model to ``rows`` of columns and values; ``share`` is how many labelled documents each one stands for."""
    order = np.random.default_rng(0).permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    weights, bias, squares = np.zeros(COLUMNS), 0.0, np.full(COLUMNS, 1e-2)
    for _ in range(rounds):
        for at in used:
            columns, values = rows[at]
            error = 1 / (1 + np.exp(-np.clip(weights[columns] @ values + bias, -30, 30))) - good[at]
            gradient = error * values + decay * weights[columns]
            squares[columns] += gradient**2
            weights[columns] -= rate * gradient / np.sqrt(squares[columns])
            bias -= 0.01 * error
    x = np.stack([[weights[c] @ v for c, v in (rows[at] for at in held)], np.ones(len(held))])
    y, w, line, prior = good[held], share[held] / share[held].mean(), np.zeros(2), np.array([0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        line += np.linalg.solve((x * (w * p * (1 - p))) @ x.T + np.diag(prior), x @ (w * (y - p)) - prior * line)
    return QualityModel(weights.astype(np.float32), float(line[0]), float(line[1]))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(text, *_numbered_words(text)) for text in batch["text"].to_pylist()]
        packed = [(np.flatnonzero(f).astype(np.uint16).tobytes(), f[f != 0].astype(np.float16).tobytes()) for f in found]
        yield pa.record_batch([batch["hash"], batch["good"], *(pa.array([p[k] for p in packed], pa.binary()) for k in (0, 1))], ["hash", "good", "columns", "values"])


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``: 0 or 1) covers.

    About ``SAMPLE`` labels of each kind go to the texts, so that no text is
    shuffled, and equal texts count once. A document with both labels counts as
    bad. Without ten different texts of each kind the model finds every document good.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"))
    totals = {r["good"]: r["count"] for r in labels.groupBy("good").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = labels.where(place < F.when(F.col("good") == 1, SAMPLE / totals.get(1, 1)).otherwise(SAMPLE / totals.get(0, 1)))
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")  # about twice SAMPLE labels
    found = rows.select(F.xxhash64("text").alias("hash"), "good", "text").mapInArrow(_sample_features, "hash long, good int, columns binary, values binary")
    texts = {r["hash"]: r for r in sorted(found.collect())}.values()
    good = np.array([r["good"] for r in texts], float)
    if min(good.sum(), len(good) - good.sum()) < 10:
        return QualityModel()
    share = np.array([totals[r["good"]] / (good == r["good"]).sum() for r in texts])
    return fit([(np.frombuffer(r["columns"], np.uint16), np.frombuffer(r["values"], np.float16).astype(float)) for r in texts], good, share)


def judge(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, quality)`` for every row.

    Words lie between white space. ``word_chars`` counts their characters, ``n_symbols``
    those of ``SYMBOLS`` in the text, ``n_dup_lines`` its lines that hold a word and
    equal an earlier one, and ``n_repeat_words`` the words in repeated windows.
    ``base_failed`` marks texts beyond the fixed limits; of the others, those whose
    ``quality`` reaches ``LEAST_QUALITY`` are kept. A null text counts as empty and fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number for each of COLUMNS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                words, checksums = _numbered_words(text)
                rows.append((*text_counts(text, words), shared.value.quality(features(text, words, checksums)) if len(words) else 0.0))
            kinds = [*([pa.int64()] * len(COUNTS)), pa.float64()]
            yield pa.record_batch([batch["doc_id"], *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))], ["doc_id", *COUNTS, "quality"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, quality double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("quality") >= LEAST_QUALITY)).alias("kept"), "quality")
