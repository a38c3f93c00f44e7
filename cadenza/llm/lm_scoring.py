"""Log-probabilities of whole documents under a small attention model, next to a word-frequency baseline.

Texts are read as lower-case words and one end. The model reads their subword ids.
The most frequent ids are classes of their own; all others share one class and are
told apart by their frequency; both follow from counts over all training documents. The
model starts from a sample, then every task trains it on all of its documents, and
the tasks' weights are averaged. Overlapping windows go over the text so that every
id is predicted exactly once, with earlier ids in view, and windows of many
documents are scored together. Each word's probability mixes the model's with the
word's share of the training words.

The baseline counts every word of all training documents. Tasks know the most
frequent words; counts of all other words are joined to the documents that use
them, with what the model made of each use, so no task ever needs the whole vocabulary.
"""

from __future__ import annotations

import base64
import copy
import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.attention_model import CONTEXT, STEP, WINDOW, AttentionModel
from cadenza.llm.sampling import distinct_texts
from cadenza.llm.words import groups, packed, unpacked, word_hashes
from cadenza.session import work_dir

#: Different documents that the model starts from at most, before it is trained on all of them.
SAMPLE = 1500
#: Ids with a class of their own.
CLASSES = 384
#: Words whose counts every task knows: the most frequent ones.
FREQUENT = 1 << 17
#: Words whose ids a task remembers at a time, and windows that are scored together.
REMEMBERED, TOGETHER = 400_000, 64
#: Weight of the attention model in a word's probability; the rest goes to its share of the training words.
WEIGHT = 0.15
LOG2 = math.log2(10)
#: How the tokenizer's vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-pair vocabulary from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class _WordIds(dict):
    """Words to their place in one long list of ids; place 0 is the end of a text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding, self.end = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), len(ranks)
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.ids, self.starts = array("i", [self.end]), array("i", [0, 1])

    def __missing__(self, word: bytes) -> int:
        self.ids.extend(self.encoding.encode_ordinary(" " + word.decode("utf-8", "replace")))
        self.starts.append(len(self.ids))
        self[word] = len(self.starts) - 2
        return self[word]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, each with its end; how many each text has, and how many each word."""
        if len(self) > REMEMBERED:
            self.reset()
        words = [[*map(self.__getitem__, text.lower().split()), 0] for text in texts]
        place = np.fromiter((p for text in words for p in text), np.int64, sum(map(len, words)))
        ids, starts = np.array(self.ids), np.array(self.starts)
        lengths = starts[place + 1] - starts[place]
        ends = np.cumsum(lengths)
        found = ids[np.arange(ends[-1]) + np.repeat(starts[place] - ends + lengths, lengths)]
        totals = np.add.reduceat(lengths, np.cumsum([0, *map(len, words)])[:-1])
        return found, totals, lengths


def _windows(classes: np.ndarray, totals: np.ndarray, end: int, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Input windows of all texts and the classes to predict (negative: none), each class in one window only."""
    count = -(-totals // STEP)
    room = count * STEP + CONTEXT
    text_start, first = np.cumsum(totals) - totals, np.cumsum(room) - room
    at = np.arange(totals.sum()) - np.repeat(text_start, totals)
    inputs = np.full(room.sum() + 1, padding, np.int64)
    inputs[np.repeat(first, totals) + CONTEXT + 1 + at] = classes
    # The input after a text's last one belongs to the next text's context, which is padding.
    inputs[(first + CONTEXT + totals)] = padding
    inputs[first + CONTEXT] = end
    goal = np.full(count.sum() * STEP, -1, np.int64)
    goal[np.repeat((np.cumsum(count) - count) * STEP, totals) + at] = classes
    window = np.repeat(first - (np.cumsum(count) - count) * STEP, count) + np.arange(count.sum()) * STEP
    return inputs[window[:, None] + np.arange(WINDOW)], goal.reshape(-1, STEP)


class LanguageModel:
    """An attention model over classes of ids, and the ids' frequencies within the shared class."""

    def __init__(self, texts: list[bytes], ranks: dict[bytes, int], steps: int = 1200, seen: np.ndarray | None = None) -> None:
        ids, totals, _ = _WordIds(ranks).encode(texts or [b""])
        seen = np.bincount(ids, minlength=len(ranks) + 1).astype(float) if seen is None else seen
        own = np.union1d(np.argsort(-seen, kind="stable")[:CLASSES], [len(ranks)])
        self.classes = np.full(len(seen), len(own), np.int64)
        self.classes[own] = np.arange(len(own))
        rest = np.where(self.classes == len(own), seen + 0.1, 0)
        self.within = np.log(np.where(rest > 0, rest / max(rest.sum(), 1e-9), 1))
        self.end, self.padding = int(self.classes[len(ranks)]), len(own) + 1
        self.model = AttentionModel(np.bincount(self.classes, seen, len(own) + 1))
        self.model.train(*self.windows(ids, totals), steps=steps)
        self.model.prepare()

    def windows(self, ids: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _windows(self.classes[ids], totals, self.end, self.padding)

    def score(self, ids: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """The natural log-probability of each id."""
        x, y = self.windows(ids, totals)
        found = np.concatenate([self.model.score(x[k : k + TOGETHER], y[k : k + TOGETHER]) for k in range(0, len(x), TOGETHER)])
        return found[y >= 0].astype(float) + self.within[ids]


def _word_counts(parts: int):
    """Counts of the words of a task's texts, packed by ranges of words."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, texts in groups(batch["text"]):
                held.append(np.unique(word_hashes(texts)[0], return_counts=True))
                size += len(held[-1][0])
                if size > 1 << 21:
                    yield from packed(*_summed(held), parts).to_batches()
                    held, size = [], 0
        if held:
            yield from packed(*_summed(held), parts).to_batches()

    return counts


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    words, counts = (np.concatenate(x).astype(np.int64) for x in zip(*held))
    order = np.argsort(words)
    words, first = np.unique(words[order], return_index=True)
    return words, np.add.reduceat(counts[order], first) if len(words) else counts


def _vocabulary(part: pa.Table) -> pa.Table:
    return pa.table(dict(zip(("word", "n"), _summed([unpacked(part)]))))


def _id_counts(ranks: Broadcast):
    """How often a task's texts hold each id."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = _WordIds(ranks.value), np.zeros(len(ranks.value) + 1)
        for batch in batches:
            for _, texts in groups(batch["text"]):
                seen += np.bincount(encoder.encode(texts)[0], minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(at, pa.int32()), pa.array(seen[at])], ["at", "value"])

    return counts


def _trained_weights(shared: Broadcast):
    """A task's weights after training on all its texts, times the number of its windows, which comes last."""

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model, ranks), n = shared.value, 0
        encoder, attention = _WordIds(ranks), copy.deepcopy(model.model)
        for batch in batches:
            for _, texts in groups(batch["text"]):
                x, y = model.windows(*encoder.encode(texts)[:2])
                attention.train_on_all(x, y)
                n += len(x)
        if n:
            found = np.concatenate([*(w.ravel() for w in attention.weights.values()), [1]]) * float(n)
            yield pa.record_batch([pa.array(range(len(found)), pa.int32()), pa.array(found)], ["at", "value"])

    return trained


def _sums(texts: DataFrame, numbers, size: int) -> np.ndarray:
    """The sum over all tasks of ``size`` numbers that each makes from its texts."""
    rows = texts.mapInArrow(numbers, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    found = np.zeros(size)
    found[rows["at"].to_numpy(np.int64)] = rows["value"]
    return found


def learn(texts: DataFrame, ranks: dict[bytes, int], steps: int = 1200) -> LanguageModel:
    """A model of all rows of the column ``text``, which holds no nulls."""
    context = texts.sparkSession.sparkContext
    seen = _sums(texts, _id_counts(context.broadcast(ranks)), len(ranks) + 1)
    sample = distinct_texts(texts, SAMPLE).toArrow()["text"].cast(pa.binary()).to_pylist()
    model = LanguageModel(sample, ranks, steps, seen)
    weights = model.model.weights
    *found, n = _sums(texts, _trained_weights(context.broadcast((model, ranks))), sum(w.size for w in weights.values()) + 1)
    if n:
        ends = np.cumsum([w.size for w in weights.values()])[:-1]
        parts = np.split((np.array(found) / n).astype(np.float32), ends)
        model.model.weights = {k: part.reshape(w.shape) for (k, w), part in zip(weights.items(), parts)}
        model.model.prepare()
    return model


def score_texts(docs: DataFrame, training: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``, learned from ``training``.

    Tokens are words and one end per text. ``base_score`` adds up log10 of the
    tokens' smoothed frequencies in ``training``, ``n_known`` counts tokens that occur
    there, and ``score`` is the model's log10 probability of the text. Null and empty
    texts consist of an end. Repeated rows are scored one by one.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "lm-scores")
    learned = training.select(F.coalesce(text_col, F.lit("")).alias("text"))
    n_texts, size = learned.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    counts = learned.mapInArrow(_word_counts(1 + size // (1 << 26)), "part int, keys binary, values binary")
    counts.groupBy("part").applyInArrow(_vocabulary, "word long, n long").write.parquet(f"{path}/words")
    words = spark.read.schema("word long, n long").parquet(f"{path}/words")
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = n_words + n_texts
    unit = math.log10(total + 0.1 * (distinct + (n_texts > 0) + 1))
    end = math.log10(n_texts + 0.1)
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((learn(learned, ranks), ranks, top["word"].to_numpy(), top["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, ranks, known, n = shared.value
        encoder, row = _WordIds(ranks), TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, texts in groups(batch["text"]):
                ids, totals, lengths = encoder.encode(texts)
                likely = np.add.reduceat(model.score(ids, totals), np.cumsum(lengths) - lengths) / math.log(10)
                hashes, bounds = word_hashes(texts)
                hashes = hashes.astype(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                log = np.where(hit, np.log10((n[at] if len(n) else 0) + 0.1), 0)
                logs, hits = (np.concatenate([[0], np.cumsum(x)]) for x in (log, hit))
                # Every text's end follows its words.
                share = np.insert(np.where(hit, log - unit, -np.inf), bounds[1:], end - unit)
                mixed = np.logaddexp2(likely * LOG2 + math.log2(WEIGHT), share * LOG2 + math.log2(1 - WEIGHT)) / LOG2
                ends = np.cumsum(np.diff(bounds) + 1)
                scores = np.add.reduceat(mixed, np.concatenate([[0], ends[:-1]]))
                others = pa.StructArray.from_arrays([hashes[~hit], np.delete(likely, ends - 1)[~hit]], ["word", "likely"])
                rest = pa.ListArray.from_arrays(pa.array((bounds - hits[bounds]).astype(np.int32)), others)
                rows = row + np.arange(len(texts))
                row += len(texts)
                columns = [batch["doc_id"].slice(start, len(texts)), rows, np.diff(bounds) + 1, np.diff(hits[bounds]), np.diff(logs[bounds]), scores, rest]
                names = ["doc_id", "row", "n_tokens", "hits", "logs", "score", "rest"]
                yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    schema = "doc_id long, row long, n_tokens long, hits long, logs double, score double, rest array<struct<word: long, likely: double>>"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.mapInArrow(score, schema).write.parquet(f"{path}/texts")
    rows = spark.read.schema(schema).parquet(f"{path}/texts")
    rare = rows.select("row", F.inline("rest")).join(words, "word")
    # The tasks gave these words the model's part only; their share comes on top, as a sum of logarithms that can't overflow.
    part, share = F.col("likely") + math.log10(WEIGHT), F.log10(F.col("n") + 0.1) - unit + math.log10(1 - WEIGHT)
    gain = F.greatest(share - part, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(share - part)))
    # A word that training lacks adds log10(0.1) = -1; known ones make up the difference.
    added = F.sum(F.log10(F.col("n") + 0.1) + 1).alias("added")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), added, F.sum(gain).alias("gain"))
    base = F.col("logs") + F.coalesce("added", F.lit(0.0)) - F.size("rest") + end - F.col("n_tokens") * unit
    return rows.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("hits") + F.coalesce("more", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )
