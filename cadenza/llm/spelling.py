"""Groups of spellings: words one letter apart from a far more frequent word lead to it.

Every start of a word is a node of a tree of words, and every end one of the tree
of reversed words. A node's number is a 128-bit digest of the letters that lead
to it, so tasks number nodes alike without a shared list. Each word gives the
pairs of nodes around each letter, with that letter skipped, and the pairs around
each gap between letters. Two words that skip a letter and meet in a pair differ
in just that letter; a word that skips one meets, in its gap, the word that lacks it.
So all neighbours are found, and no others, and a pair never holds more
words than there are letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.numbering import numbered
from cadenza.session import work_dir
from cadenza.sources.catalog import stage

#: What a word consists of, once A to Z are lower-case.
LETTERS = "[a-zÀ-ÿ]+"
#: Shorter words and rarer ones are left out.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word leads to a neighbour that is at least this many times as frequent.
RATIO = 5
#: Pairs that are passed on at once, so that memory does not follow the longest word.
BATCH = 20_000


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs in all ``text``; A to Z count as a to z, and null texts hold none."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    counted = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= LEAST_COUNT)


def _nodes(letters: list[bytes]) -> list[bytes]:
    """The numbers of the nodes on a word's way through a tree, the root first."""
    state = blake2b(digest_size=16)
    numbers = [state.digest()]
    for letter in letters:
        state.update(letter)
        numbers.append(state.copy().digest())
    return numbers


def node_pairs(word: str) -> Iterator[tuple[bytes, bytes, bool, bool]]:
    """``(start, end, skips, last)``: the nodes before and after each letter (``skips``) and each gap.

    ``last`` marks the last of several equal letters in a row: leaving out any of
    them gives the same word, which counts once.
    """
    letters = [c.encode() for c in word]
    starts, ends = _nodes(letters), _nodes(letters[::-1])[::-1]
    for at, letter in enumerate(letters):
        yield starts[at], ends[at + 1], True, letters[at + 1 : at + 2] != [letter]
    for start, end in zip(starts, ends):
        yield start, end, False, False


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, kinds = ("start", "end", "skips", "last", "n", "back"), (pa.binary(), pa.binary(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64())

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    rows: list[tuple] = []
    for batch in batches:
        for word, n, at in zip(*(batch[c].to_pylist() for c in ("word", "n", "at"))):
            for pair in node_pairs(word):
                rows.append((*pair, n, -at))
                if len(rows) == BATCH:
                    yield packed(rows)
                    rows = []
    if rows:
        yield packed(rows)


def _neighbours(words: DataFrame) -> DataFrame:
    """``(at, n_near, best)`` of every word with neighbours: their number, and the most frequent with its ``n`` and place ``back``."""
    pairs = words.select("word", "n", "at").mapInArrow(_pairs, "start binary, end binary, skips boolean, last boolean, n long, back long")
    member = F.struct("n", "back", "last")
    met = pairs.groupBy("start", "end").agg(
        F.sort_array(F.collect_list(F.when(F.col("skips"), member)), asc=False).alias("skipping"),
        F.max(F.when(~F.col("skips"), member)).alias("lacking"),
    )
    shorter = F.filter("skipping", lambda m: m["last"])
    met = met.where((F.size("skipping") > 1) | F.col("lacking").isNotNull() & (F.size(shorter) > 0))

    def found(member: Column, near: Column, best: Column) -> Column:
        best = F.struct(best["n"].alias("n"), best["back"].alias("back"))
        return F.struct((-member["back"]).alias("at"), near.cast("long").alias("n_near"), F.when(best["n"].isNotNull(), best).alias("best"))

    def of_skipping(m: Column) -> Column:
        first = F.get("skipping", F.lit(0))
        other = F.when(first["back"] == m["back"], F.get("skipping", F.lit(1))).otherwise(first)
        lacking = F.when(m["last"], F.col("lacking"))
        return found(m, F.size("skipping") - 1 + lacking.isNotNull().cast("int"), F.greatest(other, lacking))

    of_lacking = F.when(F.col("lacking").isNotNull() & (F.size(shorter) > 0), F.array(found(F.col("lacking"), F.size(shorter), F.get(shorter, 0))))
    every = F.concat(F.transform("skipping", of_skipping), F.coalesce(of_lacking, F.array()))
    return met.select(F.inline(every)).groupBy("at").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def _roots(links: DataFrame, steps: int) -> DataFrame:
    """``(at, root)``: where ``links`` (``at``, ``to``) lead in the end, each round doubling the way covered."""
    spark = links.sparkSession
    links = stage(links, work_dir(spark, "spelling-links"))
    for _ in range(steps.bit_length()):
        onward = links.select(F.col("at").alias("to"), F.col("to").alias("next"))
        links = stage(links.join(onward, "to", "left").select("at", F.coalesce("next", "to").alias("to")), work_dir(spark, "spelling-links"))
    return links.withColumnRenamed("to", "root")


def group_spellings(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words`` (``word``, unique and not null, and its count ``n``).

    Two words are near if one inserted, deleted or replaced letter makes one the
    other; ``n_near`` counts a word's near words. ``form`` is the most frequent of
    them, the first in code-point order among equals, if it is at least ``ratio``
    (above 1) times as frequent as the word, else null. ``root`` is where following
    forms ends, the word itself if it has none. Without words there are no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in circles")
    spark = words.sparkSession
    words = stage(numbered(words.select("word", F.col("n").cast("long")), [], [F.col("word")]), work_dir(spark, "spelling-words"))
    near = stage(_neighbours(words), work_dir(spark, "spelling-near"))
    better = F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.back"))
    known = words.join(near, "at", "left").select("at", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), better.alias("to"))
    # Counts grow by the ratio with each form, which bounds the way to the root.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(known.where("to IS NOT NULL").select("at", "to"), int(math.log(most, ratio)) + 1)
    forms = words.select(F.col("at").alias("to"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    ends = words.select(F.col("at").alias("root"), F.col("word").alias("end"))
    named = known.join(forms, "to", "left").join(roots.join(ends, "root").select("at", "end"), "at", "left")
    return named.select("word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n")
