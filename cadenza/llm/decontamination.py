"""Benchmark decontamination: which documents contain which test items.

An item counts as contained when a document holds at least 75% of its distinct
five-word shingles. Items are partitioned by size, and each partition has its own
MinHash sketch length: the smallest hashes of an item, one more than the number
of shingles that a containing document may lack. At least one of them therefore
occurs in every document that contains the item, however long the document is, so
the search misses nothing. Candidates are verified by exact containment of their
shingles. All steps are DataFrame functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import work_dir

WORDS = 5


def _words(text: str) -> Column:
    """Words of a text: runs of anything but white space of one byte; A to Z count as a to z."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def _shingles(words: str) -> Column:
    """A hash for each run of five words; a shorter text is one run, an empty one none."""
    length = F.size(words)
    runs = F.transform(F.sequence(F.lit(1), length - WORDS + 1), lambda at: F.xxhash64(F.slice(words, at, WORDS)))
    return F.when(length >= WORDS, runs).when(length > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_item, containment)`` for every document that contains a test item.

    ``items`` has ``item_id`` and ``text``. Items without words match nothing; an
    item of fewer than five words matches only documents that consist of it. Rows
    without an id take no part. Repeated rows count once, and of different texts
    under one id the one that holds most of the item counts.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "leaks")
    known = items.select(F.col("item_id").cast("long"), _words("text").alias("words")).where("item_id is not null")
    known = known.select("item_id", F.array_sort(F.array_distinct(_shingles("words"))).alias("item")).withColumn("n_item", F.size("item")).where("n_item > 0")
    known.distinct().write.parquet(f"{path}/items")
    known = spark.read.parquet(f"{path}/items")
    # The sketch of a size partition: shingles that may be missing, and one more.
    missing = F.col("n_item") - F.ceil(F.col("n_item") * percent / 100)
    sketches = known.select("item_id", F.explode(F.slice("item", 1, (missing + 1).cast("int"))).alias("shingle"))

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    found = texts.select("doc_id", _words("text").alias("words")).select("doc_id", F.explode(_shingles("words")).alias("shingle"))
    found.join(sketches, "shingle").select("doc_id", "item_id").distinct().write.parquet(f"{path}/candidates")
    candidates = spark.read.schema("doc_id long, item_id long").parquet(f"{path}/candidates")

    held = texts.join(candidates.select("doc_id").distinct(), "doc_id").select("doc_id", _words("text").alias("words"))
    held = held.select("doc_id", _shingles("words").alias("doc"))
    pairs = held.join(candidates, "doc_id").join(known, "item_id")
    shared = pairs.groupBy("doc_id", "item_id", "n_item").agg(F.max(F.size(F.array_intersect("item", "doc"))).alias("n_shared"))
    leaks = shared.where(F.col("n_shared") * 100 >= F.col("n_item") * percent)
    return leaks.select("doc_id", "item_id", "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"))


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that contain no test item, unchanged."""
    leaks = find_leaks(docs, items, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaks, id_col, "left_anti").select(docs.columns)
