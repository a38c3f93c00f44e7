"""Jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``, that run the operators of this package on whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import language_id, quality_rules, toxicity
from cadenza.llm.decontamination import find_leaks
from cadenza.llm.jaccard_join import link_documents
from cadenza.llm.lm_scoring import read_ranks, score_texts
from cadenza.llm.mixing import plan_mix
from cadenza.llm.sharding import shard_documents
from cadenza.llm.token_counts import count_tokens, zipf_pieces
from cadenza.llm.vector_search import nearest
from cadenza.llm.warc import read_archives, write_archives
from cadenza.tables import read_table


def _remainder(divisor: int) -> Column:
    """A fold of the documents, from their ids alone."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of distinct five-word shingles, its group of near duplicates and its number of links."""
    return link_documents(read_table(spark, tables_dir, "documents"), count_links=True)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal size, equal texts together."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources at weights 1, 2 and 3 takes of every document."""
    return plan_mix(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from the WARC archives that the pages were written to."""
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that contain items of the benchmark, and which ones."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the documents; the rest is marked as held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _remainder(4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels; the rest is marked as held out."""
    docs, labels, held_out = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), _remainder(5) == 0
    scored = toxicity.score_toxicity(docs, toxicity.train(docs.where(~held_out), labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens by a unigram vocabulary of 32,000 pieces from the folder that ``TOKENIZER_DIR`` names."""
    pieces = zipf_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, tables_dir, "documents"), pieces)


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability, learned from nine tenths of the documents; the rest is marked as held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _remainder(10) == 0
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    scored = score_texts(docs, docs.where(~held_out), ranks)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, whether it is within the fixed limits, and whether it is kept, learned from all labels."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules.judge(docs, quality_rules.train(docs, read_table(spark, tables_dir, "labels")))
