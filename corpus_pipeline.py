"""A training corpus in five stages: identify languages, drop near duplicates and benchmark leaks, mix sources, shard.

Each stage takes the documents that the one before it kept and is written before
the next one starts, so a lost run resumes at a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import language_id
from cadenza.llm.decontamination import drop_leaks
from cadenza.llm.jaccard_join import drop_near_duplicates
from cadenza.llm.mixing import mix
from cadenza.llm.sharding import shard_documents
from cadenza.session import lean, work_dir
from cadenza.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a clear language, by a model learned from those that name theirs."""
    return language_id.keep_identified(docs, language_id.train(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mixed to their sources' weights; a document taken twice is there twice."""
    return mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's shard and its place there."""
    return shard_documents(docs)


STAGES = [
    ("language identification", identified),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_leaks),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    path = work_dir(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables_dir)
        with lean(spark):
            result.write.parquet(f"{path}/{at}")
        docs = spark.read.schema(result.schema).parquet(f"{path}/{at}")
    return docs
