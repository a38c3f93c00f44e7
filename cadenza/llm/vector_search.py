"""Approximate nearest neighbours by cosine, with an adaptive scan over the dimensions.

Vectors are scaled to length one, rotated at random and kept in lists around
centroids; a query probes the lists whose centroids are nearest. Within a list
the dimensions are read in column blocks. After each block, a test asks whether a
candidate's distance so far, scaled up to all dimensions, can still belong to a
neighbour; after the rotation every block is a fair sample of the distance, so
most candidates are abandoned early. The few that are left are compared exactly,
on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.session import work_dir

#: Vectors that the centroids are fitted on at most: a bounded sample.
SAMPLE = 16_384
#: Centroids at most, and vectors per list aimed at while there are fewer.
LISTS = 1024
LIST_SIZE = 256
#: Share of the lists that a query probes, and the number it probes at least.
PROBED = 0.75
LEAST = 16
#: Dimensions in a column block.
BLOCK = 16
#: Standard deviations by which a partial distance must exceed the threshold.
DOUBT = 2.1
#: Vectors, and queries, that meet in one step at most.
ROWS = 2048


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Directions of ``lists`` groups of unit vectors."""
    rng = np.random.default_rng(0)
    found = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        empty = np.linalg.norm(sums, axis=1) < 1e-9
        sums[empty] = sample[rng.choice(len(sample), int(empty.sum()))]
        found = _unit(sums)
    return found


def scan(queries: np.ndarray, vectors: np.ndarray, k: int, doubt: float = DOUBT) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of rotated unit vectors that may be among a query's ``k`` nearest of the list."""
    width = vectors.shape[1]
    # The threshold comes from whole distances to a part of the list; it can only be too wide.
    first = np.partition(2 - 2 * (queries @ vectors[: max(k, len(vectors) // 4)].T), min(k, len(vectors)) - 1, axis=1)
    limit = first[:, min(k, len(vectors)) - 1] + 1e-9
    query, vector = (x.ravel() for x in np.indices((len(queries), len(vectors)), np.int32))
    partial = np.zeros(len(query))
    for start in range(0, width, BLOCK):
        columns = slice(start, min(start + BLOCK, width))
        if start == 0:
            a, b = queries[:, columns], vectors[:, columns]
            partial = ((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T).ravel()
        else:
            partial += ((queries[query, columns] - vectors[vector, columns]) ** 2).sum(1)
        seen = columns.stop
        slack = 1 + doubt / np.sqrt(seen) if seen < width else 1 + 1e-6
        stay = partial * width / seen <= limit[query] * slack**2
        query, vector, partial = query[stay], vector[stay], partial[stay]
    return query, vector


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision and always in the same order, so equal vectors tie exactly."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def _meet(rotation: np.ndarray, k: int):
    """Each query's ``k`` nearest vectors of one block of a list."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (qid, q), (vid, v) = ((x.field("vec_id").to_numpy(), _matrix(x.field("vector"))) for x in (batch["queries"][row].values, batch["vectors"][row].values))
                query, vector = scan(_unit(q) @ rotation, _unit(v) @ rotation, k + 1)
                other = qid[query] != vid[vector]
                query, vector = query[other], vector[other]
                score = _cosines(q[query], v[vector])
                order = np.lexsort((vid[vector], -score, query))
                starts = np.searchsorted(query[order], np.arange(len(q)))
                best = order[np.arange(len(order)) - starts[query[order]] < k]
                yield pa.record_batch([pa.array(x) for x in (qid[query[best]], vid[vector[best]], score[best])], ["query_id", "vec_id", "score"])

    return meet


def nearest(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows of each row for which the SQL condition ``is_query`` holds.

    The score is the cosine in double precision; ties go to the smaller id. Vectors
    that are null, zero, or hold a null or non-finite value take no part, nor do
    rows without an id; all others must have one length. Rows with a repeated id
    count as one vector and never as each other's neighbours.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.expr(is_query).alias("is_query"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])
    # Of equal vectors only the k + 1 smallest ids can be anyone's neighbours, since ties go to the smaller id.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    rows.write.parquet(f"{path}/all")
    rows = spark.read.schema(rows.schema).parquet(f"{path}/all")
    listed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector")

    count = rows.count()
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _unit(_matrix(sample))
    lists = max(1, min(LISTS, count // LIST_SIZE, len(sample)))
    centres = centroids(sample, lists)
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(sample.shape[1],) * 2))[0]

    def assign(probes: int):
        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near = -(_unit(_matrix(batch["vector"])) @ centres.T) if batch.num_rows else np.zeros((0, lists))
                found = np.argpartition(near, probes - 1, axis=1)[:, :probes].astype(np.int32)
                yield pa.record_batch([*batch.columns, pa.array(list(found), pa.list_(pa.int32()))], [*batch.schema.names, "lists"])

        return assigned

    def blocks(df: DataFrame, probes: int, name: str) -> DataFrame:
        """The vectors of each list in blocks of about ``ROWS``."""
        found = df.mapInArrow(assign(probes), "vec_id long, vector array<double>, lists array<int>").select("vec_id", "vector", F.explode("lists").alias("list"))
        parts = F.broadcast(found.groupBy("list").agg(F.ceil(F.count("*") / ROWS).alias("parts")))  # a row per list: LISTS at most
        part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias(f"{name}_part")
        return found.join(parts, "list").groupBy("list", part).agg(F.collect_list(F.struct("vec_id", "vector")).alias(name))

    queries = blocks(rows.where("is_query").select("vec_id", "vector"), max(min(lists, LEAST), round(lists * PROBED)), "queries")
    met = queries.join(blocks(listed, 1, "vectors"), "list").select("queries", "vectors")
    found = met.mapInArrow(_meet(rotation, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
