"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target in words. A document is taken as many whole times as
its source needs all its words, and once more with the remaining probability.
The cube method turns these probabilities into decisions: it moves three
undecided documents at a time along the direction that changes neither the
expected number of documents nor the expected number of words, until one of them
is decided. Blocks of documents are balanced side by side; the two documents or
fewer that each block leaves open are balanced again among themselves, so that
only a last document or two per source is left to chance.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.session import work_dir

#: Documents balanced together in one task.
BLOCK = 8192


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> dict[str | None, float]:
    """Each source's target in words.

    Sources in code point order, null last, take the weights in turn and share the
    total size. No target exceeds ``most`` times its source's size; what is above
    goes to the other sources by weight, until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    found, left, open_names = {}, float(sum(sizes.values())), names
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if unit * weight[s] > most * sizes[s]]
        if not full:
            return found | {s: unit * weight[s] for s in open_names}
        found |= {s: most * sizes[s] for s in full}
        left -= sum(found[s] for s in full)
        open_names = [s for s in open_names if s not in found]
    return found


def _move(chance: np.ndarray, at: list[int], direction: list[float], rng: random.Random) -> None:
    """Move the chances along ``direction``, forwards or backwards, until one is 0 or 1; on average nothing changes."""
    ahead = min((1 - chance[i]) / d if d > 0 else chance[i] / -d for i, d in zip(at, direction) if d)
    back = min(chance[i] / d if d > 0 else (1 - chance[i]) / -d for i, d in zip(at, direction) if d)
    step = ahead if rng.random() * (ahead + back) < back else -back
    for i, d in zip(at, direction):
        moved = chance[i] + step * d
        chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved


def balance(chance: np.ndarray, size: np.ndarray, rng: random.Random, land: bool = False) -> np.ndarray:
    """Decide the documents' chances while keeping their sum and their sum weighted by size.

    At most two stay between 0 and 1. With ``land`` these are decided too, first
    keeping only the words, then by chance.
    """
    chance, undecided = chance.astype(float).copy(), []
    for i in np.argsort(-size, kind="stable"):
        if 0 < chance[i] < 1:
            undecided.append(i)
        if len(undecided) == 3:
            a, b, c = (float(size[k]) for k in undecided)
            _move(chance, undecided, [b - c, c - a, a - b] if a != c else [1.0, -1.0, 0.0], rng)
            undecided = [k for k in undecided if 0 < chance[k] < 1]
    while land and undecided:
        a, b = float(size[undecided[0]]), float(size[undecided[-1]])
        _move(chance, undecided, ([b, -a] if a and b else [1.0, -1.0]) if len(undecided) == 2 else [1.0], rng)
        undecided = [k for k in undecided if 0 < chance[k] < 1]
    return chance


def _balanced(land: bool):
    def balanced(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ascending=[False, True], ignore_index=True)
        name = f"{rows['source'][0]}/{rows['block'][0]}/{len(rows)}"
        rows["chance"] = balance(rows["chance"].to_numpy(), rows["size"].to_numpy(), random.Random(zlib.crc32(name.encode())), land)
        return rows

    return balanced


def _draws(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Per row: ``key``, ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies``, the number of times it is taken."""
    spark = docs.sparkSession
    rows = docs.select(
        _key(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"), _size(text_col).alias("size")
    )
    path = work_dir(spark, "mixing")
    rows.write.parquet(f"{path}/sizes")
    rows = spark.read.schema(rows.schema).parquet(f"{path}/sizes")
    # One row per source: the list of sources that a mix gives weights to.
    sources = {r["source"]: (r["size"], r["rows"]) for r in rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    goal = targets({s: size for s, (size, _) in sources.items()})
    shares = [(s, size, goal[s], goal[s] / size if size else 0.0, 1 + count // BLOCK) for s, (size, count) in sources.items()]
    shares = spark.createDataFrame(shares, "source string, source_size long, target double, share double, blocks long")
    rows = rows.join(shares, rows["source"].eqNullSafe(shares["source"])).drop(shares["source"])
    rows = rows.withColumn("chance", F.col("share") - F.floor("share"))

    blocks, level, decided = max([1, *(1 + count // BLOCK for _, count in sources.values())]), 0, []
    while True:
        rows = rows.withColumn("block", F.pmod(F.xxhash64("key", F.lit(level)), F.col("blocks")))
        found = rows.groupBy("source", "block").applyInPandas(_balanced(blocks == 1), rows.schema)
        found.write.parquet(f"{path}/level-{level}")
        found = spark.read.schema(rows.schema).parquet(f"{path}/level-{level}")
        decided.append(found.where("chance in (0, 1)"))
        if blocks == 1:
            break
        rows = found.where("chance not in (0, 1)").withColumn("blocks", 1 + F.floor(2 * F.col("blocks") / BLOCK))
        blocks, level = 1 + 2 * blocks // BLOCK, level + 1
    copies = (F.floor("share") + F.col("chance")).cast("long").alias("copies")
    parts = [part.select("key", "doc_id", "size", "source_size", "target", copies) for part in decided]
    for part in parts[1:]:
        parts[0] = parts[0].union(part)
    return parts[0]


def _key(id_col: str, text_col: str):
    return F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col))


def _size(text_col: str):
    """Words of a text: runs of anything but space, tab, newline, vertical tab, form feed and carriage return."""
    gaps = F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(gaps, F.lit(0)).cast("long")


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row: how many words the mix takes of it, repeats counted.

    A null text has size 0. Reruns over the same rows agree. Repeated rows are
    drawn one by one; rows without an id are drawn like others.
    """
    draws = _draws(docs, id_col, text_col, source_col)
    return draws.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed documents: each row as many times as the mix takes it, none for those left out, columns unchanged."""
    draws = _draws(docs, id_col, text_col, source_col).select(F.col("key").alias("_key"), F.col("size").alias("_size"), "copies")
    rows = docs.withColumns({"_key": _key(id_col, text_col), "_size": _size(text_col)})
    draws = draws.groupBy("_key", "_size").agg(F.collect_list("copies").alias("_copies"))
    # Rows of one id and size are interchangeable, so they take their draws in any order.
    at = F.row_number().over(Window.partitionBy("_key", "_size").orderBy(F.lit(0)))
    drawn = rows.join(draws, ["_key", "_size"]).withColumn("_drawn", F.col("_copies")[at - 1]).where("_drawn > 0")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_drawn").cast("int")))).select(docs.columns)
