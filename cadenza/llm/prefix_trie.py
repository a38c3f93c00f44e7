"""The tree of everything that conversations begin with.

A node stands for one sequence of first turns; all conversations that start with
it are its members. Turns become columns by position, a fixed number to a block,
and one ROLLUP over these columns counts the prefixes of every length at once. A
long conversation continues in further blocks, keyed by the node at which the
block before ended, so all blocks are rolled up together, whatever their number.

A node is known by its depth and the XOR of hashes of its turns with their
places (128 bits). Each node belongs to its smallest member, so a
conversation's own nodes form one chain down to its end. What a subtree holds is
then a second rollup: the totals of its members' chains, less the part of the
node's own chain above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.numbering import SUM, XOR, numbered, running
from cadenza.session import work_dir
from cadenza.sources.catalog import stage

#: Turns in a block, each a column of the rollup.
WIDTH = 8
#: Conversation ids that are joined to one text at once.
IDS = 50_000

NODE = ["depth", "one", "two"]


def _place_hashes(place: Column, turn: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its place, 0 where there is none."""
    return tuple(F.when(turn.isNotNull(), F.xxhash64(F.lit(k), place, turn)).otherwise(0) for k in (1, 2))


def _blocks(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row for every ``WIDTH`` turns of a conversation, and one for a conversation without any: ``t0``, ``t1`` ... and the node before them."""
    places = turns.select("conv_id", F.floor((F.col("at") - 1) / WIDTH).alias("block"), ((F.col("at") - 1) % WIDTH).alias("slot"), "at", "turn")
    places = places.select("*", *(h.alias(n) for h, n in zip(_place_hashes(F.col("at"), F.col("turn.id")), ("h1", "h2"))))
    none = places.schema
    empty = members.select("conv_id", F.lit(0).cast("long").alias("block"), *(F.lit(None).cast(none[c].dataType).alias(c) for c in ("slot", "at", "turn", "h1", "h2")))
    columns = [F.max(F.when(F.col("slot") == k, F.col("turn"))).alias(f"t{k}") for k in range(WIDTH)]
    found = places.unionByName(empty).groupBy("conv_id", "block").agg(*columns, *(F.coalesce(F.bit_xor(h), F.lit(0)).alias(h) for h in ("h1", "h2")))
    return running(found, "conv_id", "block", {"one": (XOR, "h1"), "two": (XOR, "h2")}).drop("h1", "h2")


def _rolled_up(blocks: DataFrame, totals: str) -> DataFrame:
    """``totals`` of every node: SQL aggregates over its members. Also the node's last turn ``last`` and its parent's hashes."""
    slots = ", ".join(f"t{k}" for k in range(WIDTH))
    query = f"SELECT block, one, two, {slots}, grouping_id() AS rolled, {totals} FROM {{blocks}} GROUP BY block, one, two, ROLLUP ({slots})"
    found = blocks.sparkSession.sql(query, blocks=blocks)
    # grouping_id has a bit set for each column that was rolled up, so the columns kept number:
    kept = WIDTH - F.round(F.log2(F.col("rolled") + 1)).cast("int")
    turns = F.array(*(F.col(f"t{k}") for k in range(WIDTH)))
    found = found.withColumn("kept", kept).withColumn("last", F.when(F.col("kept") > 0, F.get(turns, F.col("kept") - 1)))
    # Rows that end in an absent turn repeat a shorter prefix; the start of a later block repeats the end of the one before.
    found = found.where("last IS NOT NULL OR (kept = 0 AND block = 0)")
    hashes = [_place_hashes(F.col("block") * WIDTH + k + 1, F.col(f"t{k}.id")) for k in range(WIDTH)]

    def node(start: str, which: int, less: int) -> Column:
        parts = (F.when(F.col("kept") - less > k, hashes[k][which]).otherwise(0) for k in range(WIDTH))
        return reduce(Column.bitwiseXOR, parts, F.col(start))

    names = {"one": node("one", 0, 0), "two": node("two", 1, 0), "parent_one": node("one", 0, 1), "parent_two": node("two", 1, 1)}
    depth = (F.col("block") * WIDTH + F.col("kept")).alias("depth")
    made = [c for c in found.columns if c not in ("block", "one", "two", "rolled", "kept", "last", *(f"t{k}" for k in range(WIDTH)))]
    return found.select(depth, *(c.alias(n) for n, c in names.items()), "last", *made)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose texts arrive one after the other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
        yield _rows(done)
    yield _rows([(*node, digest.hexdigest())] if node else [])


def _rows(done: list[tuple]) -> pa.RecordBatch:
    kinds = zip((*NODE, "ends_sha256"), (pa.int64(), pa.int64(), pa.int64(), pa.string()))
    return pa.record_batch({n: pa.array([r[k] for r in done], t) for k, (n, t) in enumerate(kinds)})


def _ends(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each node. A digest takes its ids in order, so a node's go through one task, in texts of ``IDS`` ids."""
    hashes = zip(_place_hashes(F.col("at"), F.col("turn.id")), ("one", "two"))
    last = turns.groupBy("conv_id").agg(F.max("at").alias("depth"), *(F.bit_xor(h).alias(n) for h, n in hashes))
    last = members.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in NODE))
    placed = numbered(last, NODE, [F.col("conv_id")]).withColumn("text", F.floor(F.col("at") / IDS))
    texts = placed.groupBy(*NODE, "text").agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "text").select(*NODE, "ids").mapInArrow(_digests, "depth long, one long, two long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns count in the order of ``turn``, nulls first; turns of one number are
    ordered by a hash of what they say, and a repeated row is a turn of its own. A
    null role or text is empty. ``conversations`` (``conv_id``) may name further
    ones that have no turns. Rows without ``conv_id`` and other columns are
    ignored. Without conversations there are no nodes.

    Returns for each node its smallest member ``conv_id`` and its ``depth``, which
    identify it, and ``parent_conv_id`` (null at the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included), ``saved_tokens`` (code points that the subtree's members after the
    first need not store) and ``ends_sha256`` (the digest of the ids, ascending and
    joined by commas, of the conversations that end here).
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text)))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").alias("number"), said.alias("id"), F.length(text).cast("long").alias("size"))
    rows = numbered(rows, ["conv_id"], [F.col("number").asc_nulls_first(), F.col("id")])
    rows = stage(rows.select("conv_id", "at", F.struct("id", "size").alias("turn")), work_dir(spark, "trie-turns"))
    members = rows.select("conv_id")
    if conversations is not None:
        members = members.union(conversations.select(F.col("conv_id").cast("long")).dropna())
    members = members.distinct()

    blocks = stage(_blocks(rows, members), work_dir(spark, "trie-blocks"))
    nodes = _rolled_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id")
    nodes = nodes.withColumn("saved", F.coalesce((F.col("n_convs") - 1) * F.col("last.size"), F.lit(0))).drop("last")
    nodes = stage(nodes, work_dir(spark, "trie-nodes"))
    parents = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_one").alias("one"), F.col("parent_two").alias("two"))
    nodes = nodes.join(parents.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("leaf", (F.col("n_children") == 0).cast("long"))
    nodes = stage(running(nodes, "conv_id", "depth", {"above": (SUM, "saved")}), work_dir(spark, "trie-children"))

    chains = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    below = _rolled_up(blocks.join(chains, "conv_id"), "sum(saved) AS below, sum(leaf) AS n_leaves").select(*NODE, "below", "n_leaves")
    named = nodes.select((F.col("depth") + 1).alias("depth"), F.col("one").alias("parent_one"), F.col("two").alias("parent_two"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, NODE).join(_ends(rows, members), NODE, "left").join(named, ["depth", "parent_one", "parent_two"], "left")
    return found.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("below") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
