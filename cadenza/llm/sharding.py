"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Documents with equal texts form a group that no shard boundary may cut. Groups
enter the shards from the largest to the smallest, each into the shard whose
remaining capacity it fills most tightly, found in a balanced search tree.

Only a bounded list is packed in one place. Groups above a small share of a
shard are packed one by one, and there can't be many of them; all smaller groups
first go by hash into crates, which are packed as wholes. The list therefore
stays the same length however many documents there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Crates for small groups, for each shard.
CRATES = 512
#: A group larger than a shard's even share divided by this is packed by itself.
LARGE = 512


@dataclass
class _Node:
    """A node of a treap over (remaining capacity, shard); priorities are fixed, so packing is repeatable."""

    key: tuple[int, int]
    priority: int
    left: _Node | None = None
    right: _Node | None = None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The parts of a tree below ``key`` and from ``key`` on."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, high = _split(node.right, key)
        return node, high
    low, node.left = _split(node.left, key)
    return low, node


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    """One tree of two, all keys of ``low`` being the smaller ones."""
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.right = _merge(low.right, high)
        return low
    high.left = _merge(low, high.left)
    return high


def pack(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each item, from as few shards of ``capacity`` as best-fit-decreasing needs.

    Items enter in order of falling size, equal ones in list order. An item larger
    than ``capacity`` gets a shard of its own.
    """
    shards, count, free = [0] * len(sizes), 0, None
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        low, high = _split(free, (sizes[at], -1))
        tightest = high
        while tightest is not None and tightest.left is not None:
            tightest = tightest.left
        if tightest is None:
            room, shard = max(capacity, sizes[at]), count
            count += 1
        else:
            room, shard = tightest.key
            _, high = _split(high, (room, shard + 1))
        free = _merge(low, high)
        key = (room - sizes[at], shard)
        below, above = _split(free, key)
        free = _merge(_merge(below, _Node(key, hash((shard, 7919)))), above)
        shards[at] = shard
    return shards


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item when exactly ``shards`` are wanted: packed at the smallest capacity that needs no more."""
    low, high = -(-sum(sizes) // shards), max(sum(sizes), 1)
    low = max(low, 1)
    while low < high:
        middle = (low + high) // 2
        if max(pack(sizes, middle), default=0) < shards:
            high = middle
        else:
            low = middle + 1
    return pack(sizes, high)


def shard_documents(docs: DataFrame, shards: int = 8, capacity: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row.

    With ``capacity`` (in bytes), as few shards as needed are filled up to it;
    otherwise ``shards`` shards get nearly equal sizes. A row's size is its text's
    length in UTF-8 plus 1 for the separator; a null text counts as empty. Rows
    with equal texts share a shard, so a group above the capacity makes its shard
    as large as itself. ``slot`` numbers the rows of a shard without gaps from 0.
    Repeated rows and rows without an id are rows like others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    target = capacity or -(-total // shards)
    crates = CRATES * max(1, -(-total // max(target, 1)))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    large = F.col("size") > target / LARGE
    crate = F.pmod("group", F.lit(crates))
    items = groups.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(crate).alias("item")).agg(F.sum("size").alias("size"))
    items = sorted((-r["size"], r["large"], r["item"]) for r in items.collect())
    sizes = [-size for size, _, _ in items]
    packed = pack(sizes, capacity) if capacity else pack_evenly(sizes, shards)
    chosen = docs.sparkSession.createDataFrame(
        [(is_large, item, shard) for (_, is_large, item), shard in zip(items, packed)], "large boolean, item long, shard int"
    )
    alone = chosen.where("large").select(F.col("item").alias("group"), F.col("shard").alias("own"))
    shared = chosen.where("not large").select("item", F.col("shard").alias("common"))
    # Both lists hold at most about CRATES + LARGE entries for each shard.
    placed = rows.join(F.broadcast(alone), "group", "left").withColumn("item", crate).join(F.broadcast(shared), "item", "left")
    placed = placed.select("doc_id", "size", "text_crc32", F.coalesce("own", "common").alias("shard"))
    return number_rows(placed)


def number_rows(placed: DataFrame) -> DataFrame:
    """The rows with ``slot``, their gapless number within ``shard``; numbering goes in parts, so no task gets a whole shard."""
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(256)))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("at", F.row_number().over(inside)).join(starts, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at") - 1).alias("slot"))
