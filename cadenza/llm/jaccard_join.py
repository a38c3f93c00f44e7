"""Exact Jaccard self-join of documents on word shingles, answered as groups of linked documents.

Sets of shingles join by a size-aware rule. Shingles are put in one order, rare
ones first. Two sets that are similar enough share a shingle among the first few
of each (its prefix), and share two when the prefix is one longer. Small sets
enumerate the two-shingle subsets of that prefix; large sets scan the inverted
lists of single shingles. The boundary is where enumerating costs as much as
scanning lists of the measured length.

Three steps keep the work in proportion to the text:

* Equal sets count as one, so copies never pair up.
* A third of all shingles, chosen by hash, is counted over the whole corpus. A set
  with more than a quarter of unique shingles there can't be similar to any other.
* Sets that share a key form families, linked to one member per key. Inside a
  family every set meets the sets of few unique shingles first; then only sets
  outside the largest group so found meet all others, in blocks. No link between
  two groups is missed, and no list of all pairs is ever made.

Counting each document's links takes one more step, in which all sets of a group
meet in blocks and only sums leave a task. Its arithmetic grows with the square of
the different texts in a group, so it is left out unless asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.llm.words import groups, mix, packed, shingle_sets, unpacked
from cadenza.operators.components import connected_components
from cadenza.session import Scratch

#: Shingles below this hash are counted for all documents.
COUNTED = (1 << 63) // 3
#: Postings per counting group, about.
POSTINGS = 1 << 21
#: Postings gathered by a task before it sends them. Sorting and packing them takes many times their memory.
GATHERED = 1 << 19
#: Shingles in one block of sets that are compared at once.
BLOCK = 300_000
#: Sets in one block at most, about, since a comparison makes a table of sets by sets.
BLOCK_SETS = 3000
#: Shingles by which two blocks are compared at a time, which bounds the memory of a comparison.
COLUMNS = 1024
#: Tasks that share the comparisons of one size class of a large family.
SPREAD = 64
#: Size of the filter by which tasks know the documents whose sets are still needed; false hits only cost time.
FILTER_BITS = 1 << 24
#: Sets that every member of a large family meets first.
PIVOTS = 8


def _set_id(shingles: np.ndarray) -> int:
    total = np.bitwise_xor.reduce(mix(shingles), keepdims=True) + np.sum(shingles, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total)[0] >> np.uint64(1))


def _set_sizes(words: int):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for _, texts in groups(batch["text"]) for s in shingle_sets(texts, words)]
            ids = [_set_id(s) if len(s) else None for s in found]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([len(s) for s in found], pa.int64()), pa.array(ids, pa.int64())],
                ["doc_id", "n_shingles", "set_id"],
            )

    return sizes


def _postings(words: int, parts: int):
    """Shingles and the set that holds each; a shingle of several sets comes once for all of them, with set -1."""

    def cut(sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        shingles = np.concatenate([*sets.values(), np.empty(0, np.uint64)]).astype(np.int64)
        owners = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in sets.values()])
        order = np.argsort(shingles)
        shingles, first, count = np.unique(shingles[order], return_index=True, return_counts=True)
        return iter(packed(shingles, np.where(count > 1, -1, owners[order][first]), parts, COUNTED).to_batches())

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = {}, 0
        for batch in batches:
            for _, texts in groups(batch["text"]):
                for shingles in shingle_sets(texts, words):
                    if len(shingles) and (key := _set_id(shingles)) not in sets:
                        # A copy, since a slice would keep all shingles of the text in memory.
                        sets[key] = shingles[: np.searchsorted(shingles, np.uint64(COUNTED))].copy()
                        size += len(sets[key])
                if size > GATHERED:
                    yield from cut(sets)
                    sets, size = {}, 0
        if sets:
            yield from cut(sets)

    return postings


def _unique_counts(parts: int):
    """How many shingles of a range each set has to itself, cut into ranges of sets."""

    def counts(part: pa.Table) -> pa.Table:
        shingles, owners = unpacked(part)
        _, first = np.unique(shingles, return_index=True)
        low, high = (f.reduceat(owners, first) for f in (np.minimum, np.maximum))
        return packed(*np.unique(low[(low == high) & (low >= 0)], return_counts=True), parts)

    return counts


def _summed(part: pa.Table) -> pa.Table:
    sets, counts = unpacked(part)
    sets, first = np.unique(sets, return_index=True)
    return pa.table({"set_id": sets, "n_unique": np.add.reduceat(counts, first)})


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bit for the ids of ``doc_id``, modulo the filter's fixed size."""
    bit = F.pmod("doc_id", F.lit(FILTER_BITS))
    words = ids.select(F.floor(bit / 64).alias("at"), F.expr(f"shiftleft(1L, cast(pmod(doc_id, {FILTER_BITS}) % 64 as int))").alias("bit"))
    found, rows = np.zeros(FILTER_BITS // 64, np.int64), words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    found[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return found.view(np.uint8)


def _sets(words: int, wanted: Broadcast):
    """The sets of documents that pass the filter."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            batch = batch.filter(pa.array(np.unpackbits(wanted.value, bitorder="little")[ids % FILTER_BITS] == 1))
            for start, texts in groups(batch["text"]):
                found = [s.astype(np.int64) for s in shingle_sets(texts, words)]
                keys = [_set_id(s.astype(np.uint64)) if len(s) else None for s in found]
                columns = [batch["doc_id"].slice(start, len(texts)), pa.array(keys, pa.int64()), pa.array(found, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["doc_id", "set_id", "shingles"])

    return sets


def _linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of two blocks are similar enough, from exact counts of common shingles."""
    na, nb = (np.array([len(s) for s in x]) for x in (left, right))
    ia, ib = (np.repeat(np.arange(len(n)), n) for n in (na, nb))
    names, at = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    a, b = at[: len(ia)], at[len(ia) :]
    common = (np.bincount(a, minlength=len(names)) > 0) & (np.bincount(b, minlength=len(names)) > 0)
    column, width = np.cumsum(common) - 1, int(common.sum())
    (a, ia), (b, ib) = (column[a[common[a]]], ia[common[a]]), (column[b[common[b]]], ib[common[b]])
    both = np.zeros((len(na), len(nb)), np.float32)
    for start in range(0, width, COLUMNS):
        one, two = (np.zeros((len(n), min(COLUMNS, width - start)), np.float32) for n in (na, nb))
        for table, column, row in ((one, a, ia), (two, b, ib)):
            inside = (column >= start) & (column < start + COLUMNS)
            table[row[inside], column[inside] - start] = 1
        both += one @ two.T
    linked = np.empty(both.shape, bool)
    for at in range(0, len(na), 64):  # whole numbers for a few sets at a time take little memory
        rows = slice(at, at + 64)
        linked[rows] = (100 + percent) * both[rows].astype(np.int64) >= percent * (na[rows, None] + nb)
    return linked


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (row, column) that connect what all links connect, one per set reached."""
    new_rows, new_columns = linked.any(1), linked.any(0)
    while new_rows.any():
        rows = [int(np.argmax(new_rows))]
        new_rows[rows] = False
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(0) & new_columns)
            new_columns[columns] = False
            yield from ((rows[k], int(c)) for c, k in zip(columns, np.argmax(linked[np.ix_(rows, columns)], 0)))
            if not len(columns):
                break
            found = np.flatnonzero(linked[:, columns].any(1) & new_rows)
            new_rows[found] = False
            yield from ((int(r), int(columns[k])) for r, k in zip(found, np.argmax(linked[np.ix_(found, columns)], 1)))
            rows = found


def _links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in range(batch.num_rows):
                left, right = batch["one"][at].values, batch["two"][at].values
                ids, sets = zip(*((x.field("set_id").to_numpy(), [s.values.to_numpy() for s in x.field("shingles")]) for x in (left, right)))
                found += [(ids[0][r], ids[1][c]) for r, c in _forest(_linked(*sets, percent)) if ids[0][r] != ids[1][c]]
            yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return links


def _link_counts(percent: int):
    """For each set of a block, how many documents the similar sets of another block stand for."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                left, right = batch["one"][at].values, batch["two"][at].values
                ids, others = (x.field("set_id").to_numpy() for x in (left, right))
                linked = _linked(*([s.values.to_numpy() for s in x.field("shingles")] for x in (left, right)), percent)
                copies, sums = right.field("copies").to_numpy(), np.empty(len(ids), np.int64)
                for row, other in enumerate(linked):
                    sums[row] = copies[other & (others != ids[row])].sum()
                yield pa.record_batch([pa.array(ids[sums > 0]), pa.array(sums[sums > 0])], ["set_id", "n_links"])

    return counts


def _keys(sets: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """``(key, set_id, n_own)``: what each set is looked up by; ``n_own`` counts its listed shingles that no other set has."""
    least = F.ceil(F.col("n") * percent / 100)
    low = F.filter("shingles", lambda s: s < COUNTED)
    sets = sets.select("set_id", F.size("shingles").alias("n"), "shingles").withColumn("prefix", F.col("n") - least + 1)
    listed = sets.select(
        "set_id", "n", "prefix", F.size(low).alias("n_low"), F.when(F.size(low) > F.col("prefix"), low).otherwise(F.col("shingles")).alias("listed")
    )
    postings = listed.select("set_id", F.explode("listed").alias("shingle"))
    counts = scratch.write(postings.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "shingle-counts")
    shared = postings.join(counts, "shingle").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct((F.col("shingle") >= COUNTED).cast("int").alias("late"), "sets", "shingle"))).alias("shared")
    )
    late = F.size(F.filter("shared", lambda s: s["late"] == 1))
    own_low = F.col("n_low") - F.size("shared") + late
    own_late = F.size("listed") - F.col("n_low") - late

    def first(length: Column) -> Column:
        return F.filter("shared", lambda s, at: at + F.col("own_low") + s["late"] * F.col("own_late") < length)

    ranked = listed.join(shared, "set_id").select("set_id", "n", "prefix", "shared", own_low.alias("own_low"), own_late.alias("own_late"))
    ranked = ranked.select("set_id", "n", (F.col("own_low") + F.col("own_late")).alias("n_own"), first(F.col("prefix")).alias("one"), first(F.col("prefix") + 1).alias("two"))
    ranked = scratch.write(ranked, "set-prefixes")
    # A prefix of p shingles has about p * p / 2 subsets of two, and p lists of the mean length to scan.
    mean = counts.agg(F.avg("sets")).first()[0] or 0
    boundary = int(2 * mean / (1 - percent / 100))
    # Sets so small that one common shingle can make them similar have no subset in common.
    small = (100 / percent) ** 2
    lists = ranked.where((F.col("n") >= boundary * percent // 100) | (F.col("n") <= small)).select("set_id", "n_own", F.explode("one.shingle").alias("key"))
    pairs = F.flatten(F.transform("two", lambda x, at: F.transform(F.slice("two", at + 2, F.size("two")), lambda y: F.xxhash64(x["shingle"], y["shingle"]))))
    subsets = ranked.where(F.col("n") <= boundary).select("set_id", "n_own", F.explode(pairs).alias("key"))
    return lists.union(subsets)


def _blocks(members: DataFrame, name: str) -> DataFrame:
    """Sets of one family and size class in blocks of about ``BLOCK`` shingles and at most about ``BLOCK_SETS`` sets."""
    return members.groupBy("family", "size_class", "part", "spread").agg(F.collect_list(F.struct("set_id", "shingles", "copies")).alias(name))


def _members(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Sets with their family, size class and block, and the number of tasks that share the family."""
    # Similar sets lie in the same size class or in neighbouring ones.
    size_class = F.floor(F.log(F.size("shingles")) / -np.log(percent / 100))
    members = sets.join(families, "set_id").withColumn("size_class", size_class)
    parts = members.groupBy("family", "size_class").agg(F.greatest(F.ceil(F.sum(F.size("shingles")) / BLOCK), F.ceil(F.count("*") / BLOCK_SETS)).alias("parts"))
    spread = parts.groupBy("family").agg(F.least(F.max("parts"), F.lit(SPREAD)).alias("spread"))
    members = members.join(parts.join(spread, "family"), ["family", "size_class"])
    return members.withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts"))).drop("parts")


def _dealt(some: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks ``one`` of some members and ``two`` of all, copied to the tasks in which they meet.

    The tasks of a family form a square: a block ``one`` goes to all tasks of a row and
    a block ``two`` to all of a column, so copies grow with the root of the tasks only.
    """
    side = F.ceil(F.sqrt("spread"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), side - 1))
    near_classes = F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: F.col("size_class") + step))
    one = _blocks(some, "one").select("family", near_classes.alias("size_class"), "spread", F.pmod("part", side).alias("row"), "one")
    one = one.select("family", "size_class", "row", every.alias("column"), "one")
    two = _blocks(members, "two").select("family", "size_class", every.alias("row"), F.pmod("part", side).alias("column"), "two")
    return one, two


def _met(some: DataFrame, members: DataFrame) -> DataFrame:
    """Blocks ``one`` of some members, each with all blocks ``two`` of its family that can hold similar sets."""
    one, two = _dealt(some, members)
    return one.join(two, ["family", "size_class", "row", "column"]).select("one", "two")


def _set_links(sets: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar sets that connect everything all such links connect."""
    keys = scratch.write(_keys(sets, scratch, percent), "set-keys")
    scratch.drop("shingle-counts", "set-prefixes")
    leaders = keys.groupBy("key").agg(F.min("set_id").alias("leader"), F.count("*").alias("sets")).where("sets > 1")
    families = connected_components(keys.join(leaders, "key").select("set_id", "leader").distinct())
    families = families.toDF("set_id", "family").join(keys.groupBy("set_id").agg(F.first("n_own").alias("n_own")), "set_id")
    members = scratch.write(_members(sets, families, percent), "families")
    scratch.drop("set-keys")
    links = _links(percent)

    large = members.where("spread > 1")
    order = Window.partitionBy("family").orderBy("n_own", "set_id")
    pivots = large.select("family", "set_id", "n_own").withColumn("at", F.row_number().over(order)).where(F.col("at") <= PIVOTS)
    pivots = large.join(pivots.select("family", "set_id"), ["family", "set_id"]).groupBy("family").agg(F.collect_list(F.struct("set_id", "shingles", "copies")).alias("two"))
    near = scratch.write(_blocks(large, "one").join(pivots, "family").select("one", "two").mapInArrow(links, "a long, b long"), "pivot-links")
    groups_found = connected_components(near).toDF("set_id", "found")
    held = large.select("family", "set_id").join(groups_found, "set_id").groupBy("family", "found").agg(F.count("*").alias("size"))
    largest = held.groupBy("family").agg(F.max_by("found", F.struct("size", "found")).alias("found"))
    settled = groups_found.join(largest, "found").select("set_id")

    rest = members.join(settled, "set_id", "left_anti")
    return near.union(_met(rest, members).mapInArrow(links, "a long, b long"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75, count_links: bool = False) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row: the group of documents linked by a similarity of ``percent`` or more.

    A document's set holds its distinct shingles of ``words`` words; a shorter
    text is one shingle. Null and blank texts have none and link with nothing.
    Groups are named by their smallest id. Ids are integers and should be unique:
    a repeated row stays a row of its own in the same group, and a row without an
    id is in the group of its copies. Other columns are ignored.

    With ``count_links``, ``n_links`` tells how many other rows a row is similar enough
    to, copies included; a text that only rows without an id have counts its copies only.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "jaccard")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = scratch.write(texts.mapInArrow(_set_sizes(words), "doc_id long, n_shingles long, set_id long"), "set-sizes")
    distinct = prints.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.count("*").alias("copies"))
    distinct = scratch.write(distinct, "distinct-sets")

    parts = int((distinct.agg(F.sum("n")).first()[0] or 0) // (3 * POSTINGS)) + 1
    kind = "part int, keys binary, values binary"
    postings = texts.select("text").mapInArrow(_postings(words, parts), kind)
    unique = postings.groupBy("part").applyInArrow(_unique_counts(parts), kind).groupBy("part").applyInArrow(_summed, "set_id long, n_unique long")
    open_sets = distinct.join(unique, "set_id", "left").where(F.col("n") - F.coalesce("n_unique", F.lit(0)) >= F.col("n") * percent / 100)
    # Two different sets, the smaller one of n shingles, have a similarity of n / (n + 1) at most.
    open_sets = scratch.write(open_sets.where(f"100 * n >= {percent} * (n + 1) AND doc_id IS NOT NULL").select("doc_id", "set_id", "copies"), "open-sets")

    wanted = spark.sparkContext.broadcast(_id_filter(open_sets))
    sets = texts.where("doc_id is not null").mapInArrow(_sets(words, wanted), "doc_id long, set_id long, shingles array<long>")
    sets = sets.join(open_sets, ["doc_id", "set_id"]).select("set_id", "shingles", "copies").dropDuplicates(["set_id"])
    sets = scratch.write(sets, "shingle-sets")
    links = scratch.write(_set_links(sets, scratch, percent), "set-links")
    scratch.drop("open-sets", "families", "pivot-links", *([] if count_links else ["shingle-sets"]))
    linked = connected_components(links).toDF("set_id", "component")
    named = distinct.join(linked, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "component").select("set_id", "component_id")
    found = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        members = scratch.write(_members(sets, linked.withColumnRenamed("component", "family"), percent), "linked-sets")
        scratch.drop("shingle-sets")
        others = _met(members, members).mapInArrow(_link_counts(percent), "set_id long, n_links long").groupBy("set_id").agg(F.sum("n_links").alias("others"))
        others = scratch.write(others, "link-counts")
        scratch.drop("linked-sets")
        copies = distinct.join(others, "set_id", "left").select("set_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
        named = named.join(copies, "set_id")
        found.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return prints.join(named, "set_id", "left").select(*found)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each linked group the one with the smallest id stays, as it was."""
    scratch, id_ = Scratch(docs.sparkSession, "near-duplicates"), F.col(id_col).cast("long").alias("id")
    surplus = link_documents(docs, id_col, text_col).where("doc_id != component_id").select(F.col("doc_id").alias("id"))
    surplus = scratch.write(surplus.distinct(), "surplus-ids")
    # Only texts under a repeated id need to be compared by id; all others stay where they are.
    repeated = scratch.write(docs.groupBy(id_).count().where("count > 1 AND id IS NOT NULL").select("id"), "repeated-ids")
    once = docs.join(surplus.union(repeated), id_ == F.col("id"), "left_anti")
    again = docs.join(repeated.join(surplus, "id", "left_anti"), id_ == F.col("id"), "left_semi")
    return once.union(again.dropDuplicates([id_col]))
