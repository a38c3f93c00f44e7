"""Bin packing against a plain search for the tightest shard, and the laws of shards and slots."""

from __future__ import annotations

import random
import zlib

from cadenza.llm.sharding import pack, pack_evenly, shard_documents


def plain_pack(sizes, capacity):
    room, shards = [], [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [(free, s) for s, free in enumerate(room) if free >= sizes[at]]
        shard = min(fits)[1] if fits else len(room)
        if not fits:
            room.append(max(capacity, sizes[at]))
        room[shard] -= sizes[at]
        shards[at] = shard
    return shards


def test_pack_matches_a_plain_search():
    rng = random.Random(5)
    for _ in range(40):
        sizes = [rng.randrange(1, 60) for _ in range(rng.randrange(0, 80))]
        assert pack(sizes, 50) == plain_pack(sizes, 50)


def test_pack_evenly():
    sizes = [random.Random(6).randrange(1, 100) for _ in range(2000)]
    totals = [0] * 8
    for size, shard in zip(sizes, pack_evenly(sizes, 8)):
        totals[shard] += size
    assert max(totals) - min(totals) <= 2
    assert pack_evenly([], 8) == []


def shards_of(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    return shard_documents(df, **options).collect()


def test_equal_texts_stay_together_and_slots_have_no_gaps(spark):
    rng = random.Random(7)
    texts = [rng.choice(["é" * 40, None, "", f"{rng.random()}" * rng.randrange(1, 9)]) for _ in range(900)] + ["long" * 3000]
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)]
    got = shards_of(spark, rows + rows[:3], shards=4)
    assert len(got) == 904
    assert sum(r.size for r in got) == sum(len((t or "").encode()) + 1 for t in texts + texts[:3])
    by_text, slots = {}, {}
    for r in got:
        by_text.setdefault(r.text_crc32, set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert by_text.keys() == {zlib.crc32((t or "").encode()) for t in texts}
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == {0, 1, 2, 3}


def test_fixed_capacity_and_an_empty_table(spark):
    got = shards_of(spark, [(i, f"{i:09}", None) for i in range(100)], capacity=100)
    assert {r.shard for r in got} == set(range(10))
    assert shards_of(spark, []) == []
