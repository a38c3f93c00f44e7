"""The prefix tree against a plain tree built in memory, on small conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cadenza.operators import numbering
from cadenza.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below(c) for c in children[node]]
        return saved + sum(s for s, _ in parts), sum(n for _, n in parts) or 1

    found = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        saved, leaves = below(node)
        parent = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_equals_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(numbering, "PIECE", 3)
    monkeypatch.setattr("cadenza.llm.prefix_trie.IDS", 2)
    deal = random.Random(1)
    said = [("user", "a"), ("user", "béé"), ("assistant", ""), ("", "a"), ("user", "a" * 40)]
    conversations = {-3: [], 7: [said[0]] * 30, 8: [said[0]] * 30 + [said[1]], 9: [said[0]] * 29}
    for conv in range(10, 70):
        start = conversations[deal.choice(list(conversations))][: deal.randrange(25)]
        conversations[conv] = start + [deal.choice(said) for _ in range(deal.randrange(4))]
    for conv in range(100, 120):
        conversations[conv] = conversations[7][:9]
    rows = [(conv, 5 * at - 7, role or None, text or None, "x") for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    deal.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    found = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a", ""), (1, None, "user", "a", ""), (1, 2, "user", "b", ""), (2, 0, "user", "a", ""), (None, 0, "user", "a", "")]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == plain_tree({1: [("user", "a"), ("user", "a"), ("user", "b")], 2: [("user", "a")]})
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
