"""The trie of conversations against one built from plain lists of turns."""

from __future__ import annotations

import random
from collections import defaultdict

from jobpulse.llm.prefix_trie import gather_turns, prefix_trie

MESSAGES = "array<struct<role:string,text:string>>"


def plain_trie(conversations: list[tuple[int | None, list | None]]):
    """(nodes, ends) as ``prefix_trie`` gives them."""
    inside, ends = defaultdict(list), defaultdict(list)
    for number, messages in conversations:
        path = tuple((role or "", text or "") for role, text in messages or [])
        for depth in range(len(path) + 1):
            inside[path[:depth]].append(number)
        ends[path].append(number)
    last = 1 << 70
    name = {path: min(ids, key=lambda i: last if i is None else i) for path, ids in inside.items()}
    nodes = set()
    for path, ids in inside.items():
        below = [p for p in inside if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(inside[p]) - 1) * len(p[-1][1]) for p in below if p)
        parent = name[path[:-1]] if path else None
        nodes.add((name[path], len(path), parent, len(ids), len(children), len(leaves), saved))
    return nodes, {(name[p], len(p)): sorted(i for i in ids if i is not None) for p, ids in ends.items()}


def check(spark, conversations, shards: int) -> None:
    rows = spark.createDataFrame(conversations, f"conv_id long, messages {MESSAGES}")
    trie = prefix_trie(rows, shards=shards)
    found = [tuple(row) for row in trie.nodes.collect()]
    nodes, ends = plain_trie(conversations)
    assert len(found) == len(set(found)) and set(found) == nodes
    held = defaultdict(list)
    for row in sorted(trie.ends.collect(), key=lambda row: row["ends"][0] if row["ends"][0] is not None else 1 << 70):
        held[row["conv_id"], row["depth"]] += [i for i in row["ends"] if i is not None]
    assert held == ends


def test_nodes_of_many_shards(spark):
    pick = random.Random(5)
    # Made-up chats: few different turns, so that many begin alike, and a third are copies of one.
    turns = [("user", "hi"), ("user", "hi there"), ("assistant", "hi"), ("assistant", "é ü 水"), ("user", "")]
    chats = [(i, [pick.choice(turns) for _ in range(pick.randint(0, 5))]) for i in range(300)]
    chats += [(1000 - i, turns[:4]) for i in range(150)]
    check(spark, chats, shards=7)
    check(spark, chats[:5], shards=7)


def test_odd_conversations(spark):
    # Made-up chats: no turns, NULL turns, NULL role and text, a repeated row, NULL ids, one very long chat.
    chats = [(5, None), (3, []), (7, [(None, "a")]), (8, [("", "a")]), (8, [("", "a")]), (None, [("", "a"), ("x", None)])]
    chats += [(None, [("", "b")]), (9, [("user", "again")] * 400), (2, [("user", "again")] * 399)]
    check(spark, chats, shards=3)
    assert prefix_trie(spark.createDataFrame([], f"conv_id long, messages {MESSAGES}")).nodes.count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "late"), (1, None, "a", None), (1, 0, None, "x"), (2, 0, "a", "y"), (1, 2, "a", "late")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    messages = {row["conv_id"]: [tuple(m) for m in row["messages"]] for row in found}
    assert messages == {1: [("a", ""), ("", "x"), ("a", "late"), ("b", "late")], 2: [("a", "y")]}
