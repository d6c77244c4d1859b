"""The prefix tree against one built node by node, on small invented conversations."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

from claimsmith.llm.conversation_trie import numbered_turns, prefix_tree, with_group_openings

SCHEMA = "conv_id long, turn long, role string, text string"


def invented_conversations() -> list[tuple]:
    """Made-up turns: shared openings, copies, one long talk, null fields, a missing first turn number."""
    dice = random.Random(5)
    rows = []
    for c in range(90):
        length = 70 if c == 47 else dice.choice([1, 1, 2, 3, 5, 8])
        turns = [(t, dice.choice(["user", None]), dice.choice(["hi", "hello there", "", None, "a b\tc"])) for t in range(length)]
        if c == 31:
            turns[0] = (None, "user", "first of all")
        rows += [(c * 3 if c > 60 else c, *turn) for turn in turns]
    rows += [(1000 + c, t, "user", f"copy {t}") for c in range(30) for t in range(9)]
    return rows


def expected(rows: list[tuple]) -> set[tuple]:
    talks = defaultdict(list)
    for c, turn, role, text in rows:
        talks[c].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: [turn[1:] for turn in sorted(t, key=lambda x: x[0])] for c, t in talks.items()}
    members = defaultdict(list)
    for c, own in talks.items():
        h = zlib.crc32(str(c).encode()) % 4
        talk = tuple(talks.get(c - c % 20, [])[:h] + own[h:])
        for d in range(len(talk) + 1):
            members[talk[:d]].append((c, len(talk) == d))
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        own = (len(inside) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += own
    first = {node: min(inside)[0] for node, inside in members.items()}
    return {(first[n], len(n), first[n[:-1]] if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c, ends in sorted(m) if ends).encode()).hexdigest()) for n, m in members.items()}


def test_tree_equals_one_built_node_by_node(spark):
    rows = invented_conversations()
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA + ", depth string")
    got = prefix_tree(with_group_openings(numbered_turns(frame))).collect()
    assert {tuple(row) for row in got} == expected(rows)
    assert len(got) == len(expected(rows))


def test_turns_are_numbered_across_blocks(spark):
    rows = [(7, turn, "user", str(turn)) for turn in (None, 5, 999, 1000, 1001, 250_000)] + [(None, 1, "user", "nobody's"), (8, -5, None, None)]
    random.Random(2).shuffle(rows)
    got = {(r.conv_id, r.position): r.digest for r in numbered_turns(spark.createDataFrame(rows, SCHEMA)).collect()}
    texts = [None, 5, 999, 1000, 1001, 250_000]
    assert got == {(7, i + 1): hashlib.sha256(f"4:user{t}".encode()).hexdigest() for i, t in enumerate(texts)} | {(8, 1): hashlib.sha256(b"0:").hexdigest()}


def test_no_conversations_no_nodes(spark):
    assert prefix_tree(with_group_openings(numbered_turns(spark.createDataFrame([], SCHEMA)))).count() == 0
