"""Shared beginnings of conversations against a walk over every one of them, on made-up chats."""

import hashlib
import random
from collections import defaultdict

from cartwise.llm.jobs import prefix_nodes

SCHEMA = "conversation long, turn long, role string, text string"


def _walked(chats):
    """Node rows from a dict of conversation id to list of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[tuple(chats[c][:d])].append(c)
            if d:
                children[tuple(chats[c][: d - 1])].add(tuple(chats[c][:d]))
    rows = set()
    for node, who in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in who if tuple(chats[c]) == node)
        parent = members[node[:-1]][0] if node else None
        rows.add((who[0], len(node), parent, len(who), len(children[node]), sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_equal_a_walk(spark):
    draw = random.Random(11)
    chats = {c: [("user", draw.choice(["a", "ä"])) for _ in range(draw.choice([0, 1, 2, 7, 8, 9, 16, 20]))] for c in range(-3, 80)}
    for c in range(80, 120):
        chats[c] = chats[c % 4] + [("assistant", str(c % 3))]
    for c in range(300, 900):
        chats[c] = [("user", "same")] * 9
    rows = [(c, t, *turn) for c, turns in chats.items() for t, turn in enumerate(turns)]
    draw.shuffle(rows)
    messages = spark.createDataFrame(rows + [(None, 1, "user", "no conversation")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*chats, None]], "conversation long")
    found = prefix_nodes(messages, ids).collect()
    want = _walked(chats)
    assert len(found) == len(want) and {tuple(row) for row in found} == want


def test_null_roles_texts_and_turns(spark):
    rows = [(1, None, None, "x"), (1, 1, "user", None), (2, 0, "", "x"), (2, 1, "user", ""), (2, 1, "user", "")]
    found = prefix_nodes(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "conversation long")).collect()
    assert sorted((row.conv_id, row.depth, row.n_convs) for row in found) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 3, 1)]
