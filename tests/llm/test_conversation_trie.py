"""The prefix tree against one built turn by turn; the conversations are made up for the tests."""

import collections
import hashlib
import random

import pytest

from planwise.llm import conversation_trie


def plain_tree(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    figures = {}
    for node in sorted(members, key=len, reverse=True):
        below = [figures[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        figures[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    rows = []
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), *figures[node], digest))
    return sorted(rows, key=str)


def tree(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, position int, role string, text string, node int").repartition(4)
    nodes, ends = conversation_trie.prefix_tree(table)
    empty = hashlib.sha256(b"").hexdigest()
    found = nodes.join(conversation_trie.end_digests(ends), "node", "left").na.fill({"ends_sha256": empty})
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(map(tuple, found.select(columns).collect()), key=str)


@pytest.mark.parametrize("piece", [10_000, 3])
def test_figures_are_those_of_a_tree_built_by_turns(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    pick = random.Random(4)
    said = [("user", "é?"), ("assistant", "A long answer."), ("", ""), ("user", "more"), ("use", "rmore")]
    conversations = {c: [pick.choice(said[: 2 + c % 4]) for _ in range(pick.randint(0, 6))] for c in range(-20, 200)}
    conversations |= {1000 + k: conversations[7] for k in range(50)}
    rows = [(c, None, None, None, 0) for c in conversations]
    rows += [(c, 3 * i, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    assert tree(spark, [*rows, (None, 0, "user", "nobody's", 0)]) == plain_tree(conversations)


def test_no_conversations(spark):
    assert tree(spark, []) == []
