"""The conversation trie against a plain one, on conversations made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sieve.llm import conversation_trie as CT


def plain_trie(conversations):
    """All nodes by a dictionary of prefixes; conversations are tuples of (role, text) by id."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    found = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == prefix)
        found.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children),
                   len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


# Made-up chats: shared beginnings, copies, one inside another, a long one, one role apart.
HELLO, BYE, MORE = ("user", "héllo"), ("bot", "bye"), ("user", "more?")
CHATS = {7: (HELLO, BYE), 3: (HELLO, BYE, MORE), 12: (HELLO, BYE), 100: (HELLO, BYE), 4: (("bot", "héllo"),), 5: (HELLO, MORE),
         6: (("", ""), BYE), 8: tuple(("user", f"t{i}") for i in range(70)), 9: tuple(("user", f"t{i}") for i in range(69)) + (BYE,)}


@pytest.fixture()
def turns(spark):
    rows = [(c, i, *t, "x") for c, chat in CHATS.items() for i, t in enumerate(chat)]
    rows = [(c, None if i == 0 else i, r or None, t or None, x) for c, i, r, t, x in rows] + [(None, 0, "user", "lost", "x")]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(5)


@pytest.mark.parametrize("limit", [50_000, 40, 1])
def test_same_nodes_as_a_plain_trie(turns, monkeypatch, limit):
    monkeypatch.setattr(CT, "CONTAINER_TURNS", limit)
    monkeypatch.setattr(CT, "ID_BLOCK", 3)
    nodes = CT.prefix_trie(CT.conversation_paths(turns)).collect()
    assert len(nodes) == len(set(nodes)) and {tuple(n) for n in nodes} == plain_trie(CHATS)


def test_conversations_without_turns_end_at_the_root(spark, turns):
    paths = CT.conversation_paths(turns).where("conv_id < 5").unionByName(
        spark.createDataFrame([(2, b""), (1, b"")], "conv_id long, path binary"))
    nodes = {tuple(n) for n in CT.prefix_trie(paths).collect()}
    assert nodes == plain_trie({1: (), 2: (), 3: CHATS[3], 4: CHATS[4]})


def test_no_conversations(turns):
    assert CT.prefix_trie(CT.conversation_paths(turns.where(F.lit(False)))).count() == 0
