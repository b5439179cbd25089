"""The prefix trie of conversations against a trie built from Python lists."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sensorlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, pos string"


def plain_trie(talks):
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            members[talks[conv][:d]].append(conv)
        ends[talks[conv]].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.append((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_trie(spark, monkeypatch, small):
    """Turns are made up for the test."""
    if small:
        monkeypatch.setattr(conversations, "HEIGHT", 2)
        monkeypatch.setattr(conversations, "CHUNK_BITS", 1)
    rng = random.Random(3)
    rows = []
    for conv in range(40):
        for turn in range(rng.choice([1, 2, 3, 5, 9, 14])):
            rows.append((conv * 3, turn if rng.random() < 0.9 else None, rng.choice(["user", "user", None]), rng.choice(["hi", "hé", "", None]), "x"))
    rows += [(7, t, "user", "hi", None) for t in range(37)] + [(8, t, "user", "hi", None) for t in range(37)] + rows[:5]
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    rows.append((None, 1, "user", "hi", None))
    got = conversations.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_trie(talks), key=str)


def test_odd_tables(spark):
    assert conversations.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    none = spark.createDataFrame([], "conv_id long, pos long, role string, text string")
    got = conversations.prefix_trie(none, spark.createDataFrame([(5,), (12,), (None,)], "conv_id long")).collect()
    assert list(map(tuple, got)) == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,12").hexdigest())]
