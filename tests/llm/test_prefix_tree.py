"""The tree of shared beginnings against one built from dictionaries."""

import hashlib
import random

import numpy as np
import pytest

from gatewatch.llm import prefix_tree as tree
from gatewatch.llm.prefix_tree import LeastValues, conversation_paths, ending_digests, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, path int"
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_bytes"]


def brute(conversations):
    """``conversations`` maps ids to lists of ``(role, text)``."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for path, convs in members.items():
        under = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        childless = [p for p in under if not any(q[:-1] == p for q in members if q)]
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(ends),
                     sum(len(p) == len(path) + 1 for p in under), len(childless),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None))
    return sorted(rows, key=str)


def found(paths):
    nodes = prefix_tree(paths).join(ending_digests(paths), "node", "left")
    return sorted((tuple(r) for r in nodes.select(*NODE, "ends_sha256").collect()), key=str)


def test_least_values():
    values = np.random.default_rng(1).integers(0, 50, 77)
    values[-1] = -1
    least = LeastValues(values)
    starts = np.arange(77)
    for bound in (0, 3, 20):
        assert least.first_below(starts, np.full(77, bound)).tolist() == [
            next(i for i in range(s, 77) if values[i] < bound) for s in range(77)]
    for size in (1, 2, 9, 40):
        ends = np.minimum(starts + size, 77)
        assert least.within(starts, ends).tolist() == [values[a:b].min() for a, b in zip(starts, ends)]


@pytest.mark.parametrize("shard, fan_in, seed", [(1 << 19, 1000, 1), (1, 1000, 2), (5, 3, 3), (1, 2, 4)])
def test_equals_tree_of_dictionaries(spark, monkeypatch, shard, fan_in, seed):
    monkeypatch.setattr(tree, "SHARD_TURNS", shard)
    monkeypatch.setattr(tree, "FAN_IN", fan_in)
    rng = random.Random(seed)
    conversations = {c: [("user", "hello é")] * rng.randrange(2) + [
        (rng.choice(["user", "bot"]), rng.choice(["a", "bé", ""])) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
        for c in rng.sample(range(-50, 9000), 60)}
    for c in range(10_000, 10_040):  # made-up copies that fill several shards
        conversations[c] = [("user", "copied"), ("bot", "copy")]
    conversations[7] = [("user", "copied"), ("bot", "copy"), ("user", "more")]
    rows = [(c, t, *turn, 0) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    paths = conversation_paths(spark.createDataFrame(rows, SCHEMA).repartition(3), ids)
    assert found(paths) == brute(conversations)


def test_odd_rows(spark):
    rows = [(1, 0, None, "a", 0), (1, None, "user", None, 0), (2, None, "user", "", 0), (2, 5, "", "a", 0), (None, 0, "x", "y", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(conversation_paths(turns)) == brute({1: [("user", ""), ("", "a")], 2: [("user", ""), ("", "a")]})
    assert found(conversation_paths(turns.limit(0))) == []
