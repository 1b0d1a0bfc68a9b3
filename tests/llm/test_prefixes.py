"""Prefix trees against a count of all beginnings. The chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from skyblotter.llm import prefixes


def expected_tree(conversations):
    """Nodes of ``conversations``, a list of (role, text) for each id, from all their beginnings."""
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted(conversations):
        path = tuple(conversations[c])
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
        ends[path].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = (len(members[p]) - 1) * (len(p[-1][1]) if p else 0) + sum(saved[c] for c in children[p])
    return {
        (min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                           hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, m in members.items()
    }


def found_tree(df):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in df.collect()}


def made_up_conversations():
    rng = random.Random(3)
    said = [("user", "Hi"), ("user", "Hello é"), ("assistant", "Hi"), ("assistant", "𝒳"), ("", ""), ("user", "a longer question")]
    one = [rng.choice(said) for _ in range(90)]
    conversations = {i * 3 + 1: [rng.choice(said) for _ in range(rng.randrange(7))] for i in range(300)}
    conversations |= {5000 + i: one[:4] for i in range(200)}  # a large group of copies
    conversations |= {7000 + i: one[: 90 - i] for i in range(5)}
    return conversations


@pytest.mark.parametrize("turns_in_a_shard,group", [(1 << 14, 256), (40, 3), (7, 2)])
def test_tree_against_all_beginnings(spark, monkeypatch, turns_in_a_shard, group):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", turns_in_a_shard)
    monkeypatch.setattr(prefixes, "GROUP", group)
    conversations = made_up_conversations()
    rows = [(c, i if i else None, role or None, text or None, 1, 2) for c, path in conversations.items() for i, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    rows.append((None, 0, "user", "no id", 1, 2))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, path int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefixes.prefix_tree(turns, ids)
    assert found_tree(got) == expected_tree(conversations)
    assert got.count() == len(expected_tree(conversations))


def test_repeated_turns_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    twice = spark.createDataFrame([(4, 0, "user", "a"), (4, 0, "user", "a"), (9, 0, "user", "a")], schema)
    assert found_tree(prefixes.prefix_tree(twice)) == expected_tree({4: [("user", "a")] * 2, 9: [("user", "a")]})
    assert prefixes.prefix_tree(spark.createDataFrame([], schema)).collect() == []
