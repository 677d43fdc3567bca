"""The prefix tree against one that lists every beginning of every conversation. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Row

from nodal.llm import prefix_tree
from nodal.llm.parentheses import BalancedParentheses

SCHEMA = "conv_id bigint, turns array<struct<role string, text string>>"


def plain_tree(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return sorted(
        (ids[0], len(n), members[n[:-1]][0] if n else -1, len(ids), children[n], leaves[n], saved[n], digest(ends[n])) for n, ids in members.items()
    )


def made_up(seed, n, depth=7):
    rng = random.Random(seed)
    turns = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "größer"), ("user", "a" * 50), ("system", "be kind")]
    made = {}
    for conv_id in rng.sample(range(10 * n), n):
        old = made[rng.choice(list(made))] if made and rng.random() < 0.8 else ()
        made[conv_id] = old[: rng.randint(0, len(old))] + tuple(rng.choice(turns) for _ in range(rng.randint(0, depth)))
    return made


def found_tree(spark, conversations, *sizes):
    rows = [(c, [Row(role=r, text=t) for r, t in turns]) for c, turns in conversations.items()]
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), *sizes).collect()
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found)


@pytest.mark.parametrize("sizes", [(), (12, 8)])
def test_tree_equals_listing_all_beginnings(spark, sizes):
    conversations = made_up(1, 1500)
    copied = conversations[min(conversations)]
    conversations |= {-i: copied for i in range(1, 300)}
    assert found_tree(spark, conversations, *sizes) == plain_tree(conversations)


def test_small_and_deep_trees(spark):
    deep = tuple(("user", str(i)) for i in range(3000))
    for conversations in ({}, {5: ()}, {5: (), 3: ()}, {7: (("user", "a"),)}, {1: deep, 2: deep[:2000], 3: deep[:1] + deep}):
        assert found_tree(spark, conversations) == plain_tree(conversations)


def test_ids_of_one_node_are_digested_in_pieces(spark):
    rows = [(i, bytearray(b"x" * 16)) for i in range(1000)] + [(2000, bytearray())]
    paths = spark.createDataFrame(rows, "conv_id bigint, path binary").repartition(5)
    found = {bytes(r["node"]): r["ends_sha256"] for r in prefix_tree.conversations_ending(paths, piece=7).collect()}
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert found == {b"x" * 16: digest(range(1000)), b"": digest([2000])}


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 1, "a", None), (1, 1, "a", None), (None, 1, "a", "lost"), (2, 1, "z", "z")]
    found = prefix_tree.gather_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()} == {
        1: [("", "first"), ("a", ""), ("a", ""), ("b", "x")],
        2: [("z", "z")],
    }


def test_closing_parentheses():
    rng = random.Random(4)
    for length in (1, 2, 31, 32, 33, 500, 5000):
        signs, left, deep = [], length, 0
        while left or deep:
            opens = left and (not deep or rng.random() < rng.choice([0.5, 0.9]))
            signs.append(1 if opens else -1)
            left, deep = left - bool(opens), deep + signs[-1]
        stack, closings = [], {}
        for at, sign in enumerate(signs):
            if sign > 0:
                stack.append(at)
            else:
                closings[stack.pop()] = at
        assert BalancedParentheses(np.array(signs, np.int8)).closings().tolist() == [closings[k] for k in sorted(closings)]
