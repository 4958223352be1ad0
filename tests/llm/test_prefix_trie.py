"""The prefix trie against a brute-force version, on chat turns made up for the test."""

import hashlib
import random
from collections import defaultdict

from quarterdeck.llm.prefix_trie import conversation_paths, prefix_trie


def brute(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[turns[:k]].append(conv)
            if k:
                children[turns[: k - 1]].add(turns[:k])
        ends[turns].append(conv)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        above = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), above, len(members[node]), len(below), leaves[node], saved[node], digest))
    return rows


def trie(spark, conversations, extra=()):
    rows = [(c, k or None, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in extra], "conv_id long") if extra else None
    return prefix_trie(conversation_paths(turns, ids))


def test_trie_matches_brute_force(spark):
    rng = random.Random(8)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hi", "é", "", "more " * 9]))
    conversations = {c: tuple(say() for _ in range(rng.randint(1, 5))) for c in range(-50, 400)}
    hot = (("user", "same"), ("assistant", "answer"))  # a third of all conversations, over many partitions
    conversations |= {c: hot for c in range(1000, 1250)} | {2000: hot + (("user", "x"),) * 700, 2001: ()}
    got = trie(spark, conversations, extra=[2001, 5])
    assert {tuple(r) for r in got.collect()} == brute(conversations)
    assert got.count() == len(brute(conversations))


def test_role_and_text_do_not_run_together(spark):
    assert trie(spark, {1: (("ab", "c"),), 2: (("a", "bc"),)}).count() == 3


def test_no_conversations_and_only_empty_ones(spark):
    assert trie(spark, {}).count() == 0
    assert {tuple(r) for r in trie(spark, {}, extra=[4, 9]).collect()} == brute({4: (), 9: ()})
