"""The conversation trie against a dictionary of all prefixes, on made-up turns, with containers that burst."""

import hashlib
import random
from collections import defaultdict

import pytest

from tickframe.llm import conversation_trie


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, depth == len(turns)))
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        leaves[prefix] = sum(leaves[x] for x in children[prefix]) or 1
        saved[prefix] = own + sum(saved[x] for x in children[prefix])
    ends = lambda prefix: hashlib.sha256(",".join(str(i) for i, last in sorted(members[prefix]) if last).encode()).hexdigest()
    return sorted((min(members[p])[0], len(p), min(members[p[:-1]])[0] if p else -1, len(members[p]), len(children[p]), leaves[p], saved[p], ends(p))
                  for p in members)


@pytest.mark.parametrize("container_bytes", [1 << 20, 2000, 100])
def test_nodes_equal_a_dictionary_of_prefixes(spark, container_bytes):
    rng = random.Random(6)
    said = [("system", "be kind"), ("user", "hi"), ("assistant", "héllo"), ("user", ""), ("", "hi"), ("us", "erhi")]
    conversations = {i: [said[0]] * (i % 3 > 0) + [rng.choice(said) for _ in range(rng.randint(0, 6))] for i in range(300)}
    conversations |= {i: [said[0], said[1], said[2]] for i in range(1000, 1400)} | {5000: said * 40}
    rows = [(i, None if place == 0 else place, role or None, text or None) for i, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(6)
    every = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = conversation_trie.conversation_trie(turns, every, container_bytes).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in found) == plain_nodes(conversations)


def test_ids_of_a_common_conversation_are_digested_in_order(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_IN_A_CHUNK", 7)
    every = spark.range(2, 1200)
    turns = every.selectExpr("id as conv_id", "1 as turn", "'user' as role", "'same' as text")
    top, node = sorted(conversation_trie.conversation_trie(turns, every.selectExpr("id as conv_id")).collect(), key=lambda r: r.depth)
    assert (top.n_children, node.n_convs, node.saved_tokens) == (1, 1198, 1197 * 4)
    assert node.ends_sha256 == hashlib.sha256(",".join(map(str, range(2, 1200))).encode()).hexdigest()


def test_an_empty_table_has_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.conversation_trie(empty, empty).count() == 0
