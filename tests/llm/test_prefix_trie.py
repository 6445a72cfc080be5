"""The prefix trie against one built in plain Python, over chat turns made up for the test."""

import collections
import hashlib
import random

import pytest

from shoplens.llm import prefix_trie as trie
from shoplens.llm.prefix_trie import SpillingQueue, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def _brute_force(sequences):
    members = collections.defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    ends = {node: ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(node)) for node, convs in members.items()}
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest())
        for node, convs in members.items()
    )


def _sequences():
    """Chains that grow turn by turn, copies, branches, one long conversation twice, and some of their own."""
    pick = random.Random(3)
    chain = tuple(("user" if i % 2 else "assistant", f"said {i} é") for i in range(40))
    found = {i: chain[: i + 1] for i in range(40)} | {i: chain[:3] for i in range(40, 60)}
    found |= {i: (*chain[: pick.randrange(6)], *((("user", "xyz"[pick.randrange(3)] * pick.randrange(4)),) * pick.randrange(4))) for i in range(60, 160)}
    long = tuple(("user", f"long {i}") for i in range(90))
    return found | {-7: long, 900: long, 901: long[:50] + (("", ""),), 902: ()}


def _rows(sequences):
    return [(conv, i if i else None, role or None, text or None, "other") for conv, turns in sequences.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shards", [256, 4, 1])
def test_equals_a_trie_built_in_python(spark, monkeypatch, shards):
    monkeypatch.setattr(trie, "SLICE", 20)
    sequences = _sequences()
    turns = spark.createDataFrame(_rows(sequences) + [(None, 1, "user", "no conversation", "other")], TURNS)
    ids = spark.createDataFrame([(902,), (5,), (None,), *((conv,) for conv, turns in sequences.items() if not turns)], "conv_id long")
    got = sorted(tuple(-1 if v is None else v for v in row) for row in prefix_trie(turns, ids, shards).collect())
    assert got == _brute_force(sequences)


def test_without_conversations_there_is_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_rows_that_tie_on_their_turn_are_turns_of_their_own(spark):
    nodes = prefix_trie(spark.createDataFrame([(1, 0, "user", "a", ""), (1, 0, "user", "b", ""), (1, 0, "user", "b", "")], TURNS))
    assert sorted(r["depth"] for r in nodes.collect()) == [0, 1, 2, 3]


def test_queue_returns_items_in_order_though_it_spills():
    items = [((random.Random(i).randrange(50), i), i) for i in range(300)]
    with SpillingQueue(limit=16) as queue:
        for item in items[:200]:
            queue.push(item)
        early = list(queue.upto((20, 999)))
        for item in items[200:]:
            queue.push(item)
        late = list(queue.upto((99, 0)))
    assert early == sorted(i for i in items[:200] if i[0] <= (20, 999))
    assert late == sorted(set(items) - set(early))
