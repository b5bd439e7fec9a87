"""The trie of conversations against one built from lists in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from basketlens.llm.prefix_trie import COLUMNS, prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int, n_convs string"


def plain_trie(conversations: dict[int, list]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        parts = [below[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + own)
    rows = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *below[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(params=[3, 10_000])
def batch_size(spark, request):
    """Small batches make many blocks, so that nodes cross their borders."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_equals_a_trie_in_memory(spark, batch_size):
    # Chat turns made up for this test, with many copies and common beginnings
    rng = random.Random(3)
    kinds = [("user", "hello"), ("assistant", "é"), ("user", ""), ("", "hello"), ("user", "a longer turn")]
    conversations = {c * 7 - 50: [kinds[min(rng.randrange(9), 4)] for _ in range(rng.choice([0, 1, 2, 2, 5, 9]))] for c in range(60)}
    conversations |= {1000 + c: [kinds[0]] * 4 for c in range(30)}
    rows = [(c, i, *turn, 1, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    trie = prefix_trie(spark, spark.createDataFrame(rows, SCHEMA), ids)
    assert trie.columns == COLUMNS
    assert sorted(map(tuple, trie.collect()), key=str) == plain_trie(conversations)


def test_nulls_repeated_rows_and_missing_ids(spark):
    rows = [(1, None, None, "b", 0, ""), (1, 0, "user", None, 0, ""), (2, 5, "", "b", 0, ""), (2, 6, "user", "", 0, ""),
            (2, 6, "user", "", 0, ""), (None, 0, "user", "left out", 0, "")]
    found = sorted(map(tuple, prefix_trie(spark, spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == plain_trie({1: [("", "b"), ("user", "")], 2: [("", "b"), ("user", ""), ("user", "")]})


def test_no_conversation(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(spark, empty).columns == COLUMNS
    assert prefix_trie(spark, empty).count() == 0
