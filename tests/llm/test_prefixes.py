"""The prefix tree against a dictionary of all beginnings; the chat turns are made up for the tests."""

import random
from hashlib import sha256

import pytest

from cardlake.llm import prefixes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def plain(rows):
    """By beginning: smallest id, depth, parent's smallest id, members, children, leaves, savings; and the ids that end there."""
    members, ends = {}, {}
    for conv_id, turns, _ in rows:
        path = tuple((t[0] or "", t[1] or "") for t in turns or [])
        for n in range(len(path) + 1):
            members.setdefault(path[:n], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        out.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(p[:-1] == path for p in members if p),
                    sum(p not in inner for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest() if path in ends else None))
    return sorted(out, key=str)


def found(tree):
    joined = tree.nodes.join(prefixes.end_checksums(tree.ends), "key", "left")
    return sorted((tuple(r)[1:] for r in joined.collect()), key=str)


@pytest.fixture()
def many_shards(spark):
    """Every range keeps a task of its own, so that most nodes stand in several shards."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_equals_a_dictionary_of_beginnings(spark, many_shards):
    rng = random.Random(4)
    turns = [("user", "hi"), ("user", ""), (None, "é"), ("assistant", "hi"), ("assistant", None)]
    rows = [(i, [rng.choice(turns) for _ in range(rng.randrange(6))], "x") for i in range(300)]
    rows += [(1000, None, "x"), (1001, [], None), (1002, turns * 8, "x"), (1003, turns * 8, "x"), (5, rows[5][1], "x")]
    assert found(prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA))) == plain(rows)


@pytest.mark.parametrize("rows", [[], [(3, [("user", "a")], "x")], [(3, None, "x"), (2, [], "x")]])
def test_small_tables(spark, rows):
    assert found(prefixes.prefix_tree(spark.createDataFrame(rows + [(None, [("user", "b")], "x")], SCHEMA))) == plain(rows)


def test_turns_become_conversations(spark):
    rows = [(1, 1, "assistant", "b"), (1, None, "user", None), (1, 0, None, "a"), (2, 0, "user", "c"), (2, 0, "assistant", "d")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefixes.conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("user", ""), ("", "a"), ("assistant", "b")], 2: [("assistant", "d"), ("user", "c")]}


def test_checksum_of_many_ids(spark):
    ends = spark.range(25_000).selectExpr("id AS conv_id", "IF(id < 24000, 'a', CAST(id AS string)) AS key").repartition(4)
    got = {r.key: r.ends_sha256 for r in prefixes.end_checksums(ends).collect()}
    assert len(got) == 1001 and got["a"] == sha256(",".join(map(str, range(24_000))).encode()).hexdigest() and got["24001"] == sha256(b"24001").hexdigest()


def test_medians_come_first():
    order = list(prefixes.medians_first(15))
    assert sorted(order) == list(range(15)) and order[0] == 7 and set(order[1:2]) == {3}
    tree = prefixes.SearchTree()
    for i in prefixes.medians_first(1023):
        tree.insert([i])
    deepest, waiting = 0, [(tree.equal[0], 1)]
    while waiting:
        at, depth = waiting.pop()
        deepest = max(deepest, depth)
        waiting += [(link, depth + 1) for link in (tree.lower[at], tree.higher[at]) if link]
    assert deepest == 10
