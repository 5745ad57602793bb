"""A prefix tree over conversations: which of them start with the same turns, and what sharing those turns saves.

Every turn is encoded by a digest of its role and text.  Equal conversations are
counted first, so that copies weigh nothing.  The rest is sorted and dealt to
range shards.  In each, a ternary search tree over the shard's dictionary of turns
is built by inserting medians first, which keeps it balanced; one walk through it
adds up members, leaves and savings from the ends to the root.

Only the beginnings of a shard's first and last conversation can go on in other
shards.  A shard also sees the conversation before its first and the one after
its last, so that it knows which nodes are new and which go on; then the numbers
of such boundary nodes simply add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import staged

SHARD = 200_000  # Turns in one search tree at most, but for the last conversation's.
NODES = ("key string, above string, conv_id long, above_id long, depth int, open boolean, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long")
Path = tuple[str, ...]


class SearchTree:
    """A ternary search tree: ``lower`` and ``higher`` lead to sisters of a node, ``equal`` to its children."""

    def __init__(self) -> None:
        # Node 0 is the root; it has no turn and no sisters.
        self.turn, self.parent, self.lower, self.equal, self.higher = [-1], [-1], [0], [0], [0]

    def _grow(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.lower, 0), (self.equal, 0), (self.higher, 0)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node where a sequence of turns ends."""
        at = 0
        for turn in turns:
            parent, links, link = at, self.equal, at
            while links[link]:
                at = links[link]
                if turn == self.turn[at]:
                    break
                links, link = (self.lower if turn < self.turn[at] else self.higher), at
            else:
                at = links[link] = self._grow(turn, parent)
        return at

    def walk(self) -> list[int]:
        """All nodes, every one after its parent."""
        out, waiting = [], [0]
        while waiting:
            at = waiting.pop()
            out.append(at)
            waiting += [link for link in (self.lower[at], self.equal[at], self.higher[at]) if link]
        return out


def medians_first(n: int) -> Iterator[int]:
    """0 to ``n - 1``, the middle of every range before its halves."""
    waiting = [(0, n)]
    while waiting:
        a, b = waiting.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            waiting += [(middle + 1, b), (a, middle)]


def shared(a: Path | None, b: Path | None) -> int:
    """How many turns two conversations have in common at their beginnings; -1 if there is only one."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class Conversation(NamedTuple):
    """One of different conversations, ``members`` times; ``sizes`` are its turns' bytes."""

    turns: Path
    sizes: tuple[int, ...]
    members: int
    conv_id: int


def shard_nodes(rows: list[Conversation], before: Path | None, after: Path | None) -> pd.DataFrame:
    """What a shard of sorted conversations knows of its nodes; see ``NODES``.

    ``open`` nodes may stand in other shards too: their numbers have to be added up.
    """
    code = {turn: i for i, turn in enumerate(sorted({turn for row in rows for turn in row.turns}))}
    tree, ends = SearchTree(), [0] * len(rows)
    for i in medians_first(len(rows)):
        ends[i] = tree.insert([code[turn] for turn in rows[i].turns])
    n = len(tree.turn)
    members, smallest, size, depth = [0] * n, [-1] * n, [0] * n, [0] * n
    old, edge, leaves, children, saved = [False] * n, [False] * n, [0] * n, [0] * n, [0] * n
    old[0], edge[0] = before is not None, True
    for row, end in zip(rows, ends):
        members[end], smallest[end], at = row.members, row.conv_id, end
        for bytes_ in reversed(row.sizes):
            if size[at]:
                break
            size[at], at = bytes_, tree.parent[at]
    for row, end, beside, is_first in ((rows[0], ends[0], before, True), (rows[-1], ends[-1], after, False)):
        common, at = shared(row.turns, beside), end
        for d in range(len(row.turns), -1, -1):
            edge[at], old[at] = True, old[at] or is_first and d <= common
            at = tree.parent[at]
    order, digests = tree.walk(), [sha256()] * n
    turns, keys = list(code), [""] * n
    for at in order:
        if at:
            depth[at] = depth[tree.parent[at]] + 1
            digests[at] = digests[tree.parent[at]].copy()
            digests[at].update(turns[tree.turn[at]].encode())
        keys[at] = digests[at].hexdigest()
    # The last conversation is no leaf if the next one starts with it.
    goes_on = ends[-1] if shared(rows[-1].turns, after) == len(rows[-1].turns) else -1
    has_child = [False] * n
    for at in reversed(order):
        leaves[at] += not has_child[at] and at != goes_on
        saved[at] += size[at] * (members[at] - (not old[at]))
        if at:
            up = tree.parent[at]
            has_child[up] = True
            members[up] += members[at]
            smallest[up] = min(smallest[at], smallest[up]) if smallest[up] >= 0 else smallest[at]
            leaves[up] += leaves[at]
            saved[up] += saved[at]
            children[up] += not old[at]
    return pd.DataFrame({
        "key": keys, "above": [keys[up] if at else None for at, up in enumerate(tree.parent)], "conv_id": smallest,
        "above_id": [smallest[up] for up in tree.parent], "depth": depth, "open": edge,
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def search_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of all shards; conversations arrive sorted, and those without members only show what lies beside a shard."""
    shard, before, rows, turns = None, None, [], 0
    for batch in batches:
        for number, path, sizes, members, conv_id in zip(*(batch[c].tolist() for c in ("shard", "path", "sizes", "members", "conv_id"))):
            row = Conversation(tuple(path), tuple(sizes), members, conv_id)
            changed = number != shard
            if rows and (changed or not members or turns + len(row.turns) > SHARD):
                yield shard_nodes(rows, before, None if changed else row.turns)
                before, rows, turns = rows[-1].turns, [], 0
            if changed:
                shard, before = number, None
            if members:
                rows.append(row)
                turns += len(row.turns)
            else:
                before = row.turns
    if rows:
        yield shard_nodes(rows, before, None)


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn: ``conv_id`` and ``turns``, an array of ``role, text``.

    Turns are ordered by ``turn`` (null first), equal ones by role and text.  A
    null role or text counts as empty.
    """
    row = F.struct("turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def turn_digest(turn: Column) -> Column:
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    return F.left(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), F.lit(32))


class Trie(NamedTuple):
    """``nodes``: one row per node (see ``prefix_tree``); ``ends``: by ``conv_id`` the ``key`` of the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(convs: DataFrame) -> Trie:
    """The prefix tree of conversations (``conv_id`` and ``turns``, an array of ``role, text``; more columns are ignored).

    A node stands for a beginning that at least one conversation has, from the
    root without turns.  Columns: ``key`` (a digest of the beginning),
    ``conv_id`` (the smallest that starts so), ``depth`` in turns,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` below or at the node, and ``saved_tokens``: how many bytes of
    text the nodes below and the node itself store once instead of for every
    conversation.

    Null turns count as none, a null role or text as empty.  Rows without
    ``conv_id`` are left out; rows that repeat one all count.  Without rows there
    are no nodes.  The turns of one conversation must fit into a task.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    encoded = staged(convs.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, turn_digest).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0))).alias("sizes")), "prefix-turns")
    different = encoded.groupBy("path", "sizes").agg(F.count("*").alias("members"), F.min("conv_id").alias("conv_id"))
    ranged = staged(different.repartitionByRange("path").withColumn("shard", F.spark_partition_id()), "prefix-shards")
    # One row per shard.
    order = Window.orderBy("shard")
    edges = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    beside = (edges.select("shard", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("paths"))
              .select("shard", F.explode("paths").alias("path")).where("path IS NOT NULL"))
    seen = ranged.unionByName(beside.withColumns({"sizes": F.array().cast("array<int>"), "members": F.lit(0), "conv_id": F.lit(-1)}))
    nodes = staged(seen.repartition("shard").sortWithinPartitions("shard", "path").mapInPandas(search_trees, NODES), "prefix-nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("open").groupBy("key", "above", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    parents = merged.select(F.col("key").alias("above"), F.col("conv_id").alias("_merged"))
    whole = nodes.where("NOT open").drop("open").unionByName(merged, allowMissingColumns=True).join(parents, "above", "left")
    return Trie(whole.select("key", "conv_id", "depth", F.coalesce("_merged", "above_id").alias("parent_conv_id"),
                             "n_convs", "n_children", "n_leaves", "saved_tokens"),
                encoded.select("conv_id", F.sha2(F.array_join("path", "").cast("binary"), 256).alias("key")))


def end_checksums(ends: DataFrame) -> DataFrame:
    """By ``key``, ``ends_sha256``: a checksum of the ids of all conversations that end there, in order and joined by commas.

    Ids are joined into pieces in parallel, so that the one task that has to
    hash a node's ids in order reads few rows and never holds them all.
    """
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, group in groupby(zip(batch["key"], batch["conv_id"]), lambda row: row[0]):
                ids = [i for _, i in group]
                rows += [(key, ids[i], ",".join(map(str, ids[i:i + 1000]))) for i in range(0, len(ids), 1000)]
            yield pd.DataFrame(rows, columns=["key", "first", "ids"])

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, digest = None, sha256()
        for batch in batches:
            rows = []
            for key, ids in zip(batch["key"], batch["ids"]):
                if key != last:
                    rows.append((last, digest.hexdigest()))
                    last, digest = key, sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pd.DataFrame([row for row in rows if row[0] is not None], columns=["key", "ends_sha256"])
        if last is not None:
            yield pd.DataFrame({"key": [last], "ends_sha256": [digest.hexdigest()]})

    pieces = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInPandas(joined, "key string, first long, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInPandas(hashed, "key string, ends_sha256 string")
