"""A Merkle tree over documents, with a proof for each of them.

A document's leaf is a digest of its fields.  The documents of a language are
ordered by id, and every 8 neighbouring digests are hashed into their parent,
level by level, until one is left for the language; the languages' digests are
hashed into one root in the same way.  A proof holds the digests beside the way
from a leaf to the root, so that one document can be verified without the others.

The tree is built by time-forward processing.  A node's label is its level and
place, and digests travel as messages in a priority queue ordered by the label of
the node they are for, so that each node finds all its children's digests at the
head of the queue.  A second sweep in reverse order carries proofs from parents
down to their children.  Up to 4,096 neighbouring leaves make a block, which one
queue in memory handles; between blocks Spark's sorted shuffle is the queue, and
the digests of whole blocks are the leaves of the next tier.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import running_start, staged

RUN = 8  # So many neighbouring nodes share a parent.
LEVELS = 4  # A block is a subtree of so many levels.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left:string,right:string>>"
MISSING_TREE = "0"  # Names of languages start with 1, so that a missing one comes first.


def leaf_digest(*fields: str | Column) -> Column:
    """The digest of a document's fields: each its length in bytes, a colon and its value, or ``-`` if null."""
    def encoded(field: str | Column) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[encoded(field) for field in fields or FIELDS]).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; an unchanged document gives the manifest's root."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def raised(digests: list[str], levels: int) -> tuple[dict[tuple[int, int], str], dict[tuple[int, int], list[str]]]:
    """The digests of all nodes above some leaves, and each node's children's digests, both by label ``(level, place)``."""
    nodes, children = {(0, i): digest for i, digest in enumerate(digests)}, {}
    queue = [((1, i // RUN), i, digest) for i, digest in enumerate(digests)] if levels else []
    while queue:
        label = queue[0][0]
        run = []
        while queue and queue[0][0] == label:
            run.append(heapq.heappop(queue)[2])
        level, place = label
        children[label] = run
        nodes[label] = sha256("".join(run).encode()).hexdigest()
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // RUN), place, nodes[label]))
    return nodes, children


def proofs(digests: list[str], levels: int, above: list[dict[str, str]]) -> list[list[dict[str, str]]]:
    """The proof of every leaf, given the proof of the top node: each node passes its own on to its children."""
    children, found = raised(digests, levels)[1], [above] * len(digests)
    queue = [((-levels, 0), above)] if levels else []
    while queue:
        (level, place), proof = heapq.heappop(queue)
        run = children[-level, -place]
        for i in range(len(run)):
            below = [{"left": "".join(run[:i]), "right": "".join(run[i + 1:])}, *proof]
            child = -place * RUN + i
            if level == -1:
                found[child] = below
            else:
                heapq.heappush(queue, ((level + 1, -child), below))
    return found


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each block as one frame; rows arrive sorted by tree, block and place."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        groups = [group for _, group in batch.groupby(["tree", "block"], sort=False)]
        for group in groups:
            if kept and tuple(kept[0][["tree", "block"]].iloc[0]) != tuple(group[["tree", "block"]].iloc[0]):
                yield pd.concat(kept, ignore_index=True)
                kept = []
            kept.append(group)
    if kept:
        yield pd.concat(kept, ignore_index=True)


def in_blocks(df: DataFrame) -> DataFrame:
    """All rows of a block in one task, in order."""
    return df.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def tier(nodes: DataFrame, name: str) -> DataFrame:
    """Nodes with their block; ``levels`` is how many levels are left above them, of which the block takes ``LEVELS`` at most."""
    return staged(nodes.withColumn("block", F.floor(F.col("place") / RUN ** LEVELS)), name)


def raise_blocks(nodes: DataFrame) -> DataFrame:
    """One node for each block: its digest after the block's levels."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in blocks(batches):
            left = int(rows["levels"].iat[0])
            height = min(left, LEVELS)
            top = raised(rows["digest"].tolist(), height)[0][height, 0]
            yield pd.DataFrame({"tree": rows["tree"][:1], "place": rows["block"][:1], "digest": [top], "levels": [left - height]})

    return in_blocks(nodes.select("tree", "block", "place", "digest", "levels")).mapInPandas(
        hashed, "tree string, place long, digest string, levels int")


def lower_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their ``proof``; ``above`` has that of each block: ``tree``, ``block``, ``proof``."""
    def passed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in blocks(batches):
            proof = [dict(left=x["left"], right=x["right"]) for x in rows["proof"].dropna().iat[0]]
            # The block's proof came as a row of its own, before the first node.
            rows = rows[rows["proof"].isna()]
            height = min(int(rows["levels"].iat[0]), LEVELS)
            yield rows.assign(proof=proofs(rows["digest"].tolist(), height, proof))

    schema = nodes.withColumn("proof", F.lit(None).cast(PROOF)).schema
    above = above.withColumns({"place": F.lit(-1), "levels": F.lit(0)})
    return in_blocks(nodes.unionByName(above, allowMissingColumns=True)).mapInPandas(passed, schema)


def tree_proofs(leaves: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Hash every tree of ``leaves`` (``tree``, ``place`` from 0 without gaps, ``digest`` and more columns).

    Returns the trees' top nodes (``tree``, ``digest``), and a function of the
    proofs above them that gives the leaves' whole proofs.
    """
    sizes = leaves.groupBy("tree").agg(F.max("place").alias("last"))
    # Without rounding: how often the last place must be divided by the length of a run until it is 0.
    levels = F.when(F.col("last") > 0, F.ceil(F.length(F.bin("last")) / 3)).otherwise(0).cast("int")
    tiers = [tier(leaves.join(sizes.select("tree", levels.alias("levels")), "tree"), "manifest-leaves")]
    most = tiers[0].agg(F.max("levels")).first()[0] or 0
    for _ in range(0, max(most, 1), LEVELS):
        tiers.append(tier(raise_blocks(tiers[-1]), "manifest-tier"))
    tops = tiers.pop()

    def prove(above: DataFrame) -> DataFrame:
        for nodes in reversed(tiers):
            found = lower_proofs(nodes, above)
            above = found.select("tree", F.col("place").alias("block"), "proof")
        return found

    return tops.select("tree", "digest"), prove


def build_manifest(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root`` and ``proof``.

    ``docs`` has the columns of ``FIELDS``; others are ignored.  ``proof`` lists, from the leaf up,
    the digests to the left and to the right of the way to the root, joined as text.
    Null fields have leaves of their own.  A language's documents are ordered by id (null first),
    those of the same id by leaf; equal rows get equal leaves and each its own proof.  An empty
    table gives an empty manifest.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("1"), "lang"), F.lit(MISSING_TREE)).alias("tree"), "doc_id", leaf_digest().alias("digest"))
    # Ranges of ids cut a large language into many runs, whose rows are numbered apart from each other.
    leaves = staged(leaves.repartitionByRange("tree", "doc_id", "digest").withColumn("run", F.spark_partition_id())
                    .withColumn("one", F.lit(1)), "manifest-digests")
    placed = running_start(leaves, "tree", ["run"], ["doc_id", "digest"], "one", "place").drop("run", "one")
    # As text, since pandas would turn whole numbers with nulls among them into inexact ones.
    subroots, prove = tree_proofs(placed.withColumn("doc_id", F.col("doc_id").cast("string")))
    runs = staged(subroots.repartitionByRange("tree").withColumn("run", F.spark_partition_id())
                  .select(F.lit("all").alias("tree"), F.col("tree").alias("lang"), "digest", "run", F.lit(1).alias("one")), "manifest-subroots")
    roots, prove_subroots = tree_proofs(running_start(runs, "tree", ["run"], ["lang"], "one", "place").drop("run", "one"))
    whole = roots.select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(PROOF).alias("proof"))
    above = staged(prove_subroots(whole), "manifest-subroot-proofs")
    found = prove(above.select(F.col("lang").alias("tree"), F.lit(0).cast("long").alias("block"), "proof"))
    # There is one root.
    names = above.withColumnRenamed("digest", "subroot").join(F.broadcast(roots.withColumnRenamed("digest", "root")), "tree")
    return found.join(names.select(F.col("lang").alias("tree"), "subroot", "root"), "tree").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof")
