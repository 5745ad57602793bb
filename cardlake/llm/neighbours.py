"""Approximate search for the largest inner products, with a tree of k-means centres.

A sample of the vectors is split by k-means, each part again, down to small
leaves; then every vector is placed in a leaf.  A query walks the tree with a
priority queue, nearest centre first, which orders the leaves by promise.  How
many leaves a query visits is calibrated: for some queries the true neighbours
are found by comparing them with all vectors, and visits widen until enough of
those neighbours lie in the leaves visited.

An inner product is largest where a distance is smallest once each vector has
one more component that brings all to the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import staged

CELL = 8192  # About so many vectors, and so many queries, meet in one task.


class Node(NamedTuple):
    """``centres`` of the children; ``children`` are nodes, or leaf numbers."""

    centres: np.ndarray
    children: list


class Tree(NamedTuple):
    root: Node
    leaves: int
    radius: float  # The length that the extra component brings vectors to.

    def placed(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector: down the tree, always to the nearest centre."""
        out = np.zeros(len(vectors), np.int32)
        waiting = [(self.root, np.arange(len(vectors)), lengthened(vectors, self.radius))]
        while waiting:
            node, rows, x = waiting.pop()
            if not isinstance(node, Node):
                out[rows] = node
                continue
            near = nearest(x, node.centres)
            waiting += [(child, rows[near == i], x[near == i]) for i, child in enumerate(node.children) if (near == i).any()]
        return out

    def visits(self, query: np.ndarray, leaves: int, held: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``leaves`` leaves for a query, most promising first; more if they hold fewer than ``least`` vectors.

        ``held`` gives the number of vectors in each leaf.
        """
        x, out, order, met = np.append(query, 0.0), [], 0, 0
        queue: list[tuple[float, int, Node | int]] = [(0.0, 0, self.root)]
        while queue and (len(out) < leaves or met < least):
            _, _, node = heapq.heappop(queue)
            if not isinstance(node, Node):
                out.append(node)
                met += held.get(node, 0) if held else 0
                continue
            for distance, child in zip(((node.centres - x) ** 2).sum(1).tolist(), node.children):
                order += 1
                heapq.heappush(queue, (distance, order, child))
        return out


def lengthened(vectors: np.ndarray, radius: float) -> np.ndarray:
    return np.column_stack([vectors, np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(1), 0))])


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * x @ centres.T).argmin(1)


def grow(sample: np.ndarray, radius: float, branches: int, leaf: int, seed: int) -> Tree:
    """Split a sample by k-means into ``branches``, again and again, until parts have at most ``leaf`` vectors."""
    random, leaves = np.random.default_rng(seed), 0

    def split(x: np.ndarray) -> Node | int:
        nonlocal leaves
        if len(x) > leaf:
            centres = x[random.choice(len(x), branches, replace=False)]
            for _ in range(8):
                near = nearest(x, centres)
                centres = np.stack([x[near == i].mean(0) if (near == i).any() else centres[i] for i in range(branches)])
            near = nearest(x, centres)
            used = np.unique(near)
            if len(used) > 1:
                return Node(centres[used], [split(x[near == i]) for i in used])
        leaves += 1
        return leaves - 1

    root = split(lengthened(sample, radius))
    if not isinstance(root, Node):
        root = Node(np.zeros((1, sample.shape[1] + 1)), [root])
    return Tree(root, leaves, radius)


def products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision, added in the order of components, so that equal vectors score equally."""
    out = np.zeros(len(vectors))
    for d, weight in enumerate(query):
        out += weight * vectors[:, d]
    return out


def best(query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` of some vectors for a query; ``rough`` are their products up to rounding."""
    other = np.flatnonzero(ids != query_id)
    if len(other) > k:
        least = np.partition(rough[other], len(other) - k)[len(other) - k]
        other = other[rough[other] >= least - 1e-9 * (1 + abs(least))]
    scores = products(query, vectors[other])
    order = np.lexsort((ids[other], -scores))[:k]
    return pd.DataFrame({"query_id": query_id, "vec_id": ids[other][order], "score": scores[order]})


FOUND = "query_id long, vec_id long, score double"


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def array_of(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def true_neighbours(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The exact result for a few queries, each compared with every vector."""
    sent = vectors.sparkSession.sparkContext.broadcast((queries["vec_id"].to_numpy(), array_of(queries["vector"])))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, asked = sent.value
        for batch in batches:
            if len(batch):
                x, at = array_of(batch["vector"]), batch["vec_id"].to_numpy()
                yield pd.concat([best(i, q, at, x, rough, k) for i, q, rough in zip(ids, asked, asked @ x.T)])

    return ranked(vectors.select("vec_id", "vector").mapInPandas(compare, FOUND), k)


def calibrated_visits(tree: Tree, vectors: DataFrame, queries: pd.DataFrame, k: int, recall: float) -> int:
    """How many leaves to visit so that on average ``recall`` of the true neighbours are met."""
    true = true_neighbours(vectors, queries, k).join(vectors, "vec_id").select("query_id", "vector").toPandas()
    if not len(true):
        return 1
    orders = {i: np.argsort(tree.visits(q, tree.leaves)) for i, q in zip(queries["vec_id"], array_of(queries["vector"]))}
    turns = np.array([orders[i][leaf] for i, leaf in zip(true["query_id"], tree.placed(array_of(true["vector"])))])
    visits = 1
    while (turns < visits).mean() < recall:
        visits += 1
    return visits


def search_cell(held: pd.DataFrame, asking: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best results among the vectors of a cell for the queries that visit some of its leaves."""
    out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if len(held) and len(asking):
        held = held.sort_values("leaf", kind="stable")
        ids, x, leaf = held["vec_id"].to_numpy(), array_of(held["vector"]), held["leaf"].to_numpy()
        q = array_of(asking["vector"])
        rows, leaves = np.repeat(np.arange(len(asking)), asking["leaves"].map(len)), np.concatenate(asking["leaves"].to_numpy())
        rough = {}
        for n in np.unique(leaf):
            a, b, askers = *np.searchsorted(leaf, [n, n + 1]), rows[leaves == n]
            for row, scores in zip(askers.tolist(), q[askers] @ x[a:b].T):
                rough.setdefault(row, []).append((a, b, scores))
        for row, parts in rough.items():
            at = np.concatenate([np.arange(a, b) for a, b, _ in parts])
            out.append(best(asking["vec_id"].iat[row], q[row], ids[at], x[at], np.concatenate([s for *_, s in parts]), k))
    return pd.concat(out).astype({"query_id": "int64", "vec_id": "int64"})


def near_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, sample: int = 50_000,
                    calibration: int = 200, branches: int = 8, leaf: int = 128, seed: int = 5) -> DataFrame:
    """About the ``k`` largest inner products of every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector``, a list of finite
    numbers, all of one length.  The tree grows from at most ``sample`` vectors
    and visits are calibrated on at most ``calibration`` queries; every vector is
    indexed.  A query is not compared with its own id.  Scores are exact; ties go
    to the smaller id.  Without vectors or queries the result is empty.
    """
    spark = vectors.sparkSession

    def some(df: DataFrame, n: int) -> pd.DataFrame:
        return df.select("vec_id", "vector").orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(n).toPandas()

    seen, tried = some(vectors, sample), some(queries, calibration)
    if not len(seen) or not len(tried):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    radius = vectors.select(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))).first()[0] ** 0.5
    tree = grow(array_of(seen["vector"]), radius, branches, leaf, seed)
    visits = calibrated_visits(tree, vectors, tried, k, recall)
    sent = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=sent.value.placed(array_of(batch["vector"])))

    index = staged(vectors.select("vec_id", F.col("vector").cast("array<double>")).mapInPandas(
        place, "vec_id long, vector array<double>, leaf int"), "neighbour-index")
    # Neighbouring leaves share a cell; a cell with too many vectors is cut into parts by hash.
    sizes = index.groupBy("leaf").count().orderBy("leaf").toPandas()
    sizes["cell"] = (sizes["count"].cumsum() - sizes["count"]) // CELL
    cell_of, held_in = (dict(zip(sizes["leaf"].tolist(), sizes[c].tolist())) for c in ("cell", "count"))
    cells = spark.createDataFrame(sizes[["leaf", "cell"]].astype({"leaf": "int32"})).join(
        spark.createDataFrame((sizes.groupby("cell")["count"].sum() // (2 * CELL) + 1).rename("parts").reset_index()), "cell")

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, vector in zip(batch["vec_id"], batch["vector"]):
                leaves: dict[int, list[int]] = {}
                # One more than k, since a query may meet itself.
                for n in sent.value.visits(np.asarray(vector, float), visits, held_in, k + 1):
                    if n in cell_of:
                        leaves.setdefault(cell_of[n], []).append(n)
                rows += [(vec_id, vector, cell, found) for cell, found in leaves.items()]
            yield pd.DataFrame(rows, columns=["vec_id", "vector", "cell", "leaves"])

    asking = staged(queries.select("vec_id", F.col("vector").cast("array<double>")).mapInPandas(
        route, "vec_id long, vector array<double>, cell long, leaves array<int>"), "neighbour-queries")
    turns = asking.groupBy("cell").agg(F.ceil(F.count("*") / CELL).cast("int").alias("turns"))
    held = (index.join(F.broadcast(cells), "leaf").join(turns, "cell")
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
            .select("cell", "part", "turn", "vec_id", "vector", "leaf"))
    asked = (asking.join(turns, "cell").join(F.broadcast(cells.select("cell", "parts").distinct()), "cell")
             .withColumn("turn", F.pmod(F.xxhash64("vec_id"), "turns").cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("cell", F.col("part").cast("long").alias("part"), "turn", "vec_id", "vector", "leaves"))
    keys = ["cell", "part", "turn"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(lambda a, b: search_cell(a, b, k), FOUND)
    return ranked(found, k)
