"""Exact search for the largest inner products, by the threshold algorithm.

Every block of vectors keeps one list per dimension, sorted by that component.
A query reads all lists from its better end, in growing steps, and scores each
vector it meets.  The components at the present depth bound the score of every
vector not met yet; once the bound is below the query's worst result so far,
the rest of the block cannot matter.  Components are whole numbers, so scores
are exact.

Queries are broadcast in batches of a fixed size; each batch passes over the
table once, and a task keeps its best results from block to block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
FIRST_DEPTH = 8


def whole_components(vector: str, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: str) -> Column:
    """Not null, not empty, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


class Best:
    """The best ``k`` results of one query so far, best first; ties go to smaller ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if self.full:
            good = scores >= self.scores[-1]
            scores, ids = scores[good], ids[good]
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]

    @property
    def full(self) -> bool:
        return len(self.ids) == self.k


def search_block(ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, query_id: int, query: np.ndarray, best: Best) -> None:
    """Run one query over one block; ``lists[:, d]`` orders the block by component ``d``, largest first."""
    n, dims = len(ids), np.flatnonzero(query)
    ends = np.where(query[dims] > 0, 1, -1)
    met, depth = np.zeros(n, bool), 0
    while True:
        deeper = min(n, max(FIRST_DEPTH, 4 * depth)) if len(dims) else n
        if len(dims) and deeper < n:
            # Row r of a list is read from the top for positive weights, from the bottom for negative ones.
            rows = np.arange(depth, deeper)[:, None]
            new = np.unique(lists[np.where(ends > 0, rows, n - 1 - rows), dims])
            new = new[~met[new]]
        else:
            new = np.flatnonzero(~met)
        met[new] = True
        new = new[ids[new] != query_id]
        best.add(vectors[new] @ query, ids[new])
        depth = deeper
        if depth >= n:
            return
        last = lists[np.where(ends > 0, depth - 1, n - depth), dims]
        if best.full and best.scores[-1] > (vectors[last, dims] * query[dims]).sum():
            return


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.iloc[at:at + BLOCK]
            yield part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy())


def searcher(sent: Broadcast, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that finds the best results of the queries ``sent`` among one task's vectors."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(k) for _ in sent.value]
        for ids, values in blocks(batches):
            lists = np.argsort(-values, axis=0, kind="stable")
            for (query_id, query), kept in zip(sent.value, best):
                search_block(ids, values, lists, query_id, query, kept)
        yield pd.DataFrame({"query_id": np.repeat([i for i, _ in sent.value], [len(kept.ids) for kept in best]),
                            "vec_id": np.concatenate([kept.ids for kept in best]), "score": np.concatenate([kept.scores for kept in best])})

    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, batch: int = 4096) -> DataFrame:
    """The ``k`` largest inner products of every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector``, a list of whole
    numbers (long) without nulls; products must fit in a long.  A query is not
    compared with its own id nor with vectors of another length.  Ties go to
    the smaller id; with fewer candidates than ``k`` all are returned.  Repeated
    rows are candidates each.
    """
    spark = vectors.sparkSession
    found = [spark.createDataFrame([], "query_id long, vec_id long, score long")]
    # Batches of one length each, so that every query fits every vector it is sent to.
    batches = max(1, -(-queries.count() // batch))
    numbered = queries.select("vec_id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(batches)).alias("batch"))
    for length, number in sorted(numbered.select("length", "batch").distinct().collect()):
        asked = numbered.where((F.col("length") == length) & (F.col("batch") == number)).toPandas()
        sent = spark.sparkContext.broadcast([(int(i), np.array(v, np.int64)) for i, v in zip(asked["vec_id"], asked["vector"])])
        found.append(vectors.where(F.size("vector") == length).select("vec_id", "vector")
                     .mapInPandas(searcher(sent, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
