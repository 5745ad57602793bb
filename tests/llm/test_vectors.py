"""Vector searches against comparing everything with everything."""

import numpy as np
import pytest

from cardlake.llm import neighbours, topk


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 12))
    x = centres[rng.integers(0, 20, 3000)] + 0.3 * rng.normal(size=(3000, 12))
    x[100:600] = x[100]  # One vector that comes again and again: its ties are ranked by id.
    return x


def frame(spark, x, kind):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], f"vec_id long, vector array<{kind}>").repartition(4)


def exact(x, i, k):
    scores = x @ x[i]
    others = np.flatnonzero(np.arange(len(x)) != i)
    return others[np.lexsort((others, -scores[others]))][:k]


def test_near_neighbours_reach_the_calibrated_recall(spark, vectors):
    df = frame(spark, vectors, "double")
    rows = neighbours.near_neighbours(df, df.where("vec_id % 20 = 0"), k=20, recall=0.95, sample=1000).orderBy("query_id", "rank").collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), abs=1e-9)
    hits = [len(set(found[i]) & set(exact(vectors, i, 20))) / 20 for i in range(0, 3000, 20)]
    assert len(found) == 150 and all(len(v) == 20 for v in found.values()) and np.mean(hits) > 0.9
    ties = [(a, b) for a, b in zip(rows, rows[1:]) if a.query_id == b.query_id and a.score == b.score]
    assert ties and all(a.vec_id < b.vec_id for a, b in ties)


def test_top_products_are_exact(spark, vectors):
    x = np.floor(vectors * 16).astype(int)
    df = frame(spark, x, "bigint")
    rows = topk.largest_products(df, df.where("vec_id % 50 = 0"), k=5, batch=17).orderBy("query_id", "rank").collect()
    expected = [(i, r, int(j), int(x[i] @ x[j])) for i in range(0, 3000, 50) for r, j in enumerate(exact(x, i, 5), 1)]
    assert [tuple(r) for r in rows] == expected


def test_small_clusters_still_give_every_query_its_neighbours(spark):
    rng = np.random.default_rng(2)
    tight = np.repeat(10 * rng.normal(size=(200, 12)), 30, axis=0) + 0.01 * rng.normal(size=(6000, 12))
    df = frame(spark, np.vstack([tight, 100 * rng.normal(size=(30, 12))]), "double")
    found = neighbours.near_neighbours(df, df.where("vec_id % 20 = 0"), k=20).groupBy("query_id").count()
    assert [tuple(r) for r in found.groupBy("count").count().collect()] == [(20, 302)]


def test_few_or_no_vectors(spark):
    small = frame(spark, np.array([[1, 2], [0, 0], [3, -1]]), "bigint")
    assert [(r.query_id, r.vec_id, r.score) for r in topk.largest_products(small, small.where("vec_id = 0"), k=5).collect()] == [(0, 2, 1), (0, 1, 0)]
    assert neighbours.near_neighbours(small, small.where("vec_id = 0"), k=5).count() == 2
    empty = small.where("false")
    assert topk.largest_products(empty, empty).count() == 0 and neighbours.near_neighbours(empty, empty).count() == 0


def test_unusable_vectors(spark):
    df = spark.createDataFrame([([1.0],), (None,), ([],), ([float("nan")],), ([float("inf"), 1.0],), ([None, 1.0],), ([0.0],)], "v array<double>")
    assert [r[0] for r in df.select(topk.usable("v")).collect()] == [True, False, False, False, False, False, True]
