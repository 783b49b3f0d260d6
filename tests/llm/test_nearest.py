"""Approximate neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from gatewatch.llm import nearest
from gatewatch.llm.nearest import fitted_forest, nearest_neighbors

SCHEMA = "vec_id long, embedding array<float>, rank int, tree int"


def brute(rows, k):
    rows = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in dict(rows).items()]
    matrix = np.array([v for _, v in rows])
    ids = np.array([i for i, _ in rows])
    out = {}
    for i, v in rows:
        if i % 10 == 0:
            distance = np.sqrt(((matrix - v) ** 2).sum(axis=1))
            order = [j for j in np.lexsort((ids, distance)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(distance[j])) for j in order]
    return out


def by_query(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r["rank"]
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).round(3).tolist()) for i in range(3000)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    found = by_query(nearest_neighbors(table, F.col("vec_id") % 10 == 0, leaf_rows=64))
    truth = brute(rows, 10)
    assert found.keys() == truth.keys()
    hits = sum(len(set(found[q]) & set(truth[q])) for q in truth)
    assert hits >= 0.9 * 10 * len(truth)


def test_odd_vectors_copies_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 2.0]) for i in range(20, 60)]
    good = [(0, [0.0, 1.0]), (1, [-0.0, 1.0]), (2, [5.0, 5.0]), (10, [0.0, 1.0]), *same]
    bad = [(3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (30000, [0.0, -0.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, 1, 2) for r in good + good[:2] + bad], SCHEMA)
    assert by_query(nearest_neighbors(table, F.col("vec_id") % 10 == 0)) == brute(good, 10)
    assert nearest_neighbors(table.limit(0), F.lit(True)).collect() == []
    alone = spark.createDataFrame([(0, [1.0], 1, 2), (1, [2.0], 1, 2)], SCHEMA)
    assert by_query(nearest_neighbors(alone, F.col("vec_id") == 0)) == {0: [(1, 1.0)]}


def test_each_length_is_searched_by_itself(spark):
    rng = np.random.default_rng(4)
    short = [(i, rng.normal(size=4).round(3).tolist()) for i in range(300)]
    long = [(i, rng.normal(size=5).round(3).tolist()) for i in range(1000, 1004)]
    alone = [(2000, [1.0] * 9)]
    table = spark.createDataFrame([(*r, 1, 2) for r in short + long + alone], SCHEMA)
    is_query = F.col("vec_id") % 10 == 0
    expected = brute(short, 10) | brute(long, 10)
    assert by_query(nearest_neighbors(table, is_query, leaf_rows=1000)) == expected
    # A sample of two vectors misses a length at least.
    assert by_query(nearest_neighbors(table, is_query, leaf_rows=1000, sample_rows=2)) == expected


def test_a_query_travels_once_to_each_part():
    rng = np.random.default_rng(5)
    sample = rng.normal(size=(3000, 16))
    forest = fitted_forest(sample, share=0.01, k=10, trees=4, leaf_rows=256, recall=0.95, rng=rng)
    plans = list(forest.plans(sample[:20]))
    assert forest.searched > 2 * nearest.PARTS
    assert len(plans) == len({(query, part) for query, part, _ in plans}) <= 20 * (nearest.PARTS + 8)
    for number in range(20):
        leaves = np.concatenate([there for query, _, there in plans if query == number])
        assert len(set(leaves.tolist())) == len(leaves) == forest.searched
        assert set(forest.leaves(sample[number:number + 1])[0].tolist()) <= set(leaves.tolist())


def test_many_parts_find_the_same(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).round(3).tolist()) for i in range(2000)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    find = lambda: by_query(nearest_neighbors(table, F.col("vec_id") % 10 == 0, leaf_rows=32))
    whole = find()
    monkeypatch.setattr(nearest, "PART_NUMBERS", 2000)
    assert find() == whole
