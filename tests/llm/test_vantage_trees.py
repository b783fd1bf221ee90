import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.vantage_trees import nearest_neighbours


def _table(spark, vectors, start=0):
    rows = [(start + i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")


def _brute(vectors, queries, k):
    out = {}
    for q in queries:
        scores = (vectors * vectors[q]).sum(1)
        order = [int(i) for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:k]
        out[q] = [(i, pytest.approx(scores[i])) for i in order]
    return out


def test_factor_one_is_exact_with_many_ties(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    table = _table(spark, vectors)
    got = nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=5).orderBy("query_id", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == _brute(vectors.astype(float), range(0, 3000, 100), 5)


def test_relaxed_search_keeps_recall(spark):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(6000, 16)).astype(np.float32)
    table = _table(spark, vectors)
    got = nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10, factor=1.3)
    exact = _brute(vectors.astype(float), range(0, 6000, 100), 10)
    sets = {r["query_id"]: set(r["v"]) for r in got.groupBy("query_id").agg(F.collect_set("vec_id").alias("v")).collect()}
    assert np.mean([len(sets[q] & {i for i, _ in exact[q]}) / 10 for q in exact]) >= 0.9


def test_odd_vectors_take_no_part(spark):
    odd = [[1, 0], None, [0, 0], [None, 1], [float("nan"), 1], [float("inf"), 1], [2, 0], [1, 2, 3], [-1, 0]]
    table = _table(spark, odd)
    got = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in nearest_neighbours(table, table).collect())
    assert got == [(0, 1, 6, 2.0), (0, 2, 8, -1.0), (6, 1, 0, 2.0), (6, 2, 8, -2.0), (8, 1, 0, -1.0), (8, 2, 6, -2.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
