import numpy as np
import pytest

from shelfwise.llm.whitening import OFFSET, cross_products, whiten

SCHEMA = "vec_id long, embedding array<double>, id string, length int, n int, whitened int"


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, 2, 3) for i, v in rows], SCHEMA)


@pytest.mark.parametrize("spread", [1, 900, 1 << 40])
def test_cross_products_are_exact(spread):
    values = np.random.default_rng(1).integers(-spread, spread + 1, (1_000, 5)) + 100_000
    whole = values.astype(object)
    assert (cross_products(values) == whole.T @ whole).all()


def test_whitened_components_against_plain_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) / 9
    whole = np.floor(vectors * 1_024).astype(int) + OFFSET
    got = {r["vec_id"]: r for r in whiten(_vectors(spark, enumerate(vectors.tolist())), 8).collect()}
    centred = whole - whole.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    expected = centred @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    white = np.array([got[i]["whitened"] for i in range(len(whole))])
    assert np.abs(np.abs(white) - np.abs(expected)).max() < 1e-8
    assert np.abs(white.T @ white / len(white) - np.eye(8)).max() < 1e-9
    n, sums = len(whole), whole.sum(0)
    for i, r in got.items():
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert int(r["deviation"]) == int(((n * whole[i] - sums) ** 2).sum())
        assert r["explained"] == pytest.approx(variances[::-1][:8] / variances.sum())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, [1e300, 1.0])]
    rows += [(7, [0.5, 0.0]), (7, [0.5, 0.0]), (None, [1.5, 0.0]), (8, [2.0, 0.0]), (9, [1.0, 2.0, 3.0])]
    got = whiten(_vectors(spark, rows)).collect()
    assert sorted((r["vec_id"] or 0, r["n"], len(r["whitened"])) for r in got) == [(0, 4, 2), (7, 4, 2), (7, 4, 2), (8, 4, 2), (9, 1, 3)]
    flat = next(r for r in got if r["vec_id"] == 8)
    assert flat["whitened"][0] is not None and flat["whitened"][1] is None  # the second axis has no variance
    assert whiten(_vectors(spark, rows[:6])).count() == 0
    assert whiten(_vectors(spark, rows).limit(0)).count() == 0
