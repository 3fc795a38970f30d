from __future__ import annotations

import math
import random

import numpy as np
import pytest

from sessionflow.llm.whitening import scatter, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def test_product_sums_are_exact():
    rnd = np.random.default_rng(3)
    for low, high, rows in ((-5, 6, 1), (-300, 300, 200), (-(1 << 62), 1 << 62, 65), (7, 8, 64)):
        x = rnd.integers(low, high, (rows, 5))
        sums, products = scatter(x)
        exact = x.astype(object)
        assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_whitened_vectors_equal_a_direct_computation(spark):
    rnd = random.Random(5)
    vectors = [[rnd.gauss(0, s) for s in (1, 0.5, 0.2, 0.1, 0.05, 0)] for _ in range(300)]
    odd = [None, [], [1.0, None, 0.0], [math.nan] * 6, [math.inf, 0.0]]
    rows = [(i, v, "other", 1) for i, v in enumerate([*vectors, vectors[0], *odd])] + [(7, vectors[7], None, None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=4).collect()
    assert len(found) == 4 * 302
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    fit = np.array(sorted(set(map(tuple, x.tolist()))))
    n, sums = len(fit), fit.sum(axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    signs = {}
    for r in found:
        own, k = x[r.vec_id % 300], r.component
        assert (r.n, r.deviation) == (n, int(((n * own - sums) ** 2).sum()))
        direct = (own - sums / n) @ parts[:, -k] / math.sqrt(values[-k])
        if abs(direct) > 1e-3:
            assert signs.setdefault(k, r.whitened * direct > 0) == (r.whitened * direct > 0)
        assert abs(r.whitened) == pytest.approx(abs(direct), abs=1e-7)
        assert r.explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    same = [(1, [1.0, 2.0], "a", 1), (2, [1.0, 2.0], "a", 1)]
    found = whiten(spark.createDataFrame(same, SCHEMA)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in found] == [
        (1, 1, 0, None, None),
        (2, 1, 0, None, None),
    ] * 2
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, "a", 1)], SCHEMA)).collect() == []
