"""Whitened vectors against exact arithmetic and a plain eigenvalue solver."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from polycast.llm import whitening
from polycast.llm.topk import quantised


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0.5], [3, 3, 3, 1, 1, 0], [3, 3 + 1e-9, 3 - 1e-9, 1, 1e-7, 0], [1e12, 1e4, 1e4 + 1e-3, 1, 1, 1e-6], [2, 2, 2, 2, 2, 2]])
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q + q @ (np.eye(6) - q.T @ q) / 2
    a = (q * np.array(values, np.longdouble)) @ q.T
    found, x = whitening.eigenvectors(a)
    assert np.allclose(found, sorted(values, reverse=True), rtol=1e-12, atol=1e-15 * max(values))
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-15
    assert np.abs((a @ x - x * found).astype(float)).max() < 4e-16 * max(values)


def test_well_separated_vectors_are_right_to_the_last_digits():
    random = np.random.default_rng(2)
    a = random.normal(size=(40, 40))
    a = a @ a.T
    found, x = whitening.eigenvectors(a)
    plain = np.linalg.eigh(a)
    assert np.allclose(found, plain[0][::-1], rtol=1e-11) and np.allclose(np.abs(x), np.abs(plain[1][:, ::-1]), atol=1e-10)


def test_whitening_equals_exact_sums(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(120, 6)) * [3, 2, 1, 0.5, 0.1, 0] + 40).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(500 + i, vectors[0]) for i in range(300)]
    odd = [(900, None), (901, [None] * 6), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, []), (905, [1.0, 2.0])]
    frame = quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("component", F.lit("clash")))
    got = whitening.whiten_all(frame.repartition(5)).toPandas()
    whole = np.floor(np.array(vectors) * 256).astype(int)
    n, sums = len(whole), whole.sum(axis=0)
    covariance = np.cov(whole.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(got) == 4 * 420 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-10
    by_id = {i: int(((n * x - sums) ** 2).sum()) for i, x in enumerate(whole)} | {500 + i: int(((n * whole[0] - sums) ** 2).sum()) for i in range(300)}
    assert dict(zip(got["vec_id"], got["deviation"])) == by_id
    for k in range(4):
        own = got[(got["component"] == k + 1) & (got["vec_id"] < 120)].sort_values("vec_id")
        wanted = (whole - sums / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(own["whitened"] - s * wanted).max() for s in (1, -1)) < 1e-9
        assert own["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)


def test_few_or_huge_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whiten_all(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten_all(spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], schema)).count() == 0
    big = 1 << 61
    got = whitening.whiten_all(spark.createDataFrame([(1, [big, 0]), (2, [-big, 0]), (3, [big, 0])], schema)).collect()
    assert [(r.vec_id, r.component, r.deviation, abs(r.whitened)) for r in got] == [(i, 1, None, 1.0) for i in (1, 2, 3)]
    assert Fraction(got[0].explained) == 1
