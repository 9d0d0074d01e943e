"""Gauss and sigmoid neurons beside the polynomial ones."""

import math

import numpy as np
import pytest

from polycast.operators import moments as mo
from polycast.operators import network as nw
from polycast.operators import series_networks

FEATURES = list("abcd")


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(21)
    x = rng.normal(size=(260, 4)) * [1, 2, 1, 0] + [0, 5, 0, 3]
    y = np.exp(-((x[:, 0] ** 2 + ((x[:, 1] - 5) / 2) ** 2)) / 2) / (4 * math.pi) + 0.001 * rng.normal(size=260)
    rows = [(1, n, ("train", "validate", "test")[n % 3], *map(float, x[n]), float(y[n])) for n in range(260)]
    return spark.createDataFrame(rows, "model int, rid int, role string, a double, b double, c double, d double, y double")


def test_first_layer_errors_match_the_formulas(spark, frame):
    params = nw.NetworkParams(ref_functions=("gauss", "sigmoid"), normalize=False, max_layer_count=1, manual_best_neurons_selection=True,
                              min_best_neurons_count=100)
    net = nw.fit(frame, ["model"], FEATURES, "y", params, row_id="rid")
    pdf = frame.toPandas()
    train, validate = (pdf[pdf["role"] == r] for r in ("train", "validate"))
    neurons = net.neurons.toPandas()
    # the constant input has no density with any other
    assert neurons.groupby("family").size().to_dict() == {"gauss": 3, "sigmoid": 6}
    for n in neurons.itertuples():
        u, v = FEATURES[n.i], FEATURES[n.j]
        if n.family == "gauss":
            mean, cov = train[[u, v]].mean().to_numpy(), np.cov(train[[u, v]].T, bias=True)
            z = validate[[u, v]].to_numpy() - mean
            value = np.exp(-0.5 * np.einsum("ri,ij,rj->r", z, np.linalg.inv(cov), z)) / (2 * math.pi * np.sqrt(np.linalg.det(cov)))
        else:
            phi = np.column_stack([np.ones(len(train)), train[[u, v]]])
            w = np.linalg.solve(phi.T @ phi + np.diag([0, 0.5, 0.5]), phi.T @ train["y"])
            value = w[0] + 1 / (1 + np.exp(w[1] * validate[u]) * (1 + np.exp(w[2] * validate[v])))
        assert n.validate_err == pytest.approx(((validate["y"] - value) ** 2).sum() / (validate["y"] ** 2).sum(), rel=1e-8)


def test_networks_of_all_families_agree_and_use_shapes_in_later_layers(frame):
    for criterion in ("validate", "bias_retrain"):
        params = nw.NetworkParams(ref_functions=tuple(mo.ORDER), normalize=False, max_layer_count=3, criterion_type=criterion)
        spread = nw.fit(frame, ["model"], FEATURES, "y", params, row_id="rid")
        whole = series_networks.fit(frame, ["model"], FEATURES, "y", "rid", params)
        a, b = (n.layers.orderBy("layer").toPandas()["err"] for n in (spread, whole))
        assert np.allclose(a, b, rtol=1e-7)
        if criterion == "validate":
            assert spread.neurons.where("family = 'gauss' AND layer = 0 AND neuron = 0").count() == 1
            assert spread.neurons.where("family IN ('gauss', 'sigmoid') AND layer > 0").count() > 0
        scored = {r.rid: r.prediction for r in whole.scored.collect()}
        again = {r.rid: r.prediction for r in nw.predict(whole.kept_neurons(), whole.models, frame, ["model"], FEATURES).collect()}
        assert all(abs(scored[k] - again[k]) < 1e-9 for k in scored)


def test_sigmoid_that_overflows_is_flat():
    w = np.array([[0.25], [-1000.0], [1000.0]])
    assert mo.shape_values("sigmoid", np.array([[1.0], [-1.0]]), np.array([[1.0], [0.0]]), w).ravel().tolist() == [0.25, 0.25]
