"""The tables that describe fitted station networks, recomputed from their weights and samples."""

import math

import numpy as np
import pytest
from conftest import sf_dir

from polycast.operators import moments as mo
from polycast.plans import networks
from polycast.plans.training import FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    return networks.network_rows(spark, sf_dir()).toPandas()


def table(spark, job):
    return job(spark, sf_dir()).toPandas()


def test_refitted_weights_solve_the_ridge_problem_of_both_roles(spark, rows):
    found = table(spark, networks.refit_survivors)
    assert found.groupby("station_id")["neuron"].apply(lambda n: sorted(n) == list(range(len(n)))).all()
    for r in found.groupby("station_id").head(3).itertuples():
        own = rows[(rows["station_id"] == r.station_id) & (rows["phase"] == "train")].dropna(subset=[*FEATURES, "label"])
        phi = mo.basis(own[r.feature_a].to_numpy(), own[r.feature_b].to_numpy())[:, :mo.FAMILY_SIZE[r.family]]
        slope = phi.T @ (phi @ r.refit_weights - own["label"]) + 0.5 * np.r_[0, r.refit_weights[1:]]
        assert np.abs(slope).max() < 1e-6 * np.abs(phi.T @ phi).max()


def test_density_of_the_best_pair(spark, rows):
    found = table(spark, networks.score_gauss).merge(rows, on=["station_id", "target_ts"])
    assert len(found) == len(rows[rows["station_id"].isin(found["station_id"])])
    for _, own in found.groupby("station_id"):
        u, v = (own[own[side].iloc[0]].to_numpy() for side in ("feature_a", "feature_b"))
        train = (own["role"] == "train").to_numpy()
        cov = np.cov(u[train], v[train], bias=True)
        if np.linalg.det(cov) > 1e-12 * cov[0, 0] * cov[1, 1]:
            z = np.stack([u - u[train].mean(), v - v[train].mean()])
            wanted = np.exp(-0.5 * np.einsum("ir,ij,jr->r", z, np.linalg.inv(cov), z)) / (2 * math.pi * math.sqrt(np.linalg.det(cov)))
            assert np.allclose(own["density"], wanted, rtol=1e-6)


def test_sigmoid_of_the_best_linear_pair(spark, rows):
    found = table(spark, networks.score_sigmoid).merge(rows, on=["station_id", "target_ts"])
    fits = table(spark, networks.pairwise_ridge)
    best = fits[fits["family"] == "linear"].sort_values("validate_err").groupby("station_id").first()
    assert set(found["station_id"]) == set(best.index)
    for station, own in found.groupby("station_id"):
        first = own.iloc[0]
        assert np.allclose(first["weights"], best.loc[station, "weights"])
        w, u, v = first["weights"], own[first["feature_a"]], own[first["feature_b"]]
        assert np.allclose(own["value"], w[0] + 1 / (1 + np.exp(w[1] * u) * (1 + np.exp(w[2] * v))))


def test_reports_describe_the_network_that_forecasts(spark, rows):
    report, edges = table(spark, networks.model_report), table(spark, networks.model_edges)
    curve, depth = table(spark, networks.layer_error_curve), table(spark, networks.select_depth).set_index("station_id")
    values, forecasts = table(spark, networks.neuron_output), table(spark, networks.predict)
    scaling = networks.fit_station_networks(spark, sf_dir())[0].models.toPandas().set_index("station_id")
    for station, own in report.groupby("station_id"):
        layers = depth.loc[station, "n_layers"]
        assert (own["n_layers"] == layers).all() and (own["n_neurons"] == len(own)).all()
        assert (own["layer_size"] == own.groupby("layer")["neuron"].transform("size")).all()
        assert np.allclose(own["weights_sq_norm"], [np.square(w).sum() for w in own["weights"]])
        errors = curve[curve["station_id"] == station].sort_values("layer")
        assert np.allclose(errors["err"], depth.loc[station, "layer_errors"])
        assert errors.loc[errors["is_best"], "layer"].tolist() == [layers - 1] and errors["err"].min() == errors.loc[errors["is_best"], "err"].iloc[0]
        lines = edges[edges["station_id"] == station]
        nodes = {f"L{n.layer}:N{n.neuron}" for n in own.itertuples()}
        assert set(lines["source"]) <= nodes | set(FEATURES) and set(lines["target"]) == nodes | {"output"}
        assert lines[lines["target"] == "output"]["source"].tolist() == [f"L{layers - 1}:N0"]
        # every neuron's value from its weights and the values before it
        test = rows[(rows["station_id"] == station) & (rows["phase"] == "test")].sort_values("target_ts")
        mine = values[values["station_id"] == station].sort_values("target_ts")
        if test.empty:
            continue
        scaled = (test[FEATURES].to_numpy() - scaling.loc[station, "mean"]) / scaling.loc[station, "scale"]
        known = {f: scaled[:, n] for n, f in enumerate(FEATURES)}
        for layer, neurons in own.groupby("layer"):
            now = {}
            for n in neurons.itertuples():
                terms = mo.basis(known[n.input_1], known[n.input_2])[:, :len(n.weights)]
                now[f"neuron {n.neuron}"] = terms @ n.weights
                got = mine[(mine["layer"] == layer) & (mine["neuron"] == n.neuron)]["value"]
                assert np.allclose(got.astype(float), now[f"neuron {n.neuron}"], rtol=1e-6, atol=1e-8, equal_nan=True)
            known = {f: known[f] for f in FEATURES} | now
        last = forecasts[forecasts["station_id"] == station].sort_values("target_ts")["predicted"].astype(float)
        assert np.allclose(last, known["neuron 0"], rtol=1e-6, atol=1e-8, equal_nan=True)
