import numpy as np
from pyspark.sql import functions as F

from polycast.operators import logistic
from polycast.operators import moments as mo


def test_newton_reaches_the_penalised_optimum(spark):
    rng = np.random.default_rng(7)
    n = 240
    x = rng.normal(size=(n, 4)) * [1, 3, 10, 0.2] + [0, 5, 50, 1]
    y = ((x[:, 0] * (x[:, 1] - 5)) + rng.normal(scale=0.5, size=n) > 0).astype(float)
    roles = ["validate" if (n - 1 - i) % 2 == 0 else "train" for i in range(n)]
    rows = [("m", roles[i], float(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "model string, role string, y double, inputs array<double>").withColumn(
        "__l2", F.lit(0.5))
    out = logistic.layer_logistic(df, ["model"], "inputs", mo.FAMILIES).toPandas()
    assert len(out) == 6 * 4
    tr = np.array([r == "train" for r in roles])
    for _, r in out.iterrows():
        d = mo.FAMILY_SIZE[r.family]
        phi = mo.basis(x[tr, r.i], x[tr, r.j])[:, :d]
        w = np.array(r.weights)
        p = 1 / (1 + np.exp(-phi @ w))
        grad = phi.T @ (p - y[tr]) + 0.5 * np.r_[0.0, w[1:]]
        assert np.max(np.abs(grad)) < 1e-5 * max(1.0, np.abs(phi).max() ** 1)
    best = out.sort_values(["logloss_err", "i", "j"]).iloc[0]
    assert (best.i, best.j) == (0, 1)


def test_classifier_network_holds_out_and_scores_from_tables(spark):
    from polycast.operators import network as nw

    rng = np.random.default_rng(3)
    feats = ["a", "b", "c", "d"]
    rows = []
    for model in ("m1", "m2"):
        n = 300
        x = rng.normal(size=(n, 4)) * [1, 2, 5, 1] + [0, 1, 10, -2]
        score = (x[:, 0] - 0) * (x[:, 1] - 1) if model == "m1" else (x[:, 2] - 10) / 5 + (x[:, 3] + 2)
        y = (score + rng.normal(scale=0.3, size=n) > 0).astype(float)
        for k in range(n):
            role = "test" if k >= 240 else ("validate" if k % 2 else "train")
            rows.append((model, k, role, float(y[k]), *map(float, x[k])))
    # An odd row: a missing feature is never used for fitting.
    rows.append(("m1", 999, "train", 1.0, None, 0.0, 0.0, 0.0))
    df = spark.createDataFrame(rows, "model string, rid long, role string, y double, a double, b double, "
                                     "c double, d double")
    params = nw.NetworkParams(max_layer_count=2)
    net = nw.fit(df, ["model"], feats, "y", params, row_id="rid", classifier=logistic.layer_logistic)
    scored = net.scored.where("role = 'test'").select("model", "rid", "prediction").toPandas()
    assert ((scored.prediction > 0) & (scored.prediction < 1)).all()
    truth = df.where("role = 'test'").select("model", "rid", "y").toPandas()
    m = scored.merge(truth, on=["model", "rid"])
    accuracy = ((m.prediction > 0.5) == (m.y > 0.5)).groupby(m.model).mean()
    assert (accuracy > 0.8).all()
    # Scoring from the pruned model tables alone gives the fit's own outputs.
    test = df.where("role = 'test'")
    again = nw.predict(net.kept_neurons(), net.models, test, ["model"], feats, squash=nw.sigmoid).select(
        "model", "rid", "prediction").toPandas()
    both = m.merge(again, on=["model", "rid"], suffixes=("", "_tables"))
    assert len(both) == len(m)
    assert np.allclose(both.prediction, both.prediction_tables, atol=1e-12)


def _slope(phi, y, w, l2=0.5):
    return phi.T @ (1 / (1 + np.exp(-phi @ w)) - y) + l2 * np.r_[0.0, w[1:]]


def test_every_criterion_comes_from_fits_at_their_optimum():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(90, 3)) * [1, 4, 0.3] + [0, 20, 1]
    y = (x[:, 0] + rng.normal(size=90) > 0).astype(float)
    train = np.arange(90) % 3 > 0
    found = logistic.pair_candidates(x, y, train, np.array(np.triu_indices(3, 1)), mo.FAMILIES, 0.5, every_criterion=True)
    assert found["converged"].all() and len(found) == 12
    for r in found.itertuples():
        phi = mo.basis(x[:, r.i], x[:, r.j])[:, :mo.FAMILY_SIZE[r.family]]
        size = np.abs(phi).sum(axis=0)
        assert (np.abs(_slope(phi[train], y[train], r.weights)) < 1e-7 * size).all()
        assert (np.abs(_slope(phi, y, r.refit_weights)) < 1e-7 * size).all()
        if r.family == "linear":
            w = np.zeros(3)
            for _ in range(50):
                p = 1 / (1 + np.exp(-phi[~train] @ w))
                steep = (phi[~train].T * (p * (1 - p))) @ phi[~train] + np.diag([0, 0.5, 0.5])
                w = w - np.linalg.solve(steep, _slope(phi[~train], y[~train], w))
            gap = 1 / (1 + np.exp(-phi @ r.weights)) - 1 / (1 + np.exp(-phi @ w))
            assert np.isclose(r.bias_err, (gap**2).sum() / y.sum(), rtol=1e-7)
            p = 1 / (1 + np.exp(-phi[~train] @ r.weights))
            loss = -np.where(y[~train] > 0, np.log(p), np.log(1 - p)).mean() / y[~train].sum()
            assert np.isclose(r.logloss_err, loss, rtol=1e-9)


def test_few_separable_rows_converge():
    x = np.array([[1.0, 2, 3], [2, 4, 7], [3, 5, 11], [4, 9, 1]]) * 100
    found = logistic.pair_candidates(x, np.array([0.0, 0, 1, 1]), np.array([True, False, True, True]), np.array([[0, 1], [1, 2]]), mo.FAMILIES, 0.5)
    assert found["converged"].all() and np.isfinite(np.concatenate(found["weights"])).all()


def test_classifier_networks_of_series_equal_those_spread_over_tasks(spark):
    from polycast.operators import network as nw
    from polycast.operators import series_networks

    rng = np.random.default_rng(12)
    x = rng.normal(size=(200, 4))
    y = (x[:, 0] * x[:, 1] + 0.5 * x[:, 2] + 0.3 * rng.normal(size=200) > 0).astype(float)
    rows = [(1, n, ("train", "validate", "test")[n % 3], *map(float, x[n]), float(y[n])) for n in range(200)]
    frame = spark.createDataFrame(rows, "model int, rid int, role string, a double, b double, c double, d double, y double")
    for criterion in ("validate_bias", "bias_retrain"):
        params = nw.NetworkParams(max_layer_count=2, criterion_type=criterion)
        spread = nw.fit(frame, ["model"], list("abcd"), "y", params, row_id="rid", classifier=logistic.layer_logistic)
        whole = series_networks.fit(frame, ["model"], list("abcd"), "y", "rid", params, classifier=True)
        a, b = ([(r.layer, r.neuron, r.i, r.j) for r in n.neurons.orderBy("layer", "neuron").collect()] for n in (spread, whole))
        assert a == b
        a, b = (n.scored.orderBy("rid").toPandas()["prediction"] for n in (spread, whole))
        assert np.allclose(a, b, atol=1e-8)


def test_curvature_comes_from_products_that_are_made_once():
    for family, terms in mo.FAMILY_SIZE.items():
        if family in mo.FAMILIES:
            places = logistic._curvature_places(terms)
            for r, (a, b) in enumerate(mo.MONOMIALS[:terms]):
                assert [logistic.PRODUCTS[k] for k in places[r]] == [(a + c, b + d) for c, d in mo.MONOMIALS[:terms]]


def test_features_keep_their_fits_in_later_layers(monkeypatch):
    from polycast.operators import series_networks

    rng = np.random.default_rng(5)
    x, n_prev = rng.normal(size=(120, 4)), 2
    y = (x[:, 0] * x[:, 1] + rng.normal(size=120) > 0).astype(float)
    train, rows = np.arange(120) % 2 > 0, np.ones(120, bool)
    deeper = np.hstack([1 / (1 + np.exp(-x[:, :n_prev])), x])
    fitted, fit_pairs = [], logistic.fit_pairs
    monkeypatch.setattr(logistic, "fit_pairs", lambda *a: fitted.append(a[3].shape[1]) or fit_pairs(*a))
    layers = series_networks._LogisticCandidates()
    layers.fit(x, y, train, rows, 0, ["linear_cov"], 0.5, False)
    found = layers.fit(deeper, y, train, rows, n_prev, ["linear_cov"], 0.5, False)
    assert fitted == [6, 15 - 6]
    whole = fit_pairs(deeper, y, train, np.array(np.triu_indices(6, 1)), ["linear_cov"], 0.5)[0]
    expected = dict(zip(zip(*np.triu_indices(6, 1)), whole["logloss_err"]))
    errors = {(i, j): e for f in found for i, j, e in zip(f["i"], f["j"], f["logloss_err"])}
    assert errors.keys() == expected.keys() and all(np.isclose(errors[p], expected[p], rtol=1e-11) for p in errors)
