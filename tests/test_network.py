import numpy as np
import pytest
from pyspark.sql import functions as F

from polycast.operators import moments as mo
from polycast.operators import network as nw
from polycast.operators import series_networks


@pytest.mark.parametrize("errors,kwargs,trained,kept", [
    ([0.5, 0.4, 0.3999, 0.3, 0.2], {}, 3, 3),
    ([0.5, 0.4, 0.41, 0.42, 0.43, 0.44], {"width": 2}, 4, 2),
    ([0.5, 0.5, 0.5, 0.5, 0.5, 0.5], {"width": 1, "max_layer_count": 4}, 4, 1),
    ([0.5, 0.4, 0.3, 0.2, 0.1], {"max_layer_count": 2.18}, 3, 3),
])
def test_stop_rule(spark, errors, kwargs, trained, kept):
    n, best = nw.stop_rule(errors, **kwargs)
    assert (n, best + 1) == (trained, kept)
    df = spark.createDataFrame([(errors[:n],)], "e array<double>")
    col = nw.stop_rule_column(F.col("e"), kwargs.get("max_layer_count", 50), kwargs.get("width", 5), 0.001)
    row = df.select(col.alias("r")).first()["r"]
    assert row["n_trained"] == trained and row["best_layer"] + 1 == kept and row["stopped"]


def test_neuron_values(spark):
    df = spark.createDataFrame([([float(k) for k in range(1, 11)],)], "w array<double>")
    got = []
    for d in (3, 4, 6, 10):
        w = F.slice("w", 1, d)
        got.append(df.select(nw.poly_value(nw.pad_weights(w), F.lit(2.0), F.lit(3.0))).first()[0])
    assert got == [14.0, 38.0, 112.0, 696.0]


def test_affine_matrix_round_trip():
    rng = np.random.default_rng(1)
    u, v = rng.normal(size=5), rng.normal(size=5)
    t = mo.affine_matrix([2.0], [3.0], [-1.0], [0.5], 10)[0]
    assert np.allclose(mo.basis(2 + 3 * u, -1 + 0.5 * v), mo.basis(u, v) @ t.T)


def _planted(spark, n=400, seed=0, depth=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6))
    if depth:
        y = x[:, 0] * x[:, 1] + x[:, 2] * x[:, 3] + 0.01 * rng.normal(size=n)
    else:
        y = 1 + 2 * x[:, 0] - 3 * x[:, 1] + 0.5 * x[:, 0] * x[:, 1]
    roles = ["train" if (n - 1 - i) % 2 else "validate" for i in range(n)]
    rows = [("m", i, roles[i], float(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "model string, rid long, role string, y double, "
                                       + ", ".join(f"x{k} double" for k in range(6)))


def test_planted_pair_is_recovered(spark):
    df = _planted(spark)
    params = nw.NetworkParams(ref_functions=("linear_cov",), l2=1e-9, normalize=False, max_layer_count=1)
    net = nw.fit(df, ["model"], [f"x{k}" for k in range(6)], "y", params, row_id="rid")
    top = net.neurons.where("layer = 0 AND neuron = 0").first()
    assert (top["in1_idx"], top["in2_idx"]) == (0, 1)
    assert top["weights"] == pytest.approx([1, 2, -3, 0.5], abs=1e-6)
    assert top["validate_err"] < 1e-12


def test_two_layers_beat_one_and_predict_matches_fit(spark):
    df = _planted(spark, depth=True, seed=2)
    feats = [f"x{k}" for k in range(6)]
    params = nw.NetworkParams(ref_functions=("linear_cov", "quadratic"), l2=1e-6, max_layer_count=4)
    net = nw.fit(df, ["model"], feats, "y", params, row_id="rid")
    errs = net.models.first()["errs"]
    assert errs[1] < errs[0] * 0.5
    kept = net.kept_neurons()
    assert kept.where("layer = 0").count() <= 2 * kept.where("layer = 1").count() + 2
    pred = nw.predict(kept, net.models, df, ["model"], feats)
    both = net.scored.select("rid", F.col("prediction").alias("a")).join(
        pred.select("rid", F.col("prediction").alias("b")), "rid")
    assert both.select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0] < 1e-9
    part = dict(params.__dict__, keep_partial_neurons=True)
    whole = nw.Network(net.keys, net.features, nw.NetworkParams(**part), net.models, net.layers, net.neurons)
    pred2 = nw.predict(whole.kept_neurons(), net.models, df, ["model"], feats)
    diff = pred.select("rid", F.col("prediction").alias("a")).join(
        pred2.select("rid", F.col("prediction").alias("b")), "rid")
    assert diff.select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0] < 1e-9


def test_models_do_not_leak(spark):
    a = _planted(spark, seed=3)
    b = _planted(spark, seed=4, depth=True).withColumn("model", F.lit("n")).withColumn("rid", F.col("rid") + 10_000)
    feats = [f"x{k}" for k in range(6)]
    params = nw.NetworkParams(max_layer_count=2)
    alone = nw.fit(a, ["model"], feats, "y", params, row_id="rid").neurons.where("layer = 0").orderBy("neuron")
    both = nw.fit(a.unionByName(b).repartition(3), ["model"], feats, "y", params, row_id="rid").neurons.where(
        "model = 'm' AND layer = 0").orderBy("neuron")
    wa = [r["weights"] for r in alone.collect()]
    wb = [r["weights"] for r in both.collect()]
    assert len(wa) == len(wb)
    for x, y in zip(wa, wb):
        assert x == pytest.approx(y, rel=1e-9, abs=1e-12)


def test_repeating_layers_are_filled_in_with_the_same_result(spark, monkeypatch):
    import numpy as np

    from polycast.operators import network as nw

    random = np.random.default_rng(8)
    rows = []
    for model in ("a", "b"):
        for i in range(90):
            x = random.normal(size=3)
            y = x[0] * (1 + 0.5 * x[1]) + 0.3 * random.normal()
            rows.append((model, i, *x.tolist(), float(y), ("train", "validate", "test")[i % 3]))
    frame = spark.createDataFrame(rows, "m string, id long, x1 double, x2 double, x3 double, y double, role string")
    results = []
    for tolerance, criterion in ((nw.SAME_OUTPUT, "validate"), (-1.0, "validate"), (nw.SAME_OUTPUT, "bias_retrain")):
        monkeypatch.setattr(nw, "SAME_OUTPUT", tolerance)
        net = nw.fit(frame, ["m"], ["x1", "x2", "x3"], "y", nw.NetworkParams(max_layer_count=9, criterion_type=criterion), row_id="id")
        depth = {r.m: (r.n_trained, r.best_layer) for r in net.models.collect()}
        errors = {(r.m, r.layer): r.err for r in net.layers.collect()}
        forecast = {(r.m, r.id): r.prediction for r in net.scored.collect()}
        results.append((depth, errors, forecast))
        again = {(r.m, r.id): r.prediction for r in nw.predict(net.kept_neurons(), net.models, frame, ["m"], ["x1", "x2", "x3"]).collect()}
        assert all(abs(again[k] - forecast[k]) < 1e-9 for k in forecast)
    quick, whole = results[:2]
    assert quick[0] == whole[0] and quick[1].keys() == whole[1].keys()
    assert all(abs(quick[1][k] - whole[1][k]) < 1e-9 for k in whole[1])
    assert all(abs(quick[2][k] - whole[2][k]) < 1e-7 for k in whole[2])


def test_series_networks_equal_networks_spread_over_tasks(spark):
    rng = np.random.default_rng(5)
    rows = []
    for model in (1, 2):
        x = rng.normal(size=(240, 4))
        y = x[:, 0] * x[:, 1] + model * x[:, 2] + 0.3 * rng.normal(size=240)
        rows += [(model, n, ("train", "validate", "test")[n % 3], *map(float, x[n]), float(y[n])) for n in range(240)]
    rows.append((2, 240, "test", None, 1.0, 1.0, 1.0, 0.5))
    rows.append((3, 0, "train", 1.0, 2.0, 3.0, 4.0, 0.5))  # nothing to validate on
    feats = ["a", "b", "c", "d"]
    frame = spark.createDataFrame(rows, "model int, rid int, role string, a double, b double, c double, d double, y double")
    params = nw.NetworkParams(ref_functions=("linear_cov", "quadratic"), max_layer_count=3, criterion_type="bias_retrain")
    spread = nw.fit(frame, ["model"], feats, "y", params, row_id="rid")
    whole = series_networks.fit(frame, ["model"], feats, "y", "rid", params)
    for table in ("models", "layers"):
        order = ["model"] if table == "models" else ["model", "layer"]
        a, b = (getattr(n, table).orderBy(*order).toPandas() for n in (spread, whole))
        assert len(a) == len(b)
        for column in {"n_trained", "best_layer", "layer", "n_neurons"} & set(a.columns):
            assert a[column].tolist() == b[column].tolist()
        if table == "layers":
            assert np.allclose(a["err"], b["err"], rtol=1e-8)
    a, b = (n.scored.orderBy("model", "rid").toPandas()["prediction"] for n in (spread, whole))
    assert np.allclose(a.astype(float), b.astype(float), rtol=1e-6, atol=1e-8, equal_nan=True)
    again = nw.predict(whole.kept_neurons(), whole.models, frame, ["model"], feats, keep_values=True)
    c = again.orderBy("model", "rid").toPandas()
    assert np.allclose(b.astype(float), c["prediction"].astype(float), rtol=1e-8, equal_nan=True)


def test_networks_of_series_are_scaled_where_they_are_fitted(spark, monkeypatch):
    rows = [(n % 2, n, ("train", "validate", "test")[n // 2 % 3], 0.1, None if n % 7 == 0 else float(n), float(n * n % 11), float(n % 5))
            for n in range(60)]
    rows += [(2, n, "test", 1.0, 2.0, 3.0, 4.0) for n in range(3)] + [(None, n, "train", 1.0, 2.0, 3.0, 4.0) for n in range(3)]
    frame = spark.createDataFrame(rows, "model int, rid int, role string, a double, b double, c double, y double")
    stored, store = [], series_networks.session.store
    monkeypatch.setattr(series_networks.session, "store", lambda df, name: stored.append(name) or store(df, name))
    net = series_networks.fit(frame, ["model"], ["a", "b", "c"], "y", "rid", nw.NetworkParams(max_layer_count=2))
    assert len(stored) == 2  # the samples and the trained networks
    expected = nw.standardize_arrays(frame.where("model IS NOT NULL"), ["model"], ["a", "b", "c"], True).orderBy("model").collect()
    found = net.models.orderBy("model").collect()
    assert [r.model for r in found] == [r.model for r in expected] == [0, 1]
    for r, e in zip(found, expected):
        assert np.allclose(r.mean, e["mean"], rtol=1e-12) and np.allclose(r.scale, e["scale"], rtol=1e-12) and r.scale[0] == 1
    assert net.scored.count() == 60


def test_pair_moments_are_sums_over_rows_and_multiply_each_two_powers_once():
    class Counted(np.ndarray):
        products = 0

        def __matmul__(self, other):
            Counted.products += self.ndim == 2 and np.ndim(other) == 2
            return np.asarray(self) @ np.asarray(other)

    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(50, 3)), rng.normal(size=50)
    found = mo.pair_moments({}, "train", x.view(Counted), y, np.zeros(3), np.ones(3), mo.MOMENT_COLUMNS)
    for r in found.itertuples():
        u, v = x[:, r.i], x[:, r.j]
        for k, (a, b) in enumerate(mo.XX_TERMS):
            assert np.isclose(getattr(r, f"m{k}"), (u**a * v**b).sum())
        for k, (a, b) in enumerate(mo.XY_TERMS):
            assert np.isclose(getattr(r, f"q{k}"), (y * u**a * v**b).sum())
    assert Counted.products == 11


def test_networks_fit_rows_whose_columns_are_never_null(spark):
    rows = spark.range(40).selectExpr("id % 2 AS model", "id AS rid", "sin(id) AS a", "cos(3 * id) AS b", "sin(id) + 2 AS y",
                                      "CASE WHEN id % 4 < 2 THEN 'train' ELSE 'validate' END AS role")
    assert not rows.schema["role"].nullable
    net = series_networks.fit(rows, ["model"], ["a", "b"], "y", "rid", nw.NetworkParams(max_layer_count=1))
    assert net.scored.where("prediction IS NOT NULL").count() == 40
