import numpy as np
from conftest import sf_dir

from polycast.plans import networks, training

MON = [(0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2), (3, 0), (2, 1), (1, 2), (0, 3)]
SIZE = {"linear": 3, "linear_cov": 4, "quadratic": 6, "cubic": 10}


def test_pairwise_ridge_matches_least_squares(spark):
    data = sf_dir("sf0.001")
    pr = networks.pairwise_ridge(spark, data).toPandas()
    rows = networks.fitting_rows(spark, data).toPandas()
    assert len(pr) == pr.station_id.nunique() * 378 * 4
    worst = 0.0
    for st in pr.station_id.unique()[:3]:
        g = rows[rows.station_id == st]
        tr, va = g[g.role == "train"], g[g.role == "validate"]
        for _, r in pr[pr.station_id == st].sample(30, random_state=1).iterrows():
            d = SIZE[r.family]

            def phi(df):
                u, v = df[r.feature_a].to_numpy(), df[r.feature_b].to_numpy()
                return np.stack([u ** a * v ** b for a, b in MON[:d]], 1)

            lam = np.diag([0] + [0.5] * (d - 1))
            design = np.vstack([phi(tr), np.sqrt(lam)])
            w = np.linalg.lstsq(design, np.concatenate([tr.label.to_numpy(), np.zeros(d)]), rcond=None)[0]
            worst = max(worst, np.max(np.abs(w - np.array(r.weights))) / np.max(np.abs(w)))
            yv = va.label.to_numpy()
            ve = ((yv - phi(va) @ w) ** 2).sum() / (yv ** 2).sum()
            worst = max(worst, abs(ve - r.validate_err) / ve)
    assert worst < 1e-7


def test_survivors_and_layer_error(spark):
    data = sf_dir("sf0.001")
    best = networks.select_best_neurons(spark, data).toPandas()
    assert best.groupby("station_id").size().max() == len(training.FEATURES)
    for _, g in best.groupby("station_id"):
        assert list(g.sort_values("neuron").validate_err) == sorted(g.validate_err)
    le = networks.layer_error(spark, data).toPandas().set_index("station_id")
    mins = best.groupby("station_id").validate_err.min()
    assert np.allclose(le.loc[mins.index, "top_err"], mins)
