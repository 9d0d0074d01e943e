import numpy as np
import pandas as pd
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from polycast.plans import exploration, gauges
from oracle import duck


def test_bootstrap_interval_bounds(spark):
    out = exploration.group_mean_interval(spark, sf_dir("sf0.01")).toPandas()
    daily = duck(sf_dir("sf0.01"), f"WITH {gauges.MERGED_CTE} SELECT station_id, day(ts) AS dom, inflow_m3s "
                                     "FROM merged WHERE inflow_m3s IS NOT NULL")
    g = daily.groupby(["station_id", "dom"]).inflow_m3s
    stats = g.agg(["count", "mean", "std"]).reset_index()
    m = out.merge(stats, left_on=["station_id", "day_of_month"], right_on=["station_id", "dom"])
    assert (m["n"] == m["count"]).all()
    assert np.allclose(m["mean_x"], m["mean_y"])
    assert (m["lo"] <= m["mean_x"]).all() and (m["mean_x"] <= m["hi"]).all()
    big = m[m["n"] >= 30]
    half = 1.96 * big["std"] / np.sqrt(big["n"])
    slack = 0.5 * big["std"] / np.sqrt(big["n"])
    assert (abs(big["lo"] - (big["mean_x"] - half)) <= slack).all()
    assert (abs(big["hi"] - (big["mean_x"] + half)) <= slack).all()
    again = exploration.group_mean_interval(spark, sf_dir("sf0.01")).toPandas()
    assert np.allclose(out.sort_values(["station_id", "day_of_month"])["lo"],
                       again.sort_values(["station_id", "day_of_month"])["lo"])


def test_pca_matches_numpy(spark):
    out = exploration.pca_scores(spark, sf_dir("sf0.001")).toPandas()
    daily = duck(sf_dir("sf0.001"), f"WITH {gauges.MERGED_CTE} SELECT station_id, ts, rain_mm, evaporation_mm, "
                                      "humidity_pct, inflow_m3s FROM merged")
    cols = ["rain_mm", "evaporation_mm", "humidity_pct", "inflow_m3s"]
    checked = 0
    for st, g in daily.dropna(subset=cols).groupby("station_id"):
        if len(g) < 5:
            assert (out.station_id != st).all()
            continue
        x = g[cols].to_numpy() - g[cols].to_numpy().mean(0)
        vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
        order = np.argsort(vals)[::-1]
        if np.min(np.diff(vals[order][::-1])) < 1e-6 * vals.max():
            continue
        top = vecs[:, order[0]]
        top = top if top[np.argmax(abs(top))] > 0 else -top
        mine = out[(out.station_id == st) & (out.component == 1)].sort_values("ts")
        want = x[np.argsort(g["ts"].to_numpy())] @ top
        assert np.allclose(mine["score"].to_numpy(), want, atol=1e-6 * max(1, abs(want).max()))
        assert mine["explained"].iloc[0] == pytest.approx(vals[order[0]] / vals.sum())
        checked += 1
    assert checked > 0


def _planted(spark, n=1500):
    """Two keys, each a different random mix of four independent non-Gaussian sources."""
    from datetime import date, timedelta

    rng = np.random.default_rng(7)
    t = np.arange(n)
    rows, truth, mixes = [], {}, {}
    for key in (1, 2):
        src = np.stack([np.sign(np.sin(t / 13.0 + key)), rng.uniform(-1, 1, n), rng.laplace(size=n),
                        np.sin(t / 5.0) ** 3])
        mix = rng.normal(size=(4, 4)) + 2 * np.eye(4)
        x = (mix @ src).T + np.array([10.0, -3.0, 50.0, 0.5])
        truth[key], mixes[key] = src, mix
        for k in range(n):
            rows.append((key, date(2000, 1, 1) + timedelta(days=int(k)), *map(float, x[k])))
    cols = ["a", "b", "c", "d"]
    df = spark.createDataFrame(rows, ["key", "ts", *cols])
    # An odd row: a missing measure is dropped before fitting.
    df = df.unionByName(spark.createDataFrame([(1, date(1999, 1, 1), None, 1.0, 2.0, 3.0)], df.schema))
    return df, cols, truth, mixes


def test_ica_recovers_planted_sources(spark):
    from polycast.operators import ica

    df, cols, truth, mixes = _planted(spark)
    res = ica.fast_ica(df, ["key"], "ts", cols)
    out = res.long_sources().toPandas()
    assert len(out) == 2 * 1500 * 4
    for key in (1, 2):
        got = out[out.key == key].pivot(index="ts", columns="component", values="source").sort_index()
        s = got.to_numpy().T
        assert np.allclose(s.mean(axis=1), 0, atol=1e-9)
        assert np.allclose(s.std(axis=1), 1, atol=1e-6)
        r = np.corrcoef(np.vstack([truth[key], s]))[:4, 4:]
        assert (np.abs(r).max(axis=1) > 0.98).all()
        assert sorted(np.abs(r).argmax(axis=1)) == [0, 1, 2, 3]
        # The mixing columns rebuild the centred measures from the sources.
        mix = np.array([out[(out.key == key) & (out.component == c)]["mixing"].iloc[0] for c in (1, 2, 3, 4)]).T
        x = (mixes[key] @ truth[key])
        assert np.allclose(mix @ s, x - x.mean(axis=1, keepdims=True), atol=1e-6 * np.abs(x).max())
        norms = (mix ** 2).sum(axis=0)
        assert (np.diff(norms) <= 1e-12).all()
        assert (mix[np.abs(mix).argmax(axis=0), range(4)] > 0).all()


def test_ica_with_constant_and_dependent_measures(spark):
    from polycast.operators import ica

    df, cols, _, _ = _planted(spark)
    df = df.withColumn("c", F.when(F.col("key") == 1, F.lit(7.5)).otherwise(F.col("a") - 2 * F.col("b")))
    res = ica.fast_ica(df, ["key"], "ts", cols)
    out, measures = res.long_sources().toPandas(), df.dropna().toPandas()
    assert len(out) == 2 * 1500 * 3
    for key in (1, 2):
        own = out[out.key == key]
        s = own.pivot(index="ts", columns="component", values="source").sort_index().to_numpy()
        assert np.allclose(np.cov(s.T, bias=True), np.eye(3), atol=1e-6)
        mix = np.array([own[own.component == c]["mixing"].iloc[0] for c in (1, 2, 3)])
        x = measures[measures.key == key].sort_values("ts")[cols].to_numpy()
        assert np.allclose(s @ mix, x - x.mean(axis=0), atol=1e-6 * np.abs(x).max())
    pairs = ica.component_correlation(res, 0.1).toPandas()
    assert set(pairs.key) == {1, 2} and pairs.r.abs().between(0.1, 1 + 1e-9).all()
    assert set(pairs[pairs.key == 1].measure) == {"a", "b", "d"} and pairs.component.max() == 3


def test_ica_marks_fits_that_did_not_converge(spark):
    from polycast.operators import ica

    df, cols, _, _ = _planted(spark)
    for most, converged in ((1, False), (200, True)):
        got = ica.fast_ica(df, ["key"], "ts", cols, max_iter=most).long_sources().select("converged").distinct().collect()
        assert [r.converged for r in got] == [converged]


def test_component_correlation_brute_force(spark):
    from polycast.operators import ica

    df, cols, truth, mixes = _planted(spark)
    res = ica.fast_ica(df, ["key"], "ts", cols)
    wide = res.wide_sources().toPandas()
    got = ica.component_correlation(res, 0.7).toPandas()
    want = []
    for key, g in wide.groupby("key"):
        for c in cols:
            for k in range(1, 5):
                r = np.corrcoef(g[c], g[f"source_{k}"])[0, 1]
                if abs(r) > 0.7:
                    want.append((key, c, k, r))
    assert len(want) > 0
    got = got.sort_values(["key", "measure", "component"]).reset_index(drop=True)
    want = pd.DataFrame(want, columns=["key", "measure", "component", "r"]).sort_values(
        ["key", "measure", "component"]).reset_index(drop=True)
    assert got[["key", "measure", "component"]].values.tolist() == want[["key", "measure", "component"]].values.tolist()
    assert np.allclose(got["r"], want["r"])


def test_ica_station_jobs(spark):
    src = exploration.ica_sources(spark, sf_dir("sf0.001"))
    assert src.columns == ["station_id", "ts", "component", "source", "mixing", "converged"]
    stats = src.groupBy("station_id", "component").agg({"source": "avg"}).toPandas()
    assert np.allclose(stats["avg(source)"], 0, atol=1e-6)
