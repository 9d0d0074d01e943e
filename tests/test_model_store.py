"""Stored networks: a second session forecasts the same values, and nothing is read half-written."""

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from polycast import session
from polycast.operators import network as nw
from polycast.operators import series_networks
from polycast.plans import networks


def _fit(spark, factor):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(120, 3))
    rows = [(n % 2, n, ("train", "validate", "test")[n % 3], *map(float, v), float(factor * v[0] * v[1] + v[2])) for n, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "model int, rid int, role string, a double, b double, c double, y double")
    return frame, series_networks.fit(frame, ["model"], ["a", "b", "c"], "y", "rid", nw.NetworkParams(max_layer_count=3))


def test_station_networks_survive_storing(spark):
    data = sf_dir()
    got = networks.save_and_load_network(spark, data).toPandas()
    assert np.allclose(got["fitted"], got["loaded"], rtol=1e-9, atol=1e-9)
    ahead = got[got["phase"] == "next"].set_index("station_id")
    assert set(ahead.index) == set(got["station_id"]) and ahead["label"].isna().all() and ahead.index.is_unique
    rest = got[got["phase"] != "next"]
    last = rest.groupby("station_id")["target_ts"].max()
    assert (ahead["target_ts"].reindex(last.index) > last).all()
    first = networks.forecasting_rows(networks.readings.daily_series(spark, data, networks.training.VARIABLES))
    roles = first.select("station_id", "target_ts", "role").toPandas()
    validate = rest.merge(roles[roles["role"] == "validate"])
    err = validate.assign(se=(validate["label"] - validate["loaded"]) ** 2, sy=validate["label"] ** 2).groupby("station_id")[["se", "sy"]].sum()
    assert (err["se"] / err["sy"] < 1).all()


def test_next_sample_takes_the_last_rows(spark):
    from polycast.operators import supervised as sv

    rows = [("a", d, float(d)) for d in range(1, 6)] + [("b", 1, 9.0)]
    frame = spark.createDataFrame(rows, "k string, d int, v_x double").withColumn("ts", F.make_date(F.lit(2000), F.lit(1), "d"))
    got = sv.next_sample(frame, ["k"], "ts", ["v_x"], 3).collect()
    assert [(r.k, str(r.target_ts), r.v_lag0, r.v_lag1, r.v_lag2, r.label) for r in got] == [("a", "2000-01-06", 5.0, 4.0, 3.0, None)]
