"""The sweep's stored records against single fits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from polycast.operators import network as nw
from polycast.operators import series_networks
from polycast.plans import networks
from polycast.plans.training import FEATURES, KEYS


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up samples of two stations; the second has a test sample far outside the range of doubles' cubes."""
    rng = np.random.default_rng(31)
    found = []
    for station in (1, 2):
        x = rng.normal(size=(120, len(FEATURES)))
        x[110, 0] = 1e200 if station == 2 else 1.0
        y = x[:, 0] * x[:, 1] + x[:, 2] + 0.2 * rng.normal(size=120)
        found += [(station, n, "train" if n < 60 else "validate" if n < 90 else "test", 0, float(min(y[n], 9.0)), *map(float, x[n])) for n in range(120)]
    frame = spark.createDataFrame(found, f"station_id long, n int, role string, run int, label double, {', '.join(f'{f} double' for f in FEATURES)}")
    return frame.withColumn("target_ts", F.date_add(F.lit("2005-01-01").cast("date"), "n")).drop("n")


def test_records_equal_separate_fits_and_leave_out_what_is_not_finite(spark, rows):
    names = rows.select("station_id", F.concat(F.lit("Station "), "station_id").alias("dataset_name")).distinct()
    records = networks.store_records(networks.sweep_records(rows, names, "prefix")).persist()
    found = {(r.dataset_name, r.settings): r for r in records.collect()}
    stored = [s for name, s in found if name == "Station 1"]
    left_out = sorted(set(range(500)) - set(stored))
    assert len(stored) > 400 and left_out and {s for name, s in found if name == "Station 2"} < set(range(500))
    assert all(math.isfinite(p) for r in found.values() for p in r.y_test_pred)
    for setting in (0, max(s for s in stored if s < 250), max(stored), left_out[0]):
        params = nw.NetworkParams(ref_functions=networks.SWEEP_FAMILIES, normalize=False, admix_features=setting >= 250,
                                  l2=networks.GRID_L2[setting // 50 % 5], max_layer_count=networks.GRID_DEPTHS[setting % 50])
        alone = series_networks.fit(rows.where("station_id = 1"), KEYS, FEATURES, "label", "target_ts", params)
        forecasts = [r.prediction for r in alone.scored.where("role = 'test'").orderBy("target_ts").collect()]
        if setting in left_out:
            assert not all(p is not None and math.isfinite(p) for p in forecasts)
            continue
        record = found["Station 1", setting]
        assert (record.params.admix_features, record.params.l2) == (params.admix_features, params.l2)
        assert np.allclose(forecasts, record.y_test_pred) and record.n_layers == alone.models.first()["best_layer"] + 1
    best = {r.dataset_name: r for r in networks.best_settings(records).collect()}
    rmse = {k: np.sqrt(np.mean((np.array(r.y_test_true) - r.y_test_pred) ** 2)) for k, r in found.items()}
    name = "Station 1"
    assert best[name].rmse == pytest.approx(min(v for k, v in rmse.items() if k[0] == name)) and best[name].n_stored == len(stored)
    assert best[name].single_layer_rmse == pytest.approx(min(v for k, v in rmse.items() if k[0] == name and k[1] % 50 == 0))
    assert best[name].rmse <= best[name].single_layer_rmse
