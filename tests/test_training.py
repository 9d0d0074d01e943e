import re

import pytest
from conftest import sf_dir, write_feed
from oracle import assert_same, duck
from pyspark.sql import functions as F

from polycast.operators import network as nw
from polycast.operators import series
from polycast.operators import supervised as sv
from polycast.plans import networks, training

ST = ["station_id", "target_ts"]
CASES = [
    (training.supervised_table, training.SUPERVISED_TABLE_SQL, ST),
    (training.target_correlation, training.TARGET_CORRELATION_SQL, ["station_id", "feature"]),
    (training.expand_unary, training.EXPAND_UNARY_SQL, ST + ["feature"]),
    (training.check_training_table, training.CHECK_TRAINING_TABLE_SQL, ["station_id"]),
    (training.sliding_windows, training.SLIDING_WINDOWS_SQL, ["station_id", "start_ts"]),
    (training.exogenous_windows, training.EXOGENOUS_WINDOWS_SQL, ["station_id", "start_ts"]),
    (training.split_interleaved, training.SPLIT_INTERLEAVED_SQL, ST + ["mode"]),
    (training.split_explicit, training.SPLIT_EXPLICIT_SQL, ST),
    (training.split_prefix, training.SPLIT_PREFIX_SQL, ST),
    (training.standardize, training.STANDARDIZE_SQL, ST + ["feature"]),
    (training.encode_labels, training.ENCODE_LABELS_SQL, ST),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, keys):
    data = sf_dir(folder)
    assert_same(job(spark, data), duck(data, sql), keys, tol=1e-9)


def test_interpolation_example(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(vals)], "k string, t int, v double")
    out = series.interpolate_linear(df, ["k"], "t", ["v"], count_col="n").orderBy("t").collect()
    assert [r["v"] for r in out] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert [r["n"] for r in out] == [0, 0, 1, 1, 0, 1]


def test_toy_windows(spark):
    rows = [("s", i, float(i), float(10 + i), float(20 + i), float(30 + i), float(60 + 4 * i)) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, t int, a double, b double, c double, d double, y double")
    out = sv.windows(df, ["k"], "t", ["a", "b", "c", "d", "y"], "y", 3, 1).orderBy("start_ts").collect()
    assert len(out) == 7
    first = [v for step in out[0]["x"] for v in step]
    # rows i..i+L-1 of all variables; flattened variable-major this is 0,1,2,10,11,12,...
    assert sorted(first) == sorted([0, 1, 2, 10, 11, 12, 20, 21, 22, 30, 31, 32, 60, 64, 68])
    assert out[0]["y"] == [72.0] and out[-1]["y"] == [96.0]


def test_interleaved_modes_eight_rows(spark):
    df = spark.createDataFrame([("a", i) for i in range(8)], "k string, t int")
    r = sv.reverse_position(["k"], "t")
    got = {}
    for mode in sv.INTERLEAVED_MODES:
        rows = df.select("t", sv.interleaved_role(r, mode).alias("role")).orderBy("t").collect()
        got[mode] = "".join("T" if x["role"] == "train" else "V" for x in rows)
    assert got == {"mode1": "TVTVTVTV", "mode2": "VTVTVTVT", "mode3_1": "TVTTVTTV", "mode3_2": "VTVVTVVT",
                   "mode4_1": "TTTVTTTV", "mode4_2": "VVVTVVVT"}


def test_random_split_is_repeatable_and_fair(spark):
    df = spark.range(4000).select((F.col("id") % 3).alias("station_id"), F.col("id").alias("target_ts"))
    a = df.select("*", sv.random_role(7, "station_id", "target_ts").alias("r"))
    b = df.repartition(5).select("*", sv.random_role(7, "station_id", "target_ts").alias("r"))
    assert a.join(b, ["station_id", "target_ts"]).where(a.r != b.r).count() == 0
    share = a.where("r = 'validate'").count() / 4000
    assert abs(share - 0.5) < 4 / 4000 ** 0.5
    c = df.select("*", sv.random_role(8, "station_id", "target_ts").alias("r"))
    agree = a.join(c, ["station_id", "target_ts"]).where(a.r == c.r).count() / 4000
    assert abs(agree - 0.5) < 0.05


def test_expand_pairs_matches_sql_in_aggregate(spark):
    data = sf_dir("odd")
    agg = "SELECT feature_a, feature_b, count(*) AS n, count(prod) AS n_prod, sum(prod) AS s_prod, " \
          "count(pow_ab) AS n_ab, sum(pow_ab) AS s_ab, count(pow_ba) AS n_ba, sum(pow_ba) AS s_ba " \
          "FROM x GROUP BY feature_a, feature_b"
    training.expand_pairs(spark, data).createOrReplaceTempView("x")
    got = spark.sql(agg)
    want = duck(data, f"WITH x AS ({training.EXPAND_PAIRS_SQL}) " + agg)
    assert_same(got, want, ["feature_a", "feature_b"], tol=1e-9)


def test_expand_pairs_shape(spark):
    out = training.expand_pairs(spark, sf_dir("sf0.001"))
    n = training.supervised_frame(spark, sf_dir("sf0.001")).count()
    assert out.count() == 378 * n
    assert out.where(F.isnan("pow_ab") | F.isnan("pow_ba")).count() == 0


def test_more_readings_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    from polycast import session
    from polycast.sources import readings

    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    feed = spark.range(1000).selectExpr("id AS reading_id", "id % 100 AS station_id", "concat('1/', 1 + id div 100, '/2001') AS day",
                                        "timestamp'2001-02-01 00:00:00' AS received_at", "1.0D AS rain_mm")
    feed.write.parquet(str(tmp_path / "gauge_readings.parquet"))
    daily = readings.daily_series(spark, str(tmp_path), ["rain_mm"])
    assert daily.rdd.getNumPartitions() == 20 and daily.count() == 1000


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_roles_and_lags_share_the_order_that_gap_filling_leaves(spark, tmp_path):
    write_feed(spark, tmp_path)
    samples = training.with_mode1_roles(training.supervised_frame(spark, str(tmp_path)))
    # one sort for the latest readings and the last known values, one for all that looks back
    assert len(re.findall(r"\bSort \[", _plan(samples))) == 2
    station = [r.role for r in samples.where("station_id = 7").orderBy("target_ts").collect()]
    assert station == ["validate" if n % 2 == 0 else "train" for n in range(len(station))][::-1] and len(station) == 13


def test_classifier_samples_are_built_once(spark, tmp_path):
    write_feed(spark, tmp_path)
    assert len(re.findall(r"\bFileScan\b", _plan(networks.classifier_rows(spark, str(tmp_path))))) == 1


def test_network_samples_are_stored_before_they_are_fitted(spark, tmp_path):
    write_feed(spark, tmp_path)
    _, rows = networks.fit_station_networks(spark, str(tmp_path), nw.NetworkParams(max_layer_count=1))
    assert "Window" not in _plan(rows)


def test_rows_without_a_key_get_no_class_code(spark):
    rows = spark.createDataFrame([(1, "a", True), (1, "b", True), (1, "c", False), (None, "a", True), (2, "a", False)], "k int, c string, fit boolean")
    coded = {(r.k, r.c): r.code for r in sv.encode_two_classes(rows, ["k"], "c", F.col("fit")).collect()}
    assert coded == {(1, "a"): 0.0, (1, "b"): 1.0, (1, "c"): None, (None, "a"): None, (2, "a"): None}
