"""One network for all stations: at least as good as the best pair of lags, and defined for every station."""

import numpy as np
from conftest import sf_dir
from pyspark.sql import functions as F

from polycast import session
from polycast.operators import network as nw
from polycast.plans import networks, training


def _best_pair_error(rows):
    """Lowest validation error of a polynomial of two scaled lags, each fitted by least squares with a penalty."""
    fit, check = rows[rows["role"] == "train"], rows[rows["role"] == "validate"]
    scale = fit[training.FEATURES].std(ddof=0).replace(0, 1)
    x, z = ((part[training.FEATURES] - fit[training.FEATURES].mean()).to_numpy() / scale.to_numpy() for part in (fit, check))
    errors = []
    for i in range(x.shape[1]):
        for j in range(i + 1, x.shape[1]):
            a, b = (np.column_stack([np.ones(len(m)), m[:, i], m[:, j], m[:, i] * m[:, j]]) for m in (x, z))
            w = np.linalg.solve(a.T @ a + np.diag([0, 0.5, 0.5, 0.5]), a.T @ fit["label"])
            errors.append(((check["label"] - b @ w) ** 2).sum() / (check["label"] ** 2).sum())
    return min(errors)


def test_pooled_network(spark):
    data = sf_dir()
    samples = networks.complete_samples(training.with_mode1_roles(training.supervised_frame(spark, data))).toPandas()
    got = networks.pooled_network(spark, data).toPandas()
    assert len(got) == len(samples) and set(got["station_id"]) == set(samples["station_id"])
    assert got["forecast"].notna().all() and (got["role"].isna() == (got["phase"] == "test")).all()
    check = got[got["role"] == "validate"]
    error = ((check["label"] - check["forecast"]) ** 2).sum() / (check["label"] ** 2).sum()
    assert error <= _best_pair_error(samples) * (1 + 1e-9)


def test_pool_without_both_roles_has_no_network(spark):
    data = sf_dir()
    samples = networks.complete_samples(training.with_mode1_roles(training.supervised_frame(spark, data)))
    store = session.scratch_path(spark, "pool_test")
    for rows in (samples.limit(0), samples.where("role = 'train'"), samples.withColumn("label", F.lit(0.0))):
        assert not networks.store_pooled_network(rows, store, nw.NetworkParams(max_layer_count=1))
    assert not session.path_exists(spark, store)


def test_no_task_gathers_a_whole_pool_to_cut_it_into_chunks(spark):
    from polycast import session
    from polycast.operators import network

    rows = session.materialize(spark.range(200_000).selectExpr("'all' AS pool", "id AS rid", "rand(1) AS x"), "pool_rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        plan = network._spread(rows, ["pool"], "rid")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
