"""Polynomial-network jobs per station on the lagged inflow training table.

The first-layer jobs (pairwise fits, survivor selection, layer errors) expose the
building blocks on raw lags; the network jobs fit full networks per station and
return forecasts or the model tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polycast import session
from polycast.operators import logistic
from polycast.operators import moments as mo
from polycast.operators import network as nw
from polycast.operators import series_networks
from polycast.operators import supervised as sv
from polycast.plans import training
from polycast.plans.training import FEATURES, KEYS
from polycast.sources import models, readings, results

FIRST_LAYER_L2 = 0.5


def _complete(df: DataFrame) -> F.Column:
    ok = F.col("label").isNotNull()
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    return ok


def complete_samples(samples: DataFrame) -> DataFrame:
    """The samples that have their label and every lag."""
    return samples.where(_complete(samples))


def fitting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-phase samples with mode1 roles, restricted to rows with the label and every lag."""
    sup = training.supervised_frame(spark, data_dir)
    train = sup.where(F.col("phase") == "train")
    r = sv.reverse_position(KEYS, "target_ts")
    with_role = train.withColumn("role", sv.interleaved_role(r, "mode1"))
    return with_role.where(_complete(with_role))


def _first_layer(spark: SparkSession, data_dir: str, families: list[str] = mo.FAMILIES) -> DataFrame:
    rows = fitting_rows(spark, data_dir).select(*KEYS, "role", F.col("label").alias("y"),
                                                F.array(*[F.col(c) for c in FEATURES]).alias("inputs"))
    cands = nw.layer_candidates(rows, KEYS, "inputs", families, F.lit(FIRST_LAYER_L2),
                                nw.conditioning(rows, KEYS, "inputs", len(FEATURES)))
    names = F.array(*[F.lit(c) for c in FEATURES])
    return cands.select(*KEYS, F.element_at(names, F.col("i") + 1).alias("feature_a"),
                        F.element_at(names, F.col("j") + 1).alias("feature_b"), "family", "weights", "train_err",
                        "validate_err", "bias_err", "i", "j", "family_rank")


def pairwise_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge polynomial of every lag pair and family per station, with its three errors."""
    return _first_layer(spark, data_dir).select(*KEYS, "feature_a", "feature_b", "family", "weights", "train_err",
                                                "validate_err", "bias_err")


def _survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = _first_layer(spark, data_dir).withColumn("err", F.col("validate_err"))
    return nw.select_best(cands, KEYS, len(FEATURES))


def select_best_neurons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 best first-layer candidates per station by validation error."""
    return _survivors(spark, data_dir).select(*KEYS, F.col("neuron").cast("int").alias("neuron"), "feature_a",
                                              "feature_b", "family", "validate_err")


def compare_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and neuron family: candidates with a finite error, the lowest of them, and places among the 28 best."""
    cands = session.materialize(_first_layer(spark, data_dir, mo.ORDER).withColumn("err", F.col("validate_err")), "families")
    chosen = nw.select_best(cands, KEYS, len(FEATURES)).groupBy(*KEYS, "family").agg(F.count("*").alias("n_selected"))
    finite = nw.finite_col(F.col("err"))
    per_family = cands.groupBy(*KEYS, "family").agg(F.count_if(finite).alias("n_candidates"), F.min(F.when(finite, F.col("err"))).alias("best_err"))
    every = cands.select(*KEYS).distinct().select(*KEYS, F.explode(F.array(*[F.lit(f) for f in mo.ORDER])).alias("family"))
    joined = every.join(per_family, [*KEYS, "family"], "left").join(chosen, [*KEYS, "family"], "left")
    return joined.select(*KEYS, "family", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), "best_err",
                         F.coalesce("n_selected", F.lit(0)).alias("n_selected"))


def layer_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-layer error per station under the top and average layer criteria."""
    surv = _survivors(spark, data_dir)
    return surv.groupBy(*KEYS).agg(F.min("validate_err").alias("top_err"), F.min("train_err").alias("top_train_err"),
                                   F.avg("validate_err").alias("avg_err"), F.avg("train_err").alias("avg_train_err"))


# ----------------------------------------------------------------------------- full networks

def network_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All samples: train-phase rows get mode1 roles, test-phase rows the role 'test'."""
    sup = training.supervised_frame(spark, data_dir)
    return training.with_mode1_roles(sup).withColumn("role", F.coalesce(F.col("role"), F.lit("test")))


_FITTED: dict = {}


def fit_station_networks(spark: SparkSession, data_dir: str, params: nw.NetworkParams = nw.NetworkParams()):
    """Fit the station networks once per session, state of the readings and settings.

    The fitted tables live in checkpoint files of the shared work folder, so the
    report jobs of one session reuse one fit instead of repeating the layer loop.
    """
    key = (spark.sparkContext.applicationId, readings.stored_version(spark, data_dir), params)
    if key not in _FITTED:
        rows = session.materialize(network_rows(spark, data_dir), "network_rows")
        _FITTED[key] = (series_networks.fit(rows, KEYS, FEATURES, "label", "target_ts", params), rows)
    return _FITTED[key]


def fit_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a network per station with the estimator defaults and forecast every sample.

    Returns station, target day, phase, the observed label, the forecast and the kept
    depth; the test phase holds the out-of-sample forecasts.
    """
    net, rows = fit_station_networks(spark, data_dir)
    scored = net.scored.select(*KEYS, "target_ts", "prediction", (F.col("best_layer") + 1).alias("n_layers"))
    return rows.select(*KEYS, "target_ts", "phase", F.col("label").alias("observed")).join(
        scored, [*KEYS, "target_ts"], "left").select(*KEYS, "target_ts", "phase", "observed",
                                                     F.col("prediction").alias("predicted"), "n_layers")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per station, then score the test phase from the pruned model tables alone."""
    net, rows = fit_station_networks(spark, data_dir)
    test = rows.where(F.col("phase") == "test")
    out = nw.predict(net.kept_neurons(), net.models, test, KEYS, FEATURES)
    return out.select(*KEYS, "target_ts", F.col("label").alias("observed"), F.col("prediction").alias("predicted"))


def neuron_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every kept neuron for every test sample, running all preceding layers."""
    net, rows = fit_station_networks(spark, data_dir)
    test = rows.where(F.col("phase") == "test").select(*KEYS, "target_ts", *FEATURES)
    scored = nw.predict(net.kept_neurons(), net.models, test, KEYS, FEATURES, keep_values=True)
    per_layer = scored.select(*KEYS, "target_ts", F.posexplode("values").alias("layer", "__values"))
    return per_layer.select(*KEYS, "target_ts", "layer", F.posexplode("__values").alias("neuron", "value"))


def prune_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neurons reachable from each station network's output, renumbered per layer."""
    net, _ = fit_station_networks(spark, data_dir)
    return net.kept_neurons().select(*KEYS, "layer", "neuron", "family", "in1_kind", "in1_idx", "in2_kind",
                                     "in2_idx", "weights")


def _input_name(kind: str, idx: str) -> F.Column:
    names = F.array(*[F.lit(c) for c in FEATURES])
    return F.when(F.col(kind) == "feature", F.element_at(names, F.col(idx) + 1)).otherwise(
        F.concat(F.lit("neuron "), F.col(idx).cast("string")))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station network, layer and kept neuron: sizes, inputs, weights, squared weight norm and errors."""
    net, _ = fit_station_networks(spark, data_dir)
    kept = net.kept_neurons()
    sizes = kept.groupBy(*KEYS).agg(F.count("*").alias("n_neurons"))
    per_layer = kept.groupBy(*KEYS, "layer").agg(F.count("*").alias("layer_size"))
    return kept.join(net.models.select(*KEYS, (F.col("best_layer") + 1).alias("n_layers")), KEYS).join(
        sizes, KEYS).join(per_layer, [*KEYS, "layer"]).select(
        *KEYS, "n_layers", "n_neurons", "layer", "layer_size", "neuron", "family",
        _input_name("in1_kind", "in1_idx").alias("input_1"), _input_name("in2_kind", "in2_idx").alias("input_2"),
        "weights", F.aggregate("weights", F.lit(0.0), lambda a, w: a + w * w).alias("weights_sq_norm"),
        "train_err", "validate_err", "bias_err")


def model_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage edges: input feature or neuron -> neuron, and the last layer's neuron 0 -> output."""
    net, _ = fit_station_networks(spark, data_dir)
    kept = net.kept_neurons()
    node = F.concat(F.lit("L"), F.col("layer").cast("string"), F.lit(":N"), F.col("neuron").cast("string"))

    def source(kind, idx):
        prev = F.concat(F.lit("L"), (F.col("layer") - 1).cast("string"), F.lit(":N"), F.col(idx).cast("string"))
        names = F.array(*[F.lit(c) for c in FEATURES])
        return F.when(F.col(kind) == "feature", F.element_at(names, F.col(idx) + 1)).otherwise(prev)

    edges = kept.select(*KEYS, F.explode(F.array(
        F.struct(source("in1_kind", "in1_idx").alias("source"), node.alias("target")),
        F.struct(source("in2_kind", "in2_idx").alias("source"), node.alias("target")))).alias("e")).select(
        *KEYS, "e.source", "e.target")
    out_edge = kept.join(net.models.select(*KEYS, "best_layer"), KEYS).where(
        (F.col("layer") == F.col("best_layer")) & (F.col("neuron") == 0)).select(
        *KEYS, node.alias("source"), F.lit("output").alias("target"))
    return edges.unionByName(out_edge).distinct()


def layer_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of every trained layer per station network, with the chosen depth marked."""
    net, _ = fit_station_networks(spark, data_dir)
    return net.layers.join(net.models.select(*KEYS, "best_layer"), KEYS).select(
        *KEYS, "layer", "err", "train_err", (F.col("layer") == F.col("best_layer")).alias("is_best"))


def select_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layers trained, best layer and kept depth of each station network under the stop rule."""
    net, _ = fit_station_networks(spark, data_dir)
    return net.models.select(*KEYS, "n_trained", "best_layer", (F.col("best_layer") + 1).alias("n_layers"),
                             F.col("errs").alias("layer_errors"))


def refit_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-layer survivors under the bias-retrain criterion, refitted on both roles."""
    rows = fitting_rows(spark, data_dir).select(*KEYS, "role", F.col("label").alias("y"),
                                                F.array(*[F.col(c) for c in FEATURES]).alias("inputs"))
    cands = nw.layer_candidates(rows, KEYS, "inputs", mo.FAMILIES, F.lit(FIRST_LAYER_L2),
                                nw.conditioning(rows, KEYS, "inputs", len(FEATURES)), refit=True)
    surv = nw.select_best(cands.withColumn("err", F.col("bias_err")), KEYS, len(FEATURES))
    names = F.array(*[F.lit(c) for c in FEATURES])
    return surv.select(*KEYS, F.col("neuron").cast("int").alias("neuron"),
                       F.element_at(names, F.col("i") + 1).alias("feature_a"),
                       F.element_at(names, F.col("j") + 1).alias("feature_b"), "family", "weights", "refit_weights",
                       "bias_err", "validate_err")


def score_gauss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-family neuron on each station's best first-layer pair: bivariate normal density.

    Means, population deviations and the correlation come from the train-role rows;
    the density is evaluated for every sample of the training table.
    """
    best = select_best_neurons(spark, data_dir).where(F.col("neuron") == 0).select(*KEYS, "feature_a", "feature_b")
    rows = network_rows(spark, data_dir)
    names = F.array(*[F.lit(c) for c in FEATURES])
    vals = F.array(*[F.col(c) for c in FEATURES])
    pos_a = F.array_position(names, F.col("feature_a")).cast("int")
    pos_b = F.array_position(names, F.col("feature_b")).cast("int")
    uv = rows.join(best, KEYS).select(*KEYS, "target_ts", "role", "feature_a", "feature_b",
                                      F.element_at(vals, pos_a).alias("u"), F.element_at(vals, pos_b).alias("v"))
    from polycast.functions.stats import pearson
    st = uv.where(F.col("role") == "train").groupBy(*KEYS).agg(
        F.avg("u").alias("mu1"), F.avg("v").alias("mu2"), F.stddev_pop("u").alias("s1"),
        F.stddev_pop("v").alias("s2"), pearson("u", "v").alias("rho"))
    z1 = (F.col("u") - F.col("mu1")) / F.col("s1")
    z2 = (F.col("v") - F.col("mu2")) / F.col("s2")
    one = 1 - F.col("rho") * F.col("rho")
    dens = F.exp(-(z1 * z1 - 2 * F.col("rho") * z1 * z2 + z2 * z2) / (2 * one)) / (
        2 * 3.141592653589793 * F.col("s1") * F.col("s2") * F.sqrt(one))
    ok = (F.col("s1") > 0) & (F.col("s2") > 0) & (one > 0)
    return uv.join(st, KEYS).select(*KEYS, "target_ts", "feature_a", "feature_b", F.when(ok, dens).alias("density"))


def score_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigmoid-family neuron w0 + 1/(1 + exp(w1 u)(1 + exp(w2 v))) with the best linear fit's weights."""
    lin = _first_layer(spark, data_dir).where(F.col("family") == "linear").withColumn("err", F.col("validate_err"))
    best = nw.select_best(lin, KEYS, 1).select(*KEYS, "feature_a", "feature_b", "weights")
    rows = network_rows(spark, data_dir)
    names = F.array(*[F.lit(c) for c in FEATURES])
    vals = F.array(*[F.col(c) for c in FEATURES])
    u = F.element_at(vals, F.array_position(names, F.col("feature_a")).cast("int"))
    v = F.element_at(vals, F.array_position(names, F.col("feature_b")).cast("int"))
    w = F.col("weights")
    val = F.element_at(w, 1) + 1.0 / (1.0 + F.exp(F.element_at(w, 2) * u) * (1.0 + F.exp(F.element_at(w, 3) * v)))
    return rows.join(best, KEYS).select(*KEYS, "target_ts", "feature_a", "feature_b", "weights", val.alias("value"))


# ----------------------------------------------------------------------------- stored networks

def forecasting_rows(daily: DataFrame) -> DataFrame:
    """Complete samples with their roles, and each station's next day, whose role and phase are 'next'."""
    samples = training.with_mode1_roles(training.build_supervised(daily))
    samples = samples.where(_complete(samples)).withColumn("role", F.coalesce("role", F.lit("test")))
    ahead = sv.next_sample(training.prepared_series(daily), KEYS, "ts", training.VARIABLES, training.LOOK_BACK)
    return samples.unionByName(ahead.withColumn("phase", F.lit("next")).withColumn("role", F.lit("next")))


def store_station_networks(spark: SparkSession, data_dir: str, store: str) -> tuple[nw.Network, str]:
    """Fit a network per station, store them all, and return them with the path of the samples they were fitted on."""
    path, rows = session.store(forecasting_rows(readings.daily_series(spark, data_dir, training.VARIABLES)), "samples")
    net = series_networks.fit(rows, KEYS, FEATURES, "label", "target_ts")
    models.save_networks(net, store, fitted_on=fit_samples(rows))
    return net, path


def fit_samples(rows: DataFrame) -> DataFrame:
    """What a station's network depends on: its train-phase samples."""
    return rows.where("phase = 'train'").select(*KEYS, "target_ts", *FEATURES, "label")


def save_and_load_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a network per station, store them, load them in a new session and forecast all samples and the next day.

    ``fitted`` is the forecast made by the fit itself, ``loaded`` the one of the stored network.  Stations without
    both roles, or whose labels are all 0 in one, have no network and no rows.
    """
    store = session.scratch_path(spark, "networks")
    net, path = store_station_networks(spark, data_dir, store)
    later = spark.newSession()
    forecasts = models.StoredNetworks(later, store).forecast(later.read.parquet(path))
    loaded_path, _ = session.store(forecasts.select(*KEYS, "target_ts", "phase", "label", F.col("prediction").alias("loaded")),
                                   "forecasts")
    return spark.read.parquet(loaded_path).join(
        net.scored.select(*KEYS, "target_ts", F.col("prediction").alias("fitted")), [*KEYS, "target_ts"]).select(
        *KEYS, "target_ts", "phase", "label", "fitted", "loaded")


# ----------------------------------------------------------------------------- one network for all stations

POOL = "pool"


def store_pooled_network(samples: DataFrame, store: str, params: nw.NetworkParams = nw.NetworkParams()) -> bool:
    """Fit one network on the samples of all stations together and store it; False if nothing can be fitted.

    ``samples`` are complete and have a ``role``.  Both roles need a label other than 0.  Each layer is fitted on sums
    over all rows, which tasks add up in parts, so the pool may be of any size and a large station is no burden.
    """
    able = samples.agg(*[F.coalesce(F.max((F.col("role") == r) & (F.col("label") != 0)), F.lit(False)).alias(r)
                         for r in ("train", "validate")]).first()
    if not all(able):
        return False
    fitting = samples.where(F.col("role").isin("train", "validate")).withColumn(POOL, F.lit("all"))
    models.save_networks(nw.fit(fitting, [POOL], FEATURES, "label", params), store)
    return True


def pooled_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every sample of every station with one stored network, fitted on the train phase of all of them.

    Stations with too little history for a network of their own get forecasts too.  ``role`` is NULL in the test phase.
    """
    columns = [*KEYS, "target_ts", "phase", "role", "label"]
    samples = session.materialize(complete_samples(training.with_mode1_roles(training.supervised_frame(spark, data_dir))), "samples")
    store = session.scratch_path(spark, "networks")
    if not store_pooled_network(samples, store):
        return samples.select(*columns, F.lit(None).cast("double").alias("forecast")).limit(0)
    forecasts = models.StoredNetworks(spark, store).forecast(samples.withColumn(POOL, F.lit("all")))
    return forecasts.select(*columns, F.col("prediction").alias("forecast"))


# ----------------------------------------------------------------------------- the sweep

# the study's sweep grid: admix outermost, then l2, then 50 depth limits from 1 to 30
GRID_ADMIX = [False, True]
GRID_L2 = [0.01, 0.05, 0.1, 0.5, 0.9]
GRID_DEPTHS = [1 + k * 29 / 49 for k in range(50)]
SWEEP_FAMILIES = ("linear_cov", "quadratic", "cubic", "linear")
OUTPUT_LABEL = "Inflow (10³ m³/s)"


def random_split(rows: DataFrame, runs: tuple[int, ...] = (0,)) -> DataFrame:
    """The samples once for every run; a fair coin per train-phase sample, seeded by run + 10, gives its role."""
    each = rows.withColumn("run", F.explode(F.array(*[F.lit(r) for r in runs])))
    coin = F.pmod(F.xxhash64(F.col("run") + 10, "station_id", "target_ts"), F.lit(2))
    return each.withColumn("role", F.when(F.col("phase") != "train", "test").when(coin == 0, "validate").otherwise("train"))


def sweep_records(rows: DataFrame, names: DataFrame, seq_type: str) -> DataFrame:
    """Fit every setting of the sweep per run and station and return one record per setting whose forecasts are finite.

    A shallower network is a prefix of a deeper one under a fixed split, so per run and
    station only the ten (admix, l2) trainings run, all together as separate models;
    each of the 50 depth limits is then read off their layer errors and per-layer outputs.
    ``rows`` are samples with their run and role, ``names`` gives every station's dataset_name, and ``seq_type``
    says how roles were dealt.  Samples of role 'test' are forecast.
    """
    spark = rows.sparkSession
    axes = spark.createDataFrame([(a, float(l)) for a in GRID_ADMIX for l in GRID_L2], "admix_features boolean, l2 double")
    data = rows.crossJoin(F.broadcast(axes))
    keys = [*KEYS, "run", "admix_features", "l2"]
    params = nw.NetworkParams(ref_functions=SWEEP_FAMILIES, normalize=False, max_layer_count=max(GRID_DEPTHS))
    net = series_networks.fit(data, keys, FEATURES, "label", "target_ts", params, l2=F.col("l2"),
                              admix=F.col("admix_features"))
    grid = spark.createDataFrame([(i, float(d)) for i, d in enumerate(GRID_DEPTHS)], "depth_i int, depth double")
    settings = net.models.select(*keys, "errs").crossJoin(F.broadcast(grid))
    rule = nw.stop_rule_column(F.col("errs"), F.col("depth"), params.criterion_minimum_width,
                               params.stop_train_epsilon_condition)
    settings = settings.select(*keys, "depth", ((F.col("admix_features").cast("int") * len(GRID_L2)
                                                + F.array_position(F.array(*[F.lit(x) for x in GRID_L2]), F.col("l2"))
                                                - 1) * len(GRID_DEPTHS) + F.col("depth_i")).cast("int").alias("settings"),
                               rule["best_layer"].alias("best_layer"))
    settings = settings.where(F.col("best_layer") >= 0)
    test = net.scored.where(F.col("role") == "test").select(*keys, "target_ts", "y", "outputs")
    # one forecast series per distinct depth; many settings share it
    depths = settings.select(*keys, "best_layer").distinct().withColumn("__d", F.col("best_layer"))
    series = test.join(depths, keys).groupBy(*keys, "best_layer").agg(F.array_sort(F.collect_list(F.struct(
        "target_ts", "y", F.try_element_at("outputs", F.col("best_layer") + 1).alias("p")))).alias("__s"))
    series = series.join(settings, [*keys, "best_layer"])
    # features each setting's pruned network reads
    nd = net.neurons.join(depths.select(*keys, "__d"), keys)
    kept = nw.prune(nd, depths, [*keys, "__d"])
    used = kept.where(F.col("in1_kind") == "feature").select(*keys, "__d", F.col("in1_idx").alias("f")).unionByName(
        kept.where(F.col("in2_kind") == "feature").select(*keys, "__d", F.col("in2_idx").alias("f")))
    used = used.groupBy(*keys, "__d").agg(F.array_sort(F.collect_set("f")).alias("selected_indices"))
    rec = series.join(used.withColumnRenamed("__d", "best_layer"), [*keys, "best_layer"], "left").join(
        names.select("station_id", "dataset_name"), "station_id")
    params_struct = F.struct(
        F.array(*[F.lit(f) for f in SWEEP_FAMILIES]).alias("ref_functions"), F.col("admix_features"),
        F.lit(False).alias("normalize"), F.col("l2"), F.lit(seq_type).alias("seq_type"),
        F.col("depth").alias("max_layer_count"))
    rec = rec.where(F.forall("__s", lambda e: nw.finite_col(e["p"])))
    return rec.select(
        F.xxhash64("station_id", "run", "settings").alias("run_key"), "settings", "run",
        (F.col("run") + 10).alias("seed"), F.lit("poly_network").alias("estimator"),
        F.lit(OUTPUT_LABEL).alias("output"), "dataset_name",
        params_struct.alias("params"), F.array(*[F.lit(c) for c in FEATURES]).alias("feature_names"),
        F.coalesce("selected_indices", F.array().cast("array<int>")).alias("selected_indices"),
        (F.col("best_layer") + 1).cast("int").alias("n_layers"),
        F.transform("__s", lambda e: e["y"]).alias("y_test_true"),
        F.transform("__s", lambda e: e["p"]).alias("y_test_pred"),
        F.localtimestamp().alias("written_at"))


def store_records(records: DataFrame) -> DataFrame:
    """Write sweep records to a new result folder and read them back from there."""
    path = session.scratch_path(records.sparkSession, "sweep_results")
    results.write_results(records, path)
    return results.scan_results(records.sparkSession, path, schema=records.schema).select(*records.columns)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500-setting sweep of run 0 per station: one stored record per setting with finite forecasts."""
    name = F.concat(F.lit("Station "), F.col("station_code"), F.lit(" (daily) - look_back 7/H 1"))
    names = session.read_table(spark, data_dir, "stations").select("station_id", name.alias("dataset_name"))
    samples = complete_samples(training.supervised_frame(spark, data_dir))
    return store_records(sweep_records(random_split(samples), names, "random"))


def best_settings(records: DataFrame) -> DataFrame:
    """Per dataset, the record with the lowest test RMSE, ties to the lowest setting, beside the best single layer.

    single_layer_rmse is the lowest among the settings that allow one layer only.
    """
    errors = F.zip_with("y_test_true", "y_test_pred", lambda y, p: (y - p) * (y - p))
    rmse = F.sqrt(F.aggregate(errors, F.lit(0.0), lambda a, e: a + e) / F.size("y_test_true"))
    scored = records.where(F.size("y_test_true") > 0).withColumn("rmse", rmse).select(
        "dataset_name", "rmse", "settings", "params.admix_features", "params.l2", "params.max_layer_count", "n_layers",
        F.size("y_test_true").cast("long").alias("n_test"))
    best = F.min(F.struct(*scored.columns[1:])).alias("__best")
    single = F.min(F.when(F.col("max_layer_count") == min(GRID_DEPTHS), F.col("rmse"))).alias("single_layer_rmse")
    return scored.groupBy("dataset_name").agg(best, F.count("*").alias("n_stored"), single).select(
        "dataset_name", "__best.*", "n_stored", "single_layer_rmse")


def sweep_to_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw readings through the stored sweep to each station's best model and its test skill.

    The first two thirds of a station's train-phase samples fit, the rest validate.  Stations without samples in
    either role or in the test phase give no row.
    """
    samples = complete_samples(training.supervised_frame(spark, data_dir))
    role = F.when(F.col("phase") == "train", sv.prefix_role([*KEYS, "phase"], "target_ts")).otherwise("test")
    rows = session.materialize(samples.withColumn("role", role).withColumn("run", F.lit(0)), "sweep_samples")
    names = rows.select(*KEYS, F.concat(F.lit("Station "), F.col("station_id").cast("string")).alias("dataset_name")).distinct()
    best = best_settings(store_records(sweep_records(rows, names, "prefix")))
    return best.join(names, "dataset_name").select(*KEYS, "settings", "admix_features", "l2", "max_layer_count", "n_layers", "n_test",
                                                   "n_stored", "rmse", "single_layer_rmse")


# ----------------------------------------------------------------------------- classifier

def classifier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with the encoded rise/fall code as ``label_code``; train-phase rows get mode1 roles."""
    sup = training.supervised_frame(spark, data_dir)
    coded = training.encoded_labels(sup).where(F.col("code").isNotNull())
    with_roles = training.with_mode1_roles(coded).withColumn("role", F.coalesce(F.col("role"), F.lit("test")))
    return with_roles.withColumn("classes", sv.seen_classes(KEYS, "class", F.col("phase") == "train"))


def _logistic_layer(spark: SparkSession, data_dir: str, families: list[str], every_criterion: bool = False) -> DataFrame:
    """Logistic candidates of every lag pair per station, with the names of their features."""
    rows = classifier_rows(spark, data_dir).where(F.col("role").isin("train", "validate"))
    rows = rows.where(_complete(rows)).select(*KEYS, "role", F.col("code").alias("y"), F.array(*[F.col(c) for c in FEATURES]).alias("inputs"))
    names = F.array(*[F.lit(c) for c in FEATURES])
    return logistic.layer_logistic(rows, KEYS, "inputs", families, F.lit(FIRST_LAYER_L2), every_criterion=every_criterion).select(
        "*", F.element_at(names, F.col("i") + 1).alias("feature_a"), F.element_at(names, F.col("j") + 1).alias("feature_b"))


def pairwise_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic polynomial of every lag pair and family per station on the rise/fall code."""
    return _logistic_layer(spark, data_dir, mo.FAMILIES).select(*KEYS, "feature_a", "feature_b", "family", "weights", "logloss_err")


def classifier_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-layer neurons of each station's classifier under each selection criterion, with the weights then in force.

    'validate' ranks by log loss on the validate samples, 'bias' and 'bias_retrain' by how far fits on either role
    disagree, 'validate_bias' by the mean of the two.  'bias_retrain' puts the weights fitted on both roles in force.
    Stations where a role lacks a class give no rows.
    """
    both_classes = classifier_rows(spark, data_dir)
    both_classes = both_classes.where(_complete(both_classes) & F.col("role").isin("train", "validate")).groupBy(*KEYS).agg(
        F.count_distinct("role", "code").alias("__kinds")).where("__kinds = 4").select(*KEYS)
    cands = session.materialize(_logistic_layer(spark, data_dir, mo.FAMILIES, every_criterion=True).withColumnRenamed(
        "logloss_err", "validate_err").join(both_classes, KEYS, "left_semi"), "criteria")
    criteria = F.explode(F.array(*[F.struct(F.lit(c).alias("criterion"), nw.criterion_error(c).alias("err"))
                                   for c in ("validate", "bias", "validate_bias", "bias_retrain")])).alias("__c")
    weights = F.when(F.col("criterion") == "bias_retrain", F.col("refit_weights")).otherwise(F.col("weights"))
    best = nw.select_best(cands.select("*", criteria).select("*", "__c.*"), [*KEYS, "criterion"], len(FEATURES))
    return best.select(*KEYS, "criterion", F.col("neuron").cast("int").alias("neuron"), "feature_a", "feature_b", "family", "err",
                       weights.alias("weights"))


_CLASSIFIERS: dict = {}


def fit_station_classifiers(spark: SparkSession, data_dir: str, params: nw.NetworkParams = nw.NetworkParams()):
    """Fit one binary network classifier per station on the rise/fall code, once per session and state of the readings.

    Every neuron is an L2 logistic polynomial of its two inputs, so each layer's output
    is a probability; layers are ranked by validation log loss divided by the number of
    positives, under the same stop rule and admixing as the regressor.
    """
    key = (spark.sparkContext.applicationId, readings.stored_version(spark, data_dir), params)
    if key not in _CLASSIFIERS:
        rows = session.materialize(classifier_rows(spark, data_dir), "classifier_rows")
        _CLASSIFIERS[key] = (series_networks.fit(rows, KEYS, FEATURES, "code", "target_ts", params, classifier=True), rows)
    return _CLASSIFIERS[key]


def _decoded(p: F.Column) -> F.Column:
    """The class name of a class-1 probability: the larger sorted train class above 0.5."""
    return F.when(p > 0.5, F.element_at("classes", 2)).when(p.isNotNull(), F.element_at("classes", 1))


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier per station and report every sample's class-1 probability and decoded class.

    Returns station, target day, phase, role, observed class and code, the probability,
    the predicted class and the kept depth; test-phase rows are out of sample.
    """
    net, rows = fit_station_classifiers(spark, data_dir)
    scored = net.scored.select(*KEYS, "target_ts", F.col("prediction").alias("probability"),
                               (F.col("best_layer") + 1).alias("n_layers"))
    out = rows.select(*KEYS, "target_ts", "phase", "role", F.col("class").alias("observed_class"),
                      F.col("code").alias("observed_code"), "classes").join(scored, [*KEYS, "target_ts"], "left")
    return out.select(*KEYS, "target_ts", "phase", "role", "observed_class", "observed_code", "probability",
                      _decoded(F.col("probability")).alias("predicted_class"), "n_layers")


def _classifier_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    net, rows = fit_station_classifiers(spark, data_dir)
    test = rows.where(F.col("phase") == "test")
    return nw.predict(net.kept_neurons(), net.models, test, KEYS, FEATURES, squash=nw.sigmoid)


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of every test sample, scored from the pruned classifier tables alone."""
    out = _classifier_test_scores(spark, data_dir)
    return out.select(*KEYS, "target_ts", F.col("prediction").alias("probability"))


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded class of every test sample: the second sorted train class when its probability exceeds 0.5."""
    out = _classifier_test_scores(spark, data_dir)
    return out.select(*KEYS, "target_ts", F.col("class").alias("observed_class"),
                      F.col("prediction").alias("probability"), _decoded(F.col("prediction")).alias("predicted_class"))
