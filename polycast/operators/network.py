"""Self-organising polynomial networks (GMDH) fitted layer by layer with Spark aggregations.

Each layer fits a small polynomial (a *neuron*) to every pair of its inputs, scores it
on held-out rows, keeps the best ``k`` and feeds their outputs (plus, with admixing,
the original features) to the next layer, until the stop rule fires.  Many networks
are fitted at once: every distinct value of the ``keys`` columns is its own model.

Per layer, data rows never leave the executors: one pass turns partitions into pair
moments (see :mod:`polycast.operators.moments`), a grouped aggregate adds them up per
model, role and pair, and the solves run per model over those moments only.  Ranking,
the stop rule and the next layer's inputs are DataFrame expressions; each layer's data
is checkpointed into the shared work folder so lineage stays short however deep the
network grows.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polycast import session
from polycast.operators import moments as mo

log = logging.getLogger(__name__)

#: Outputs of two layers that differ by less, relative to their size, count as the same.
SAME_OUTPUT = 1e-9

#: Rows of one model that a task takes together; each such chunk emits sums for every input pair once.
CHUNK_ROWS = 4_000

CRITERIA = {"validate", "bias", "validate_bias", "bias_retrain", "bias_refit"}


@dataclass(frozen=True)
class NetworkParams:
    """Settings of a network; defaults follow the study's estimator."""

    ref_functions: tuple[str, ...] = ("linear_cov",)
    criterion_type: str = "validate"
    max_layer_count: float = 50
    admix_features: bool = True
    manual_best_neurons_selection: bool = False
    min_best_neurons_count: int = 5
    max_best_neurons_count: int = 10_000_000
    criterion_minimum_width: int = 5
    stop_train_epsilon_condition: float = 0.001
    normalize: bool = True
    layer_err_criterion: str = "top"
    l2: float = 0.5
    keep_partial_neurons: bool = False

    def families(self) -> list[str]:
        chosen = {mo.family_name(f) for f in self.ref_functions}
        # candidates are generated in a fixed family order whatever order was given
        return [f for f in mo.ORDER if f in chosen]

    def criterion(self) -> str:
        c = "bias_retrain" if self.criterion_type == "bias_refit" else self.criterion_type
        if c not in CRITERIA:
            raise ValueError(f"unknown criterion {self.criterion_type!r}")
        return c

    def survivors(self, n_features: int) -> int:
        k = n_features
        if self.manual_best_neurons_selection:
            k = min(max(k, self.min_best_neurons_count), self.max_best_neurons_count)
        return k


@dataclass
class Network:
    """A fitted set of networks as tables keyed by the model keys."""

    keys: list[str]
    features: list[str]
    params: NetworkParams
    models: DataFrame       # keys, mean, scale, best_layer, n_trained
    layers: DataFrame       # keys, layer, err, train_err, avg/top parts
    neurons: DataFrame      # keys, layer, neuron, family, in1_kind, in1_idx, in2_kind, in2_idx, weights, errors
    candidates: list[DataFrame] = field(default_factory=list)
    scored: DataFrame | None = None  # rows with outputs per layer

    def kept_neurons(self) -> DataFrame:
        """The neurons of the chosen depth, pruned to those the output reaches unless asked to keep all."""
        upto = self.neurons.join(self.models.select(*self.keys, "best_layer"), self.keys).where(
            F.col("layer") <= F.col("best_layer")).drop("best_layer")
        if self.params.keep_partial_neurons:
            return upto
        return prune(upto, self.models.select(*self.keys, "best_layer"), self.keys)


# ----------------------------------------------------------------------------- stop rule

def stop_rule(errors: Sequence[float], max_layer_count: float = 50, width: int = 5,
              epsilon: float = 0.001) -> tuple[int, int]:
    """(layers trained, best layer) for a sequence of layer errors, as the estimator applies it."""
    best, best_err = -1, float("inf")
    for t, e in enumerate(errors):
        m = best_err
        stop = False
        if e < m:
            if t > 0 and (m - e) / m < epsilon:
                stop = True
            best, best_err = t, e
        elif e > m and t - best >= width:
            stop = True
        if t >= max_layer_count - 1:
            stop = True
        if stop:
            return t + 1, best
    return len(errors), best


def stop_rule_column(errs: Column, max_layer_count: Column | float, width: int, epsilon: float) -> Column:
    """The stop rule over an array column of layer errors: struct(n_trained, best_layer, stopped)."""
    mlc = max_layer_count if isinstance(max_layer_count, Column) else F.lit(float(max_layer_count))
    start = F.struct(F.lit(-1).alias("best"), F.lit(float("inf")).alias("best_err"), F.lit(-1).alias("stop_at"))

    def step(acc, t):
        e = F.try_element_at(errs, t + 1)
        m = acc["best_err"]
        better = e < m
        stop = ((e > m) & (t - acc["best"] >= width)) | ((t > 0) & better & ((m - e) / m < epsilon)) | (t >= mlc - 1)
        done = acc["stop_at"] >= 0
        return F.when(done, acc).otherwise(F.struct(
            F.when(better, t).otherwise(acc["best"]).alias("best"),
            F.when(better, e).otherwise(m).alias("best_err"),
            F.when(stop, t).otherwise(F.lit(-1)).alias("stop_at"),
        ))

    steps = F.when(F.size(errs) > 0, F.sequence(F.lit(0), F.size(errs) - 1)).otherwise(F.array().cast("array<int>"))
    res = F.aggregate(steps, start, step)
    stopped = res["stop_at"] >= 0
    n_trained = F.when(stopped, res["stop_at"] + 1).otherwise(F.size(errs))
    return F.struct(n_trained.alias("n_trained"), res["best"].alias("best_layer"), stopped.alias("stopped"))


# ----------------------------------------------------------------------------- scoring

def poly_value(w: Column, u: Column, v: Column, size: int = 10) -> Column:
    """w . basis(u, v) over the first ``size`` cubic terms; w is padded (unused terms have weight 0)."""
    terms = [F.lit(1.0), u, v, u * v, u * u, v * v, u * u * u, u * u * v, u * v * v, v * v * v][:size]
    out = None
    for k, t in enumerate(terms):
        part = F.element_at(w, k + 1) * t
        out = part if out is None else out + part
    return out


def neuron_value(family: Column, w: Column, u: Column, v: Column, size: int = 10) -> Column:
    """Output of a neuron of any family; ``w`` is padded."""
    w1, w2, w3, w4, w5 = (F.element_at(w, k) for k in range(1, 6))
    a, b, rest = (u - w1) / w3, (v - w2) / w4, 1 - w5 * w5
    density = F.exp(-(a * a - 2 * w5 * a * b + b * b) / (2 * rest)) / (2 * math.pi * w3 * w4 * F.sqrt(rest))
    first, second = F.exp(w2 * u), F.exp(w3 * v)
    too_large = (first == float("inf")) | (second == float("inf"))
    step = w1 + F.when(too_large, 0.0).otherwise(1 / (1 + first * (1 + second)))
    return F.when(family == "gauss", density).when(family == "sigmoid", step).otherwise(poly_value(w, u, v, size))


def pad_weights(w: Column) -> Column:
    return F.concat(w, F.array_repeat(F.lit(0.0), F.lit(10) - F.size(w)))


def sigmoid(z: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-z))


# ----------------------------------------------------------------------------- fitting

CANDIDATE_SCHEMA_FIELDS = [
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("family_rank", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("train_err", T.DoubleType()),
    T.StructField("validate_err", T.DoubleType()),
    T.StructField("bias_err", T.DoubleType()),
    T.StructField("refit_weights", T.ArrayType(T.DoubleType())),
    T.StructField("other_weights", T.ArrayType(T.DoubleType())),
]


def _moment_schema(key_fields: list[T.StructField], columns: list[str]) -> T.StructType:
    fields = list(key_fields) + [T.StructField("role", T.StringType()), T.StructField("i", T.IntegerType()),
                                 T.StructField("j", T.IntegerType()), T.StructField("n", T.DoubleType()),
                                 T.StructField("syy", T.DoubleType())]
    fields += [T.StructField(c, T.DoubleType()) for c in columns]
    fields += [T.StructField(c, T.DoubleType()) for c in ("cu", "su", "cv", "sv")]
    return T.StructType(fields)


def _ridge_solver(keys: list[str], families: list[str], refit: bool):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        l2 = float(pdf["__l2"].iloc[0])
        t = pdf[pdf["role"] == "train"].sort_values(["i", "j"])
        v = pdf[pdf["role"] == "validate"].sort_values(["i", "j"])
        both = t.merge(v[["i", "j"]], on=["i", "j"])
        if both.empty:
            return pd.DataFrame(columns=keys + [f.name for f in CANDIDATE_SCHEMA_FIELDS])
        t = t.merge(both[["i", "j"]], on=["i", "j"])
        v = v.merge(both[["i", "j"]], on=["i", "j"])
        frames = []
        for rank, rec in enumerate(mo.ridge_candidates(t, v, families, l2, refit=refit)):
            fr = pd.DataFrame({
                "i": t["i"].to_numpy(), "j": t["j"].to_numpy(), "family": rec["family"],
                "family_rank": mo.ORDER.index(rec["family"]),
                "weights": list(rec["weights"]), "train_err": rec["train_err"],
                "validate_err": rec["validate_err"], "bias_err": rec["bias_err"],
                "refit_weights": list(rec["refit_weights"]) if refit else None,
                "other_weights": list(rec["other_weights"]) if rec["family"] in mo.SHAPES else None,
            })
            frames.append(fr)
        out = pd.concat(frames, ignore_index=True)
        for k, val in key_vals.items():
            out.insert(0, k, val)
        return out

    return solve


def conditioning(rows: DataFrame, keys: list[str], inputs: str, width: int) -> DataFrame:
    """Per-model mean and deviation of every position of the input array (deviation 0 -> 1).

    ``width`` is the length of the longest array; shorter ones give shorter results.
    """
    at = [F.try_element_at(inputs, F.lit(n + 1)) for n in range(width)]
    per = rows.groupBy(*keys).agg(F.max(F.size(inputs)).alias("__size"),
                                  *[F.avg(x).alias(f"__c{n}") for n, x in enumerate(at)],
                                  *[F.stddev_pop(x).alias(f"__s{n}") for n, x in enumerate(at)])
    scale = [F.when(F.col(f"__s{n}") > 0, F.col(f"__s{n}")).otherwise(1.0) for n in range(width)]
    return per.select(*keys, F.slice(F.array(*[f"__c{n}" for n in range(width)]), 1, F.col("__size")).alias("__c"),
                      F.slice(F.array(*scale), 1, F.col("__size")).alias("__s"))


def layer_candidates(rows: DataFrame, keys: list[str], inputs: str, families: list[str], l2: Column,
                     cond: DataFrame, refit: bool = False) -> DataFrame:
    """Ridge fits and errors of every input pair and family, per model.

    ``rows`` carries ``role`` ('train' / 'validate' rows are used), the label ``y`` and the
    array column ``inputs``; ``l2`` is constant per model and ``cond`` holds the shift ``__c`` and scale
    ``__s`` of every input (see :func:`conditioning`).  Returns keys, i, j, family, family_rank, weights, the three
    errors and (with ``refit``) the weights fitted on both roles.
    """
    complete = F.forall(inputs, lambda x: x.isNotNull() & ~F.isnan(x))
    fit = rows.where(F.col("role").isin("train", "validate") & F.col("y").isNotNull() & complete).select(
        *keys, "role", F.col(inputs).alias("x"), "y", l2.cast("double").alias("__l2"))
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    model, columns = [*keys, "__l2"], mo.needed_moments(families)
    partial = fit.join(cond, keys).mapInPandas(
        mo.moments_mapper(model, columns), _moment_schema([*key_fields, T.StructField("__l2", T.DoubleType())], columns))
    summed = partial.groupBy(*model, "role", "i", "j", "cu", "su", "cv", "sv").agg(
        F.sum("n").alias("n"), F.sum("syy").alias("syy"), *[F.sum(c).alias(c) for c in columns])
    schema = T.StructType(key_fields + CANDIDATE_SCHEMA_FIELDS)
    cands = summed.groupBy(*keys).applyInPandas(_ridge_solver(keys, families, refit), schema)
    if not set(families) & set(mo.SHAPES):
        return cands.drop("other_weights")
    cands = session.materialize(cands, "net_candidates")
    errors = _shape_errors(fit.drop("__l2"), cands.where(F.col("family").isin(mo.SHAPES)), keys)
    named = [c for c in cands.columns if c not in ("train_err", "validate_err", "bias_err", "other_weights")]
    polynomials = cands.where(~F.col("family").isin(mo.SHAPES)).drop("other_weights")
    return polynomials.unionByName(cands.select(*named).join(errors, [*keys, "i", "j", "family"]))


def _shape_errors(fit: DataFrame, cands: DataFrame, keys: list[str]) -> DataFrame:
    """Errors of gauss and sigmoid neurons: each task scores all of a model's on a chunk of its rows."""
    chunks = fit.groupBy(*keys).agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("__chunks"))
    rows = fit.join(chunks, keys).withColumn("__chunk", F.pmod(F.monotonically_increasing_id(), "__chunks")).drop("__chunks")
    sent = cands.select(*keys, "i", "j", "family", "weights", "other_weights").join(chunks, keys).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), F.col("__chunks") - 1))).drop("__chunks")
    fields = [f for f in fit.schema.fields if f.name in keys]
    schema = T.StructType(fields + T._parse_datatype_string(
        "i int, j int, family string, " + ", ".join(f"{c} double" for c in mo.SHAPE_SUMS)).fields)

    def score(own: pd.DataFrame, neurons: pd.DataFrame) -> pd.DataFrame:
        if own.empty or neurons.empty:
            return pd.DataFrame(columns=schema.names)
        x, y, train = np.stack(own["x"]).astype(float), own["y"].to_numpy(float), (own["role"] == "train").to_numpy()
        found = [mo.shape_sums(family, x, y, train, g["i"].to_numpy(), g["j"].to_numpy(), np.stack(g["weights"]).astype(float),
                               np.stack(g["other_weights"]).astype(float)) for family, g in neurons.groupby("family")]
        return pd.concat(found).assign(**{k: own[k].iloc[0] for k in keys})[schema.names]

    sums = rows.groupBy(*keys, "__chunk").cogroup(sent.groupBy(*keys, "__chunk")).applyInPandas(score, schema).groupBy(
        *keys, "i", "j", "family").agg(*[F.sum(c).alias(c) for c in mo.SHAPE_SUMS])
    errors = mo.shape_errors({c: F.nullif(F.col(c), F.lit(0.0)) if c.endswith("yy") else F.col(c) for c in mo.SHAPE_SUMS})
    return sums.select(*keys, "i", "j", "family", *[e.alias(c) for c, e in errors.items()])


def criterion_error(criterion: str) -> Column:
    v, b = F.col("validate_err"), F.col("bias_err")
    if criterion == "validate":
        return v
    if criterion in ("bias", "bias_retrain"):
        return b
    return (v + b) / 2.0


def finite_col(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def select_best(cands: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Stable top-k per model by (err, i, j, family order), dropping non-finite errors; adds ``neuron``."""
    w = Window.partitionBy(*keys).orderBy("err", "i", "j", "family_rank")
    ok = cands.where(finite_col(F.col("err")))
    return ok.withColumn("neuron", F.row_number().over(w) - 1).where(F.col("neuron") < k)


def layer_errors(surv: DataFrame, keys: list[str], how: str) -> DataFrame:
    agg = surv.groupBy(*keys).agg(
        F.min("err").alias("top_err"), F.min("train_err").alias("top_train_err"),
        F.avg("err").alias("avg_err"), F.avg("train_err").alias("avg_train_err"),
        F.count("*").alias("n_neurons"))
    err = F.col("top_err") if how == "top" else F.col("avg_err")
    tr = F.col("top_train_err") if how == "top" else F.col("avg_train_err")
    return agg.select("*", err.alias("err"), tr.alias("train_err"))


def standardize_arrays(rows: DataFrame, keys: list[str], features: list[str], normalize: bool):
    """x0 = features as an array, z-scored with train-role mean and population deviation."""
    if not normalize:
        stats = rows.select(*keys).distinct().select(
            *keys, F.array_repeat(F.lit(0.0), len(features)).alias("mean"),
            F.array_repeat(F.lit(1.0), len(features)).alias("scale"))
    else:
        tr = rows.where(F.col("role") == "train")
        stats = tr.groupBy(*keys).agg(*[F.avg(c).alias(f"__m{n}") for n, c in enumerate(features)],
                                      *[F.stddev_pop(c).alias(f"__s{n}") for n, c in enumerate(features)])
        stats = stats.select(
            *keys,
            F.array(*[F.coalesce(F.col(f"__m{n}"), F.lit(0.0)) for n in range(len(features))]).alias("mean"),
            F.array(*[F.when(F.col(f"__s{n}") > 0, F.col(f"__s{n}")).otherwise(1.0)
                      for n in range(len(features))]).alias("scale"))
    return stats


def apply_scaling(rows: DataFrame, stats: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    joined = rows.join(stats, keys)
    x0 = F.array(*[(F.col(c).cast("double") - F.element_at("mean", n + 1)) / F.element_at("scale", n + 1)
                   for n, c in enumerate(features)])
    return joined.withColumn("x0", x0).drop("mean", "scale")


def _inputs_of(kind_prev_size: Column, i: Column) -> tuple[Column, Column]:
    kind = F.when(i < kind_prev_size, F.lit("neuron")).otherwise(F.lit("feature"))
    idx = F.when(i < kind_prev_size, i).otherwise(i - kind_prev_size)
    return kind, idx


def fit(samples: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
        params: NetworkParams = NetworkParams(), row_id: str | None = None, l2: Column | None = None,
        admix: Column | None = None, classifier=None) -> Network:
    """Fit one network per distinct ``keys`` value.

    ``samples`` has the feature columns, the label and a ``role`` column; rows with role
    'train' fit the neurons, 'validate' rows score them and rows of any other role (for
    example 'test') are carried along and evaluated by every layer.  ``l2`` and
    ``admix`` may be columns that are constant per model, so that many settings train
    together in one pass per layer.  ``classifier`` replaces the ridge fit of a layer
    (see :mod:`polycast.operators.logistic`); its neurons end in a sigmoid.
    """
    keys, features = list(keys), list(features)
    spark = samples.sparkSession
    session.work_dir(spark)
    l2 = l2 if l2 is not None else F.lit(float(params.l2))
    admix = admix if admix is not None else F.lit(bool(params.admix_features))
    families = params.families()
    criterion = params.criterion()
    k = params.survivors(len(features))
    rid = row_id or "__rid"
    rows = samples if row_id else samples.withColumn(rid, F.monotonically_increasing_id())
    rows = rows.select(*keys, rid, "role", F.col(label).cast("double").alias("y"), *features,
                       l2.cast("double").alias("__l2"), admix.alias("__admix"))
    rows = session.materialize(rows, "net_rows")
    scaling = session.materialize(standardize_arrays(rows, keys, features, params.normalize), "net_scaling")
    live = apply_scaling(rows, scaling, keys, features).select(
        *keys, rid, "role", "y", "__l2", "__admix", "x0", F.col("x0").alias("inputs"),
        F.array().cast("array<double>").alias("outputs"), F.lit(0).alias("n_prev"))
    path, live = session.store(_spread(live, keys, rid), "net_layer_data")
    with_label = live.where(F.col("role").isin("train", "validate")).select(*keys, F.concat(F.array("y"), "x0").alias("x"))
    shifts = session.materialize(conditioning(with_label, keys, "x", len(features) + 1), "net_scaling")
    squash = sigmoid if classifier is not None else (lambda z: z)
    max_layers = int(np.ceil(params.max_layer_count))
    state, ended_rows, ended_states, neuron_paths = None, [], [], []
    for t in range(max_layers):
        started = time.time()
        cond = _layer_conditioning(shifts, state, keys)
        if classifier is None:
            cands = layer_candidates(live, keys, "inputs", families, F.col("__l2"), cond,
                                     refit=criterion == "bias_retrain")
            err = criterion_error(criterion)
        else:
            cands = classifier(live, keys, "inputs", families, cond=cond, row_id=rid,
                               every_criterion=criterion != "validate").withColumnRenamed("logloss_err", "validate_err")
            err = criterion_error(criterion)
        # Sums add up in varying order; twelve digits keep ties ties in the ranking and the stop rule.
        cands = cands.withColumn("err", F.when(finite_col(err), F.format_string("%.11e", err).cast("double"))).withColumn("layer", F.lit(t))
        kinds = select_best(cands, keys, k)
        if t == 0:
            k1, i1, k2, i2 = F.lit("feature"), F.col("i"), F.lit("feature"), F.col("j")
        else:
            kinds = kinds.join(state.select(*keys, "n_prev", "__admix"), keys)
            prev = F.when(F.col("__admix"), F.col("n_prev")).otherwise(F.lit(1 << 30))
            k1, i1 = _inputs_of(prev, F.col("i"))
            k2, i2 = _inputs_of(prev, F.col("j"))
        errs_cols = ["train_err", "validate_err", "bias_err"]
        refit_col = F.col("refit_weights") if "refit_weights" in kinds.columns else F.lit(None).cast("array<double>")
        in_force = F.col("refit_weights") if criterion == "bias_retrain" else F.col("weights")
        neuron_path, neurons_t = session.store(kinds.select(
            *keys, "layer", "neuron", "family", k1.alias("in1_kind"), i1.cast("int").alias("in1_idx"),
            k2.alias("in2_kind"), i2.cast("int").alias("in2_idx"), "i", "j",
            in_force.alias("weights"), refit_col.alias("refit_weights"), *errs_cols, "err"), "net_neurons")
        neuron_paths.append(neuron_path)
        next_path, data = session.store(_next_inputs(live, neurons_t, keys, rid, squash, params), "net_layer_data")
        state = session.materialize(_layer_state(data, state, keys, t, max_layers, params), "net_state")
        counts = {r["active"]: r["count"] for r in state.groupBy("active").count().collect()}
        if path:
            session.remove_own_path(spark, path)
        path, live = next_path, data
        if False in counts:
            ended = state.where(~F.col("active"))
            ended_states.append(ended)
            ended_rows.append(data.join(ended.select(*keys), keys, "left_semi"))
            live = data.join(state.where("active").select(*keys), keys, "left_semi")
            path = None  # this layer's table holds the final rows of the networks that ended
        log.info("layer %d trained in %.1f s; %d networks continue", t, time.time() - started, counts.get(True, 0))
        if True not in counts:
            break
    final = session.materialize(_union(ended_states).select(
        *keys, F.col("rule.n_trained").alias("n_trained"), F.col("rule.best_layer").alias("best_layer"), "errs",
        "fitted"), "net_state")
    neurons = spark.read.schema(neurons_t.schema).parquet(*neuron_paths)
    net = Network(keys=keys, features=features, params=params, models=scaling.join(final.drop("fitted"), keys),
                  layers=all_layer_errors(neurons, final, keys, params), neurons=neurons)
    net.scored = _union(ended_rows).join(final.select(*keys, "best_layer"), keys).withColumn(
        "prediction", F.when(F.col("best_layer") >= 0, F.try_element_at("outputs", F.col("best_layer") + 1)))
    return net


def all_layer_errors(neurons: DataFrame, final: DataFrame, keys: list[str], params: NetworkParams) -> DataFrame:
    """Errors of all layers; those that would only have repeated the last fitted one are filled in."""
    layers = layer_errors(neurons, [*keys, "layer"], params.layer_err_criterion)
    repeated = final.where(F.col("n_trained") > F.col("fitted")).select(
        *keys, (F.col("fitted") - 1).alias("layer"),
        F.explode(F.sequence(F.col("fitted"), F.col("n_trained") - 1)).alias("__later"))
    later = layers.join(repeated, [*keys, "layer"]).withColumn("layer", F.col("__later")).drop("__later")
    return layers.unionByName(later)


def _spread(rows: DataFrame, keys: list[str], rid: str) -> DataFrame:
    """Partition rows by model, cutting large models into chunks, so that few tasks emit sums for a model.

    The chunk counts are stored first: known to be small, they are sent to the rows, and no model is gathered in one task.
    """
    chunks = session.materialize(rows.groupBy(*keys).agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("__chunks")), "net_chunks")
    total = chunks.agg(F.sum("__chunks")).first()[0] or 0
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism,
                int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total * CHUNK_ROWS // session.ROWS_PER_TASK)
    return rows.join(chunks, keys).withColumn("__chunk", F.pmod(F.xxhash64(rid), "__chunks")).repartition(
        tasks, *keys, "__chunk").drop("__chunks", "__chunk")


def _layer_conditioning(shifts: DataFrame, state: DataFrame | None, keys: list[str]) -> DataFrame:
    """Shift and scale of every input of a layer.

    Neurons are fits of the label, so their outputs take the label's; no pass over the rows is needed.
    """
    if state is None:
        return shifts.select(*keys, *[F.slice(c, 2, F.size(c) - 1).alias(c) for c in ("__c", "__s")])
    of_features = F.when(F.col("__admix"), F.size("__c") - 1).otherwise(0)
    return shifts.join(state.where("active").select(*keys, "n_prev", "__admix"), keys).select(*keys, *[
        F.concat(F.array_repeat(F.element_at(c, 1), F.col("n_prev")), F.slice(c, F.lit(2), of_features)).alias(c)
        for c in ("__c", "__s")])


def _next_inputs(live: DataFrame, neurons: DataFrame, keys: list[str], rid: str, squash, params: NetworkParams) -> DataFrame:
    """Rows with the next layer's inputs: survivor outputs in rank order, then the features when admixing.

    ``__err`` is the layer's error (NULL if the model has no survivors) and ``__same`` says whether the
    outputs equal those of the layer before.
    """
    packs = neurons.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("neuron", "i", "j", "family", pad_weights(F.col("weights")).alias("w")))).alias("__surv"),
        (F.min("err") if params.layer_err_criterion == "top" else F.avg("err")).alias("__err"))
    out = F.transform("__surv", lambda s: squash(neuron_value(
        s["family"], s["w"], F.element_at("inputs", s["i"] + 1), F.element_at("inputs", s["j"] + 1),
        max(mo.FAMILY_SIZE[f] for f in params.families()))))
    before = F.slice("inputs", 1, F.col("n_prev"))
    same = (F.size("__out") == F.col("n_prev")) & F.forall(
        F.arrays_zip(F.col("__out").alias("now"), before.alias("before")),
        lambda v: F.abs(v["now"] - v["before"]) <= SAME_OUTPUT * (1 + F.abs(v["before"])))
    grew = F.col("__surv").isNotNull()
    return live.drop("__err", "__same").join(packs, keys, "left").withColumn("__out", out).select(
        *keys, rid, "role", "y", "__l2", "__admix", "x0",
        F.when(grew & F.col("__admix"), F.concat("__out", "x0")).when(grew, F.col("__out")).otherwise(F.col("inputs"))
        .alias("inputs"),
        F.when(grew, F.concat("outputs", F.array(F.element_at("__out", 1)))).otherwise(F.col("outputs")).alias("outputs"),
        F.when(grew, F.size("__out")).otherwise(F.col("n_prev")).alias("n_prev"), "__err", same.alias("__same"))


def _layer_state(data: DataFrame, before: DataFrame | None, keys: list[str], t: int, max_layers: int,
                 params: NetworkParams) -> DataFrame:
    """Error history of every model after layer ``t``, and whether its fit goes on.

    A layer that gives the outputs of the layer before it would be followed by repeats only, up to the layer
    at which the stop rule ends the fit.  The history is filled in that far and the fit ends.  A repeated
    layer is never better than the first of its kind, so no neuron left out can be part of a kept network.
    """
    now = data.groupBy(*keys).agg(F.max("__err").alias("__err"), F.min("__same").alias("__same"),
                                  F.max("n_prev").alias("n_prev"), F.max("__admix").alias("__admix"))
    if before is None:
        now = now.withColumn("__errs", F.array().cast("array<double>"))
    else:
        now = now.join(before.select(*keys, F.col("errs").alias("__errs")), keys)
    grew = F.col("__err").isNotNull()
    errs = F.when(grew, F.concat("__errs", F.array("__err"))).otherwise(F.col("__errs"))
    filled = F.concat(errs, F.array_repeat(F.col("__err"), F.lit(max_layers - t - 1)))
    rule = stop_rule_column(F.col("__filled"), params.max_layer_count, params.criterion_minimum_width,
                            params.stop_train_epsilon_condition)
    return now.withColumn("__filled", F.when(grew & F.col("__same"), filled).otherwise(errs)).withColumn(
        "rule", rule).select(*keys, F.slice("__filled", 1, F.col("rule.n_trained")).alias("errs"), "rule",
                             F.lit(t + 1).alias("fitted"), (grew & ~F.col("rule.stopped")).alias("active"), "n_prev",
                             "__admix")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ----------------------------------------------------------------------------- model tables

def _prune_model(pdf: pd.DataFrame) -> pd.DataFrame:
    """The neurons of one model that neuron 0 of its best layer reaches, renumbered per layer in rank order."""
    depth = int(pdf["best_layer"].iloc[0])
    by_place = {(n.layer, n.neuron): n for n in pdf.itertuples()}
    wanted, kept = {0}, {}
    for layer in range(depth, -1, -1):
        kept[layer] = {old: new for new, old in enumerate(sorted(wanted))}
        nodes = [by_place[layer, old] for old in kept[layer]]
        wanted = {i for n in nodes for kind, i in ((n.in1_kind, n.in1_idx), (n.in2_kind, n.in2_idx)) if kind == "neuron"}
    out = pdf[[n in kept.get(layer, ()) for layer, n in zip(pdf["layer"], pdf["neuron"])]].copy()
    for side in ("in1", "in2"):
        out[f"{side}_idx"] = [kept[layer - 1][i] if kind == "neuron" else i
                              for layer, kind, i in zip(out["layer"], out[f"{side}_kind"], out[f"{side}_idx"])]
    out["neuron"] = [kept[layer][n] for layer, n in zip(out["layer"], out["neuron"])]
    return out.drop(columns="best_layer")


def prune(neurons: DataFrame, depth: DataFrame, keys: list[str]) -> DataFrame:
    """Keep neurons the output (neuron 0 of each model's best layer) reaches; renumber per layer.

    A model's neurons (layers x survivors, whatever its rows) are walked in one task.
    """
    found = neurons.join(depth.where(F.col("best_layer") >= 0), list(keys))
    return found.groupBy(*keys).applyInPandas(_prune_model, found.drop("best_layer").schema)


def predict(net_neurons: DataFrame, models: DataFrame, rows: DataFrame, keys: list[str], features: list[str],
            squash=None, keep_values: bool = False) -> DataFrame:
    """Evaluate networks on rows: scale with train statistics, run the kept layers in order.

    ``net_neurons`` holds (possibly pruned) neurons with typed inputs; the output is the
    value of neuron 0 of each model's last layer.  ``keep_values`` adds ``values``, an array per layer of
    the values of all its neurons.
    A model's layers are packed into one array, joined to its rows once and run by array functions.
    """
    keys = list(keys)
    squash = squash or (lambda z: z)
    packed = net_neurons.groupBy(*keys, "layer").agg(F.array_sort(F.collect_list(F.struct(
        "neuron", "family", "in1_kind", "in1_idx", "in2_kind", "in2_idx", pad_weights(F.col("weights")).alias("w")))).alias("nodes"))
    packed = packed.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("layer", "nodes"))).alias("__layers"))
    scaled = apply_scaling(rows, models.select(*keys, "mean", "scale"), keys, features).join(
        models.select(*keys, "best_layer"), keys)

    def run_layer(done: Column, layer: Column) -> Column:
        def value(kind: Column, idx: Column) -> Column:
            return F.when(kind == "feature", F.try_element_at("x0", idx + 1)).otherwise(
                F.try_element_at(F.try_element_at(done, F.lit(-1)), idx + 1))

        return F.concat(done, F.array(F.transform(layer["nodes"], lambda n: squash(neuron_value(
            n["family"], n["w"], value(n["in1_kind"], n["in1_idx"]), value(n["in2_kind"], n["in2_idx"]))))))

    values = F.aggregate("__layers", F.array().cast("array<array<double>>"), run_layer)
    out = scaled.join(packed, keys, "left").withColumn("values", values).withColumn(
        "prediction", F.when(F.col("best_layer") >= 0, F.try_element_at(
            F.try_element_at("values", F.col("best_layer") + 1), F.lit(1))))
    return out.drop("__layers", "x0", *([] if keep_values else ["values"]))
