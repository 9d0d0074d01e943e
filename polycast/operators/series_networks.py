"""Networks of many short series: each is trained whole in one task.

A daily series holds at most one row per calendar day, so the rows of one model are bounded and fit in one
task, and the work spreads over tasks by series.  Results equal those of :func:`polycast.operators.network.fit`,
which spreads the rows of every model and suits models of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polycast import session
from polycast.operators import logistic
from polycast.operators import moments as mo
from polycast.operators import network as nw

NEURON = ("layer int, neuron int, family string, in1_kind string, in1_idx int, in2_kind string, in2_idx int, i int, "
          "j int, weights array<double>, refit_weights array<double>, train_err double, validate_err double, "
          "bias_err double, err double")
NEURONS = pa.list_(pa.struct([(name, {"int": pa.int32(), "string": pa.string(), "double": pa.float64()}.get(kind, pa.list_(pa.float64())))
                              for name, kind in (column.split() for column in NEURON.split(", "))]))


def _value(family: str, u: np.ndarray, v: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A neuron's output; powers are built by products, which are much faster than ``**``."""
    if family in mo.SHAPES:
        return mo.shape_values(family, u, v, weights)
    terms = [u, v, u * v]
    if len(weights) > 4:
        terms += [u * u, v * v]
    if len(weights) > 6:
        terms += [u * u * u, u * u * v, u * v * v, v * v * v]
    return sum((w * t for w, t in zip(weights[1:], terms)), start=weights[0])


def _ridge_candidates(x: np.ndarray, y: np.ndarray, train: np.ndarray, families: list[str], l2: float, refit: bool) -> list[dict]:
    scale = x.std(axis=0)
    center, scale = x.mean(axis=0), np.where(scale > 0, scale, 1.0)
    sums = [mo.pair_sums(x[s], y[s], center, scale, mo.needed_moments(families)) for s in (train, ~train)]
    i, j = sums[0]["i"], sums[0]["j"]
    found = mo.ridge_candidates(*sums, families, l2, refit=refit)
    for rec in found:
        rec |= {"i": i, "j": j}
        if rec["family"] in mo.SHAPES:
            errors = mo.shape_errors(mo.shape_sums(rec["family"], x, y, train, i, j, rec["weights"], rec["other_weights"]))
            rec |= {c: e.to_numpy() for c, e in errors.items()}
    return found


class _LogisticCandidates:
    """Logistic fits of every input pair, layer by layer.  Features keep their fits; a layer adds those of its neurons."""

    def __init__(self) -> None:
        self.of_features: list[dict] = []
        self.rows = np.array([], bool)

    def fit(self, x: np.ndarray, y: np.ndarray, train: np.ndarray, rows: np.ndarray, n_prev: int, families: list[str], l2: float,
            every_criterion: bool) -> list[dict]:
        pairs = np.array(np.triu_indices(x.shape[1], 1))
        known = n_prev > 0 and n_prev < x.shape[1] and np.array_equal(rows, self.rows)
        if known:
            pairs = pairs[:, pairs[0] < n_prev]
        found = [{**f, "i": pairs[0], "j": pairs[1]} for f in logistic.fit_pairs(x, y, train, pairs, families, l2, every_criterion)]
        if n_prev == 0:
            self.of_features, self.rows = found, rows
        return found + [{**f, "i": f["i"] + n_prev, "j": f["j"] + n_prev} for f in self.of_features if known]


def _survivors(x: np.ndarray, y: np.ndarray, roles: np.ndarray, l2: float, k: int, params: nw.NetworkParams,
               logits: _LogisticCandidates | None, n_prev: int) -> list[dict]:
    """The k best neurons over all pairs of complete input columns, in rank order; ``logits`` makes them logistic."""
    criterion = params.criterion()
    fitted = np.isfinite(y) & ~np.isnan(x).any(axis=1) & (roles != "")
    train = roles[fitted] == "train"
    if x.shape[1] < 2 or not train.any() or train.all() or (logits and not logistic.can_fit(y[fitted], train)):
        return []
    if logits:
        found = logits.fit(x[fitted], y[fitted], train, fitted, n_prev, params.families(), l2, criterion != "validate")
    else:
        found = _ridge_candidates(x[fitted], y[fitted], train, params.families(), l2, criterion == "bias_retrain")
    ranked = []
    for n, rec in enumerate(found):
        none = np.full(len(rec["i"]), np.nan)
        rec["validate_err"] = rec.get("logloss_err", rec.get("validate_err", none))
        by = {"validate": rec["validate_err"], "validate_bias": (rec["validate_err"] + rec.get("bias_err", none)) / 2}
        err = by.get(criterion, rec.get("bias_err", none))
        able = np.flatnonzero(np.isfinite(err))
        if len(able) > k:
            # all that may be among the best once errors are rounded
            last = np.partition(err[able], k - 1)[k - 1]
            able = able[err[able] <= last + 1e-10 * abs(last)]
        # twelve digits keep ties ties
        ranked += [(float(f"{err[at]:.11e}"), int(rec["i"][at]), int(rec["j"][at]), mo.ORDER.index(rec["family"]), n, at)
                   for at in able.tolist()]
    best = []
    for err, i, j, _, n, at in sorted(ranked)[:k]:
        rec = found[n]
        refit = rec["refit_weights"][at] if "refit_weights" in rec else None
        best.append({"i": i, "j": j, "family": rec["family"], "weights": refit if criterion == "bias_retrain" else rec["weights"][at],
                     "refit_weights": refit, "err": err,
                     **{c: float(rec[c][at]) if c in rec else None for c in ("train_err", "validate_err", "bias_err")}})
    return best


def _scaling(x: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of the known values of every column; without any spread the deviation is 1."""
    mean, scale = np.zeros(x.shape[1]), np.ones(x.shape[1])
    for c in range(x.shape[1]):
        own = x[known[:, c], c]
        if len(own):
            # the differences within a constant column are exactly 0
            apart = own - own[0]
            mean[c], spread = own[0] + apart.mean(), apart.std()
            scale[c] = 1.0 if spread == 0 else spread
    return mean, scale


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists, in which NaN is missing."""
    flat = pa.array(values.ravel(), pa.float64(), from_pandas=True)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), flat)


def _trainer(keys: list[str], features: list[str], rid: str, params: nw.NetworkParams, classifier: bool = False):
    """A function that trains the network of one model, whose rows it takes; it returns one row, or none without rows to scale by."""
    max_layers, k = int(np.ceil(params.max_layer_count)), params.survivors(len(features))
    rule = (params.max_layer_count, params.criterion_minimum_width, params.stop_train_epsilon_condition)

    def train(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        columns = [table.column(f) for f in features]
        x0, y = np.stack([c.to_numpy() for c in columns], axis=1), table.column("y").to_numpy()
        roles = np.array([r if r in ("train", "validate") else "" for r in table.column("role").to_pylist()])
        l2, admix = table.column("__l2")[0].as_py(), table.column("__admix")[0].as_py()
        mean, scale = np.zeros(len(features)), np.ones(len(features))
        first = roles == "train"
        if params.normalize:
            with np.errstate(over="ignore", invalid="ignore"):
                mean, scale = _scaling(x0[first], np.stack([c.is_valid().to_numpy() for c in columns], axis=1)[first])
                x0 = (x0 - mean) / scale
        x, n_prev, errs, neurons, tops = x0, 0, [], [], []
        logits = _LogisticCandidates() if classifier else None
        for layer in range(max_layers):
            best = _survivors(x, y, roles, l2, k, params, logits, n_prev)
            if not best:
                break
            with np.errstate(over="ignore", invalid="ignore"):  # far-off rows may leave the range of doubles
                # each input lies in one piece of memory
                inputs = np.ascontiguousarray(x.T)
                out = np.stack([_value(b["family"], inputs[b["i"]], inputs[b["j"]], b["weights"]) for b in best], axis=1)
                out = 1 / (1 + np.exp(-out)) if classifier else out
                before = x[:, :n_prev]
                repeats = out.shape == before.shape and not (np.abs(out - before) > nw.SAME_OUTPUT * (1 + np.abs(before))).any()
            for neuron, b in enumerate(best):
                b |= {"layer": layer, "neuron": neuron}
                for side, at in (("in1", b["i"]), ("in2", b["j"])):
                    b |= {f"{side}_kind": "neuron" if at < n_prev else "feature", f"{side}_idx": at if at < n_prev else at - n_prev}
            neurons += best
            tops.append(out[:, 0])
            own = [b["err"] for b in best]
            errs.append(float(min(own) if params.layer_err_criterion == "top" else np.mean(own)))
            if repeats:
                # all later layers would repeat this one
                errs += errs[-1:] * (max_layers - len(errs))
            if nw.stop_rule([*errs, errs[-1]], *rule)[0] <= len(errs):
                break
            x, n_prev = np.hstack([out, x0]) if admix else out, out.shape[1]
        n_trained, best_layer = nw.stop_rule(errs, *rule)
        # missing inputs give missing outputs
        outputs = _lists(np.array(tops).T if tops else np.zeros((len(y), 0)))
        rows = pa.StructArray.from_arrays([*(table.column(c).combine_chunks() for c in (rid, "role", "y")), outputs], [rid, "role", "y", "outputs"])
        found = pa.table({
            **{key: table.column(key).slice(0, 1) for key in keys}, "mean": _lists(mean[None]), "scale": _lists(scale[None]),
            "n_trained": pa.array([n_trained], pa.int32()), "best_layer": pa.array([best_layer], pa.int32()),
            "errs": _lists(np.array([errs[:n_trained]], float)), "fitted": pa.array([len(tops)], pa.int32()),
            "neurons": pa.array([neurons], NEURONS, from_pandas=True), "rows": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)})
        return found if first.any() or not params.normalize else found.slice(0, 0)

    return train


def fit(samples: DataFrame, keys: Sequence[str], features: Sequence[str], label: str, row_id: str,
        params: nw.NetworkParams = nw.NetworkParams(), l2: Column | None = None,
        admix: Column | None = None, classifier: bool = False) -> nw.Network:
    """Fit one network per distinct ``keys`` value, each in one task.

    ``classifier`` fits logistic neurons to labels 0 and 1; their validate_err is a log loss.  Otherwise takes and returns what :func:`polycast.operators.network.fit` does; ``row_id`` is unique within a model.
    """
    keys, features = list(keys), list(features)
    l2 = l2 if l2 is not None else F.lit(float(params.l2))
    admix = admix if admix is not None else F.lit(bool(params.admix_features))
    rows = session.materialize(samples.dropna(subset=keys).select(
        *keys, row_id, "role", F.col(label).cast("double").alias("y"), *[F.col(c).cast("double").alias(c) for c in features],
        l2.cast("double").alias("__l2"), admix.alias("__admix")), "net_rows")
    numbers = T.ArrayType(T.DoubleType())
    outputs = T.StructType([*(rows.schema[c] for c in (row_id, "role", "y")), T.StructField("outputs", numbers)])
    schema = T.StructType([*(rows.schema[c] for c in keys), T.StructField("mean", numbers), T.StructField("scale", numbers),
                           T.StructField("n_trained", T.IntegerType()), T.StructField("best_layer", T.IntegerType()),
                           T.StructField("errs", numbers), T.StructField("fitted", T.IntegerType()),
                           T.StructField("neurons", T.ArrayType(T._parse_datatype_string(NEURON))),
                           T.StructField("rows", T.ArrayType(outputs))])
    trained = session.materialize(session.deal_out(rows, keys).groupBy(*keys).applyInArrow(
        _trainer(keys, features, row_id, params, classifier), schema), "net_trained")
    final = trained.select(*keys, "n_trained", "best_layer", "errs", "fitted")
    neurons = trained.select(*keys, F.inline("neurons"))
    net = nw.Network(keys=keys, features=features, params=params,
                     models=trained.select(*keys, "mean", "scale", "n_trained", "best_layer", "errs"),
                     layers=nw.all_layer_errors(neurons, final, keys, params), neurons=neurons)
    scored = trained.select(*keys, "best_layer", F.inline("rows")).select(*keys, row_id, "role", "y", "best_layer", "outputs")
    net.scored = scored.withColumn(
        "prediction", F.when(F.col("best_layer") >= 0, F.try_element_at("outputs", F.col("best_layer") + 1)))
    return net
