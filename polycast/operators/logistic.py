"""L2-logistic polynomial neurons for every input pair, fitted by Newton's method.

Logistic regression has no fixed sufficient statistics, so a fit passes over its rows several times.  The rows of
one model are few (a daily series has one a day), its candidates many.  So work is spread by model and by chunk of
input pairs: each task holds one model's rows, fits its pairs together and gives back finished candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polycast.operators import moments as mo

CLIP = 1e-15
#: Input pairs that a task fits together.
PAIR_CHUNK = 64
#: A fit has converged when Newton's next step would lower the penalised loss by less than this share of it.
SETTLED = 1e-13
MOST_STEPS = 200

CANDIDATE = ("i int, j int, family string, family_rank int, weights array<double>, train_err double, logloss_err double, "
             "bias_err double, refit_weights array<double>, converged boolean")


#: Products of two inputs, by their powers: the terms of the largest family, then what their curvature needs besides.
PRODUCTS = [*mo.MONOMIALS, (2, 2), (4, 0), (0, 4), (3, 1), (1, 3)]
PRODUCTS += [t for t in mo.XX_TERMS if t not in PRODUCTS]
#: Values of one product that are held for a block of pairs; with more, the arrays would leave the processor's cache.
BLOCK_VALUES = 50_000


def _curvature_places(terms: int) -> np.ndarray:
    """Where the products of every two of the first ``terms`` terms stand in PRODUCTS."""
    first = mo.MONOMIALS[:terms]
    return np.array([[PRODUCTS.index((a + c, b + d)) for c, d in first] for a, b in first])


def _chances(weights: np.ndarray, products: np.ndarray) -> np.ndarray:
    z = np.matmul(weights[:, None, :], products[:, : weights.shape[1]])[:, 0]
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def log_loss(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Summed over the last axis; ``y`` is 0 or 1."""
    p, one = np.clip(p, CLIP, 1 - CLIP), y > 0
    return -np.log(p[:, one]).sum(axis=1) - np.log1p(-p[:, ~one]).sum(axis=1)


def newton(products: np.ndarray, y: np.ndarray, penalty: np.ndarray, start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Weights that minimise log loss plus half their penalty, and whether each fit converged.

    ``products`` is (fits, PRODUCTS, rows), of which the first are the terms, ``penalty`` (fits, terms, terms).  A step
    that raises the loss is halved until it does not.  Fits that have converged take no part in later steps.
    """
    fits, terms = penalty.shape[:2]
    places = _curvature_places(terms)
    products = products[:, : places.max() + 1]
    weights, done = np.zeros((fits, terms)) if start is None else start.copy(), np.zeros(fits, bool)
    at = np.arange(fits)

    def loss(w: np.ndarray, values: np.ndarray, fine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # exp stays finite; log(1 + exp(z)) - y z is (1 - y) z - log(p)
        z = np.maximum(np.matmul(w[:, None, :], values[:, :terms])[:, 0], -700.0)
        p = 1 / (1 + np.exp(-z))
        return z @ (1 - y) - np.log(p).sum(axis=1) + 0.5 * (np.matmul(fine, w[:, :, None])[:, :, 0] * w).sum(axis=1), p

    if start is None:
        # weights of 0 give every row a chance of one half
        now, p = np.full(fits, len(y) * np.log(2)), np.full((fits, len(y)), 0.5)
    else:
        now, p = loss(weights, products, penalty)
    for _ in range(MOST_STEPS):
        w = weights[at]
        slope = np.matmul(products[:, :terms], (p - y)[:, :, None])[:, :, 0] + np.matmul(penalty, w[:, :, None])[:, :, 0]
        steep = np.matmul(products, (p * (1 - p))[:, :, None])[:, :, 0][:, places] + penalty
        step = mo._solve(steep, slope)
        step = np.where(np.isfinite(step), step, 0.0)
        settled = (step * slope).sum(axis=1) <= SETTLED * (1 + np.abs(now))
        if settled.any():
            weights[at[settled]] = w[settled] - step[settled]
            done[at[settled]] = True
            left = ~settled
            at, w, step, now, products, penalty = at[left], w[left], step[left], now[left], products[left], penalty[left]
            if not len(at):
                break
        size = np.ones(len(at))
        after, p_after = loss(w - step, products, penalty)
        k = np.flatnonzero(~(after <= now + SETTLED * (1 + np.abs(now))))
        while len(k) and size[k[0]] > 1e-10:
            size[k] /= 2
            after[k], p_after[k] = loss(w[k] - size[k, None] * step[k], products[k], penalty[k])
            k = k[~(after[k] <= now[k] + SETTLED * (1 + np.abs(now[k])))]
        size[k] = 0
        weights[at] = w - size[:, None] * step
        now, p = after, p_after
        if len(k):
            left = size > 0
            at, now, p, products, penalty = at[left], now[left], p[left], products[left], penalty[left]
            if not len(at):
                break
    return weights, done


def pair_candidates(x: np.ndarray, y: np.ndarray, train: np.ndarray, pairs: np.ndarray, families: list[str], l2: float,
                    every_criterion: bool = False) -> pd.DataFrame:
    """Logistic fits of the given input pairs (two rows of column numbers) and every family, in the layout CANDIDATE.

    See :func:`fit_pairs`.
    """
    return pd.concat([pd.DataFrame({
        "i": pairs[0], "j": pairs[1], "family": found["family"], "family_rank": mo.FAMILIES.index(found["family"]),
        **{c: list(v) if isinstance(v := found.get(c), np.ndarray) else None
           for c in ("weights", "train_err", "logloss_err", "bias_err", "refit_weights", "converged")}})
        for found in fit_pairs(x, y, train, pairs, families, l2, every_criterion)], ignore_index=True)


def fit_pairs(x: np.ndarray, y: np.ndarray, train: np.ndarray, pairs: np.ndarray, families: list[str], l2: float,
              every_criterion: bool = False) -> list[dict]:
    """Logistic fits of the given input pairs and every family: one dict of arrays over the pairs per family.

    ``train`` marks the rows to fit on; the others validate.  Weights are in the basis of the raw inputs, on which the
    penalty acts.  ``every_criterion`` adds the bias error, between the fits on either side, and the weights fitted
    on both sides together.
    """
    if set(families) & set(mo.SHAPES):
        raise ValueError("logistic neurons are polynomials; gauss and sigmoid neurons are for regression")
    scale = x.std(axis=0)
    center, scale = x.mean(axis=0), np.where(scale > 0, scale, 1.0)
    # train rows first, so that either side is a slice
    n_train, order = int(train.sum()), np.argsort(~train, kind="stable")
    scaled, y = np.ascontiguousarray(((x - center) / scale)[order].T), y[order]
    largest = max(mo.FAMILY_SIZE[f] for f in families)
    needed = PRODUCTS[: _curvature_places(largest).max() + 1]
    powers = [np.ones_like(scaled), scaled]
    while len(powers) <= max(a for a, _ in needed):
        powers.append(powers[-1] * scaled)
    width = max(1, BLOCK_VALUES // len(y))
    blocks = [_fit_block(powers, needed, y, n_train, pairs[:, n : n + width], center, scale, families, l2, every_criterion)
              for n in range(0, pairs.shape[1], width)]
    return [{"family": family, **{c: np.concatenate([b[n][c] for b in blocks]) for c in blocks[0][n]}}
            for n, family in enumerate(families)]


def _fit_block(powers: list[np.ndarray], needed: list[tuple[int, int]], y: np.ndarray, n_train: int, pairs: np.ndarray,
               center: np.ndarray, scale: np.ndarray, families: list[str], l2: float, every_criterion: bool) -> list[dict]:
    """Fits and errors of a few pairs, one dict of arrays per family; the first ``n_train`` rows are the train side."""
    i, j = pairs
    products = np.empty((len(i), len(needed), len(y)))
    for n, (a, b) in enumerate(needed):
        np.multiply(powers[a][i], powers[b][j], out=products[:, n])
    sides = {"train": slice(0, n_train), "validate": slice(n_train, None), "both": slice(None)}
    last: dict[str, np.ndarray] = {}
    found = []
    for family in families:
        terms = mo.FAMILY_SIZE[family]
        back = mo.affine_matrix(-center[i] / scale[i], 1 / scale[i], -center[j] / scale[j], 1 / scale[j], terms)
        penalty = np.matmul(back * np.r_[0.0, [l2] * (terms - 1)], back.transpose(0, 2, 1))

        def fit(side: str, near: str) -> tuple[np.ndarray, np.ndarray]:
            # the smaller family's optimum, or that of the other side, is a good start
            start = last.get(side, last.get(near))
            if start is not None:
                start = np.pad(start, ((0, 0), (0, max(0, terms - start.shape[1]))))[:, :terms]
            weights, converged = newton(products[:, :, sides[side]], y[sides[side]], penalty, start)
            last[side] = weights
            return weights, converged

        def raw(w: np.ndarray) -> np.ndarray:
            return np.matmul(w[:, None, :], back)[:, 0]

        weights, converged = fit("train", "train")
        p = _chances(weights, products)
        record = {"weights": raw(weights), "converged": converged}
        for name, side in (("train_err", "train"), ("logloss_err", "validate")):
            own = y[sides[side]]
            if own.sum():
                record[name] = log_loss(p[:, sides[side]], own) / len(own) / own.sum()
        if every_criterion:
            other = fit("validate", "train")[0]
            record["bias_err"] = ((p - _chances(other, products)) ** 2).sum(axis=1) / (y**2).sum()
            record["refit_weights"] = raw(fit("both", "train")[0])
        found.append(record)
    return found


def can_fit(y: np.ndarray, train: np.ndarray) -> bool:
    """Whether there are both classes to fit on and rows to validate with."""
    return 0 < y[train].sum() < train.sum() and not train.all()


def layer_logistic(rows: DataFrame, keys: list[str], inputs: str, families: list[str], l2: Column | None = None,
                   row_id: str | None = None, cond: DataFrame | None = None, every_criterion: bool = False) -> DataFrame:
    """Logistic fits of every input pair and family per model, with their errors: keys and CANDIDATE.

    logloss_err is the mean log loss of the validate rows over their number of positives (NULL if none), train_err the
    same for train rows.  Models without validate rows, or with one class to fit on, give none.  ``converged`` is
    false for the few fits that 200 steps did not finish; their weights are the best found.  ``row_id`` and ``cond``
    are taken as :func:`polycast.operators.network.fit` gives them, but not needed.
    """
    complete = F.forall(inputs, lambda x: x.isNotNull() & ~F.isnan(x))
    chunks = F.ceil(F.size(inputs) * (F.size(inputs) - 1) / (2 * PAIR_CHUNK)).cast("int")
    fit = rows.where(F.col("role").isin("train", "validate") & F.col("y").isNotNull() & complete & (F.size(inputs) > 1)).select(
        *keys, F.explode(F.sequence(F.lit(0), chunks - 1)).alias("__chunk"), (F.col("role") == "train").alias("__train"),
        F.col(inputs).alias("x"), "y", (F.col("__l2") if l2 is None else l2).cast("double").alias("__l2"))
    schema = T.StructType([f for f in rows.schema.fields if f.name in keys] + T._parse_datatype_string(CANDIDATE).fields)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y, train = np.stack(pdf["x"]).astype(float), pdf["y"].to_numpy(float), pdf["__train"].to_numpy(bool)
        if not can_fit(y, train):
            return pd.DataFrame(columns=schema.names)
        first = int(pdf["__chunk"].iloc[0]) * PAIR_CHUNK
        pairs = np.array(np.triu_indices(x.shape[1], 1))[:, first : first + PAIR_CHUNK]
        out = pair_candidates(x, y, train, pairs, families, float(pdf["__l2"].iloc[0]), every_criterion)
        return out.assign(**{k: pdf[k].iloc[0] for k in keys})[schema.names]

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return fit.repartition(tasks, *keys, "__chunk").groupBy(*keys, "__chunk").applyInPandas(solve, schema)
