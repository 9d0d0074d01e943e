"""Pairwise polynomial moments and the ridge solves built on them.

For a pair of inputs (u, v) every polynomial family is a subset of the cubic basis
``1, u, v, uv, u^2, v^2, u^3, u^2 v, u v^2, v^3`` (in that order; a family is a prefix
of it).  The sums ``sum u^a v^b`` (a+b <= 6), ``sum y u^a v^b`` (a+b <= 3), the row
count and ``sum y^2`` per role are therefore enough to fit and score every family,
criterion and ridge penalty of the pair.

Moments are accumulated on conditioned inputs ``u' = (u - c_u) / s_u`` (per-model mean
and deviation) so that sixth powers stay representable; the penalty is mapped back
exactly, because every family is closed under affine changes of its inputs.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import comb

import numpy as np
import pandas as pd

MONOMIALS = [(0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2), (3, 0), (2, 1), (1, 2), (0, 3)]
FAMILIES = ["linear", "linear_cov", "quadratic", "cubic"]
#: Families whose values are no weighted sums of terms, so that their errors need a pass over the rows.
SHAPES = ["gauss", "sigmoid"]
ORDER = [*FAMILIES, *SHAPES]
FAMILY_SIZE = {"linear": 3, "linear_cov": 4, "quadratic": 6, "cubic": 10, "gauss": 5, "sigmoid": 3}
FAMILY_ALIASES = {"lcov": "linear_cov", "quad": "quadratic"}

XX_TERMS = [(a, b) for a in range(7) for b in range(7 - a)]
XY_TERMS = [(a, b) for a in range(4) for b in range(4 - a)]
_XX_INDEX = {t: k for k, t in enumerate(XX_TERMS)}
_XY_INDEX = {t: k for k, t in enumerate(XY_TERMS)}

MOMENT_COLUMNS = [f"m{k}" for k in range(len(XX_TERMS))] + [f"q{k}" for k in range(len(XY_TERMS))]


def needed_moments(families: list[str]) -> list[str]:
    """The moment columns that fits and errors of ``families`` use."""
    terms = MONOMIALS[:max(FAMILY_SIZE["linear" if f in SHAPES else f] for f in families)]
    xx = {(a1 + a2, b1 + b2) for a1, b1 in terms for a2, b2 in terms}
    return [f"m{k}" for k, t in enumerate(XX_TERMS) if t in xx] + [f"q{k}" for k, t in enumerate(XY_TERMS) if t in terms]


def family_name(name: str) -> str:
    name = FAMILY_ALIASES.get(name, name)
    if name not in FAMILY_SIZE:
        raise ValueError(f"unknown polynomial family {name!r}")
    return name


def basis(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The ten cubic basis terms of (u, v), shape (..., 10)."""
    return np.stack([u ** a * v ** b for a, b in MONOMIALS], axis=-1)


def pair_moments(keys: dict, role: str, x: np.ndarray, y: np.ndarray, center: np.ndarray,
                 scale: np.ndarray, columns: list[str]) -> pd.DataFrame:
    """The given moments of every input pair i < j of one (model, role) block of rows."""
    sums = pair_sums(x, y, center, scale, columns)
    return pd.DataFrame({**{k: np.repeat(v, len(sums["i"])) for k, v in keys.items()}, "role": role, **sums})


def pair_sums(x: np.ndarray, y: np.ndarray, center: np.ndarray, scale: np.ndarray, columns: list[str]) -> dict[str, np.ndarray]:
    """The given moments of every input pair i < j, an array over the pairs for each."""
    u = (x - center) / scale
    pi, pj = np.triu_indices(u.shape[1], 1)
    terms = [(XX_TERMS if c[0] == "m" else XY_TERMS)[int(c[1:])] for c in columns]
    powers = [np.ones_like(u), u]
    while len(powers) <= max(max(t) for t in terms):
        powers.append(powers[-1] * u)
    out = {"i": pi.astype(np.int32), "j": pj.astype(np.int32)}
    out["n"] = np.full(len(pi), float(len(y)))
    out["syy"] = np.full(len(pi), float(y @ y))
    products: dict[tuple[str, int, int], np.ndarray] = {}
    for column, (a, b) in zip(columns, terms):
        kind = column[0]
        if not a or not b:
            # one input alone: a sum for each column does
            power = powers[a + b]
            out[column] = (power.sum(axis=0) if kind == "m" else y @ power)[pj if b else pi]
            continue
        # the sums of u^b v^a are those of u^a v^b with the inputs swapped
        low, high = sorted((a, b))
        if (kind, low, high) not in products:
            products[kind, low, high] = (powers[low] if kind == "m" else powers[low] * y[:, None]).T @ powers[high]
        out[column] = products[kind, low, high][(pi, pj) if a <= b else (pj, pi)]
    out["cu"] = center[pi]
    out["su"] = scale[pi]
    out["cv"] = center[pj]
    out["sv"] = scale[pj]
    return out


def moments_mapper(keys: list[str], columns: list[str]):
    """A mapInPandas function: rows (keys, role, x, y, __c, __s) -> partial pair moments."""

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            for gkey, g in pdf.groupby([*keys, "role"], sort=False):
                gkey = gkey if isinstance(gkey, tuple) else (gkey,)
                x = np.stack(g["x"].to_numpy()).astype(float)
                if x.ndim != 2 or x.shape[1] < 2:
                    continue
                y = g["y"].to_numpy(dtype=float)
                center = np.asarray(g["__c"].iloc[0], dtype=float)
                scale = np.asarray(g["__s"].iloc[0], dtype=float)
                yield pair_moments(dict(zip(keys, gkey[:-1])), gkey[-1], x, y, center, scale, columns)

    return run


def gauss_weights(sums: Mapping[str, np.ndarray]) -> np.ndarray:
    """Means, population deviations and correlation of every pair from its moments; NaN where no density exists."""
    n = np.asarray(sums["n"])
    u, v, uu, vv, uv = (np.asarray(sums[f"m{_XX_INDEX[t]}"]) / n for t in ((1, 0), (0, 1), (2, 0), (0, 2), (1, 1)))

    def spread(square: np.ndarray, mean: np.ndarray) -> np.ndarray:
        # what rounding leaves of a constant input is no spread
        left = square - mean * mean
        return np.sqrt(np.where(left > 1e-13 * (1 + mean * mean), left, np.nan))

    du, dv = spread(uu, u), spread(vv, v)
    r = (uv - u * v) / (du * dv)
    cu, su, cv, sv = (np.asarray(sums[c]) for c in ("cu", "su", "cv", "sv"))
    found = np.stack([cu + su * u, cv + sv * v, su * du, sv * dv, r], axis=1)
    return np.where((np.abs(r) <= 1 - 1e-9)[:, None], found, np.nan)


def shape_values(family: str, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Outputs of gauss or sigmoid neurons; ``w`` has one column of weights for each column of ``u`` and ``v``."""
    with np.errstate(over="ignore", invalid="ignore"):
        if family == "gauss":
            a, b, rest = (u - w[0]) / w[2], (v - w[1]) / w[3], 1 - w[4] * w[4]
            return np.exp(-(a * a - 2 * w[4] * a * b + b * b) / (2 * rest)) / (2 * np.pi * w[2] * w[3] * np.sqrt(rest))
        first, second = np.exp(w[1] * u), np.exp(w[2] * v)
        return w[0] + np.where(np.isinf(first) | np.isinf(second), 0.0, 1 / (1 + first * (1 + second)))


def affine_matrix(c_u, s_u, c_v, s_v, d: int) -> np.ndarray:
    """T with basis(c_u + s_u u', c_v + s_v v') = T @ basis(u', v'), for arrays of pairs; (P, d, d)."""
    c_u, s_u, c_v, s_v = (np.asarray(t, dtype=float) for t in (c_u, s_u, c_v, s_v))
    t = np.zeros((len(c_u), d, d))
    for r, (a, b) in enumerate(MONOMIALS[:d]):
        for q, (a2, b2) in enumerate(MONOMIALS[:d]):
            if a2 <= a and b2 <= b:
                t[:, r, q] = (comb(a, a2) * c_u ** (a - a2) * s_u ** a2) * (comb(b, b2) * c_v ** (b - b2) * s_v ** b2)
    return t


def gram(m: np.ndarray, d: int) -> np.ndarray:
    """(P, d, d) matrices sum phi phi^T from the (P, 28) power sums."""
    idx = np.array([[_XX_INDEX[(a1 + a2, b1 + b2)] for (a2, b2) in MONOMIALS[:d]] for (a1, b1) in MONOMIALS[:d]])
    return m[:, idx]


def cross(q: np.ndarray, d: int) -> np.ndarray:
    """(P, d) vectors sum y phi."""
    idx = np.array([_XY_INDEX[t] for t in MONOMIALS[:d]])
    return q[:, idx]


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        return np.einsum("pij,pj->pi", np.linalg.pinv(a), b)


def _quad(w, a):
    return (np.matmul(a, w[:, :, None])[:, :, 0] * w).sum(axis=1)


def ridge_candidates(t_rows: Mapping[str, np.ndarray], v_rows: Mapping[str, np.ndarray], families: list[str], l2: float,
                     refit: bool = False) -> list[dict]:
    """Fit every family on aligned train/validate moments of one model's pairs; one dict of arrays per family.

    Weights are in the basis of the raw layer inputs.  Errors are sum of squared
    residuals over sum y^2 per role; the bias error compares the train and validate fits
    over both roles.  With ``refit`` the weights fitted on both roles are added.  Gauss and sigmoid neurons come
    without errors, but with ``other_weights``, those of the validate side; see :func:`shape_errors`.
    """
    shapes, families = [f for f in families if f in SHAPES], [f for f in families if f not in SHAPES]
    wanted, families = families, families + ["linear"] * ("sigmoid" in shapes and "linear" not in families)
    # moments that no family here uses may be missing
    none = np.zeros(len(t_rows["i"]))
    sums_t, sums_v = (np.stack([r[c] if c in r else none for c in MOMENT_COLUMNS], axis=1) for r in (t_rows, v_rows))
    n_xx = len(XX_TERMS)
    mt, mv, qt, qv = sums_t[:, :n_xx], sums_v[:, :n_xx], sums_t[:, n_xx:], sums_v[:, n_xx:]
    ct, cv = np.asarray(t_rows["syy"]), np.asarray(v_rows["syy"])
    cu, su, cvv, sv = (np.asarray(t_rows[c]) for c in ("cu", "su", "cv", "sv"))
    out = []
    for fam in families:
        d = FAMILY_SIZE[fam]
        tinv = affine_matrix(-cu / su, 1 / su, -cvv / sv, 1 / sv, d)
        pen = np.matmul(tinv * np.r_[0.0, [l2] * (d - 1)], tinv.transpose(0, 2, 1))
        at, av = gram(mt, d), gram(mv, d)
        bt, bv = cross(qt, d), cross(qv, d)
        wt = _solve(at + pen, bt)
        wv = _solve(av + pen, bv)
        with np.errstate(divide="ignore", invalid="ignore"):
            train_err = (ct - 2 * np.einsum("pi,pi->p", wt, bt) + _quad(wt, at)) / ct
            validate_err = (cv - 2 * np.einsum("pi,pi->p", wt, bv) + _quad(wt, av)) / cv
            diff = wt - wv
            bias_err = _quad(diff, at + av) / (ct + cv)
        rec = {
            "family": fam,
            "weights": np.einsum("pji,pj->pi", tinv, wt),
            "other_weights": np.einsum("pji,pj->pi", tinv, wv),
            "train_err": train_err,
            "validate_err": validate_err,
            "bias_err": bias_err,
        }
        if refit:
            wr = _solve(at + av + pen, bt + bv)
            rec["refit_weights"] = np.einsum("pji,pj->pi", tinv, wr)
        out.append(rec)
    for fam in shapes:
        if fam == "sigmoid":
            linear = next(rec for rec in out if rec["family"] == "linear")
            rec = {c: linear[c] for c in ("weights", "other_weights", "refit_weights") if c in linear}
        else:
            rec = {"weights": gauss_weights(t_rows), "other_weights": gauss_weights(v_rows)}
            if refit:
                both = {c: np.asarray(t_rows[c]) + np.asarray(v_rows[c]) for c in ("n", *MOMENT_COLUMNS) if c in t_rows}
                rec["refit_weights"] = gauss_weights({**{c: t_rows[c] for c in ("cu", "su", "cv", "sv")}, **both})
        none = np.full(len(t_rows["i"]), np.nan)
        out.append({"family": fam, "train_err": none, "validate_err": none, "bias_err": none, **rec})
    return [rec for rec in out if rec["family"] in (*wanted, *shapes)]


#: Sums over rows that the errors of gauss and sigmoid neurons are made of.
SHAPE_SUMS = ["train_se", "validate_se", "gap", "train_yy", "validate_yy"]


def shape_sums(family: str, x: np.ndarray, y: np.ndarray, train: np.ndarray, i: np.ndarray, j: np.ndarray,
               weights: np.ndarray, other: np.ndarray) -> pd.DataFrame:
    """Squared residuals, squared differences to the fits of the other side, and squared labels, for every pair."""
    value, apart = (shape_values(family, x[:, i], x[:, j], w.T) for w in (weights, other))
    with np.errstate(over="ignore", invalid="ignore"):
        residual = (y[:, None] - value) ** 2
        sums = [residual[train].sum(axis=0), residual[~train].sum(axis=0), ((value - apart) ** 2).sum(axis=0)]
    return pd.DataFrame({"i": i, "j": j, "family": family, **dict(zip(SHAPE_SUMS, sums)),
                         "train_yy": (y[train] ** 2).sum(), "validate_yy": (y[~train] ** 2).sum()})


def shape_errors(sums):
    """The three errors from the sums, for data frames of either kind."""
    return {"train_err": sums["train_se"] / sums["train_yy"], "validate_err": sums["validate_se"] / sums["validate_yy"],
            "bias_err": sums["gap"] / (sums["train_yy"] + sums["validate_yy"])}
