"""FastICA per keyed series: independent sources, mixing matrix and measure correlations.

Keys are fitted side by side, each in one task: a daily series has at most one row per calendar day, so the rows of a
key are few.  What a fit gives back is one small row, its means and matrices, which is joined to the measures to compute
sources and correlations.

The start matrix comes from a seed, so results repeat; components are ordered by the
variance they put back into the measures (squared norm of the mixing column) and signed
so the largest mixing entry is positive.  A key has as many components as its measures have
directions of non-zero variance, so a constant or linearly dependent measure costs one
component; keys with fewer than ``min_rows`` complete rows have none.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polycast import session


def _sym_decorrelation(w: np.ndarray) -> np.ndarray:
    """(W W^T)^{-1/2} W."""
    s, u = np.linalg.eigh(w @ w.T)
    return (u / np.sqrt(np.clip(s, np.finfo(float).tiny, None))) @ u.T @ w


def _affine(prefix: str, p: int, vec: Sequence[F.Column], shift: Sequence[F.Column] | None = None) -> list[F.Column]:
    """Rows of M @ (vec - shift) with M read from columns prefix0 .. prefix{p*p-1}."""
    out = []
    for k in range(p):
        acc = None
        for j in range(p):
            term = F.col(f"{prefix}{k * p + j}") * (vec[j] - shift[j] if shift is not None else vec[j])
            acc = term if acc is None else acc + term
        out.append(acc)
    return out


class FastICAResult:
    """Fitted per-key unmixing state and the rows it applies to."""

    def __init__(self, keys, ts, columns, model: DataFrame, rows: DataFrame):
        self.keys, self.ts, self.columns, self.model, self.rows = keys, ts, columns, model, rows

    def wide_sources(self) -> DataFrame:
        """Key, time, the measures and one column ``source_k`` per component, null where a key has fewer."""
        p = len(self.columns)
        xs = [F.col(c) for c in self.columns]
        ms = [F.col(f"mean{j}") for j in range(p)]
        srcs = [F.when(F.col("rank0") > k, s) for k, s in enumerate(_affine("unmix", p, xs, ms))]
        return self.rows.join(self.model, self.keys).select(
            *self.keys, self.ts, *self.columns, *[s.alias(f"source_{k + 1}") for k, s in enumerate(srcs)])

    def long_sources(self) -> DataFrame:
        """Key, time, component, source value, the component's mixing column, and whether the key's fit converged."""
        p = len(self.columns)
        xs = [F.col(c) for c in self.columns]
        ms = [F.col(f"mean{j}") for j in range(p)]
        srcs = [F.when(F.col("rank0") > k, s) for k, s in enumerate(_affine("unmix", p, xs, ms))]
        items = [F.struct(F.lit(k + 1).alias("component"), srcs[k].alias("source"),
                          F.array(*[F.col(f"mix{j * p + k}") for j in range(p)]).alias("mixing"))
                 for k in range(p)]
        return (self.rows.join(self.model, self.keys).select(*self.keys, self.ts, F.inline(F.array(*items)), "converged")
                .where("source IS NOT NULL"))


def _unmix(x: np.ndarray, start: np.ndarray, max_iter: int, tol: float) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """Unmixing and mixing matrix of centred measures (rows by columns), their rank, and whether the fit converged."""
    p = x.shape[1]
    d, e = np.linalg.eigh(x.T @ x / len(x))
    varies = d > 1e-12 * max(d[-1], np.finfo(float).tiny)
    # Directions without variance have z = 0; W never mixes them with the others.
    white = e.T * np.where(varies, 1 / np.sqrt(np.where(varies, d, 1)), 0)[:, None]
    z = x @ white.T
    w = _sym_decorrelation(np.where(np.outer(varies, varies), start, np.eye(p)))
    converged = False
    for _ in range(max_iter):
        t = np.tanh(z @ w.T)
        after = _sym_decorrelation(t.T @ z / len(z) - (1 - t * t).mean(axis=0)[:, None] * w)
        converged = bool(np.abs(np.abs((after * w).sum(axis=1)) - 1).max() < tol)
        w = after
        if converged:
            break
    unmix = w @ white
    mixing = np.linalg.pinv(unmix, rcond=1e-9)
    order = np.argsort(-(mixing**2).sum(axis=0), kind="stable")
    unmix, mixing = unmix[order], mixing[:, order]
    sign = np.where(mixing[np.abs(mixing).argmax(axis=0), range(p)] < 0, -1.0, 1.0)
    return unmix * sign[:, None], mixing * sign, int(varies.sum()), converged


def fast_ica(df: DataFrame, keys: Sequence[str], ts: str, columns: Sequence[str], max_iter: int = 200,
             tol: float = 1e-4, seed: int = 0, min_rows: int = 5) -> FastICAResult:
    """Symmetric FastICA with the log-cosh contrast, one model per key.

    A fit that ``max_iter`` steps do not finish is kept and marked as not converged.
    """
    keys, columns = list(keys), list(columns)
    p = len(columns)
    complete = df.na.drop("any", subset=columns).select(*keys, ts, *[F.col(c).cast("double").alias(c) for c in columns])
    start = np.random.default_rng(seed).standard_normal((p, p))
    names = [f"{m}{k}" for m, size in (("mean", p), ("unmix", p * p), ("mix", p * p), ("rank", 1)) for k in range(size)]
    schema = T.StructType([f for f in complete.schema.fields if f.name in keys] + [T.StructField(n, T.DoubleType()) for n in names]
                          + [T.StructField("converged", T.BooleanType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(ts)[columns].to_numpy(float)
        if len(x) < min_rows or (x == x[0]).all():
            return pd.DataFrame(columns=schema.names)
        mean = x.mean(axis=0)
        unmix, mixing, rank, converged = _unmix(x - mean, start, max_iter, tol)
        return pd.DataFrame([[*pdf[keys].iloc[0], *mean, *unmix.ravel(), *mixing.ravel(), float(rank), converged]], columns=schema.names)

    model = session.materialize(complete.groupBy(*keys).applyInPandas(fit, schema), "ica_models")
    return FastICAResult(keys, ts, columns, model, complete)


def _corr(a: str, b: str) -> F.Column:
    """Pearson correlation; null, not an error, if one side is constant."""
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def component_correlation(result: FastICAResult, threshold: float = 0.7) -> DataFrame:
    """Measure / component pairs whose Pearson correlation over the key's rows exceeds the threshold."""
    p = len(result.columns)
    wide = result.wide_sources()
    corrs = [F.struct(F.lit(c).alias("measure"), F.lit(k + 1).alias("component"),
                      _corr(c, f"source_{k + 1}").alias("r"))
             for c in result.columns for k in range(p)]
    pairs = wide.groupBy(*result.keys).agg(F.array(*corrs).alias("__pairs"))
    return (pairs.select(*result.keys, F.inline("__pairs"))
            .where(F.abs(F.col("r")) > threshold))
