"""Exploration diagnostics of keyed daily series: bootstrap intervals and principal components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bootstrap_mean_interval(df: DataFrame, group: Sequence[str], value: str, seed: int = 0,
                            replicates: int = 1000, level: float = 0.95) -> DataFrame:
    """Exact n and mean with a percentile bootstrap interval of the mean per group.

    Each replicate resamples the group's sorted values with replacement.  The draws are seeded by ``seed`` and
    the group's key, so the result is repeatable and independent of partitioning.  A group's values are one
    day-of-month slice of a daily series, at most one value per calendar day, so the array stays small.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.array_sort(F.collect_list(F.col(value).cast("double"))).alias("__v")).withColumn("__h", F.xxhash64(*group))
    tail = (1 - level) / 2

    def resample(batches):
        for pdf in batches:
            stats = []
            for v, h in zip(pdf["__v"], pdf["__h"]):
                rng = np.random.default_rng([seed, h % 2**64])
                means = v[rng.integers(0, len(v), (replicates, len(v)))].mean(axis=1)
                lo, hi = np.quantile(means, [tail, 1 - tail])
                stats.append((len(v), v.mean(), min(lo, v.mean()), max(hi, v.mean())))
            out = pd.DataFrame(stats, columns=["n", "mean", "lo", "hi"], index=pdf.index)
            yield pd.concat([pdf[list(group)], out], axis=1)

    fields = [f for f in values.schema.fields if f.name in group]
    schema = T.StructType([*fields, T.StructField("n", T.LongType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("mean", "lo", "hi")]])
    return values.mapInPandas(resample, schema)


def _eig_rows(keys: list[str], p: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            cov = np.array(r["cov"], dtype=float).reshape(p, p)
            vals, vecs = np.linalg.eigh(cov)
            order = np.argsort(vals)[::-1]
            vals, vecs = vals[order], vecs[:, order]
            total = vals.sum()
            for k in range(p):
                v = vecs[:, k]
                if v[np.argmax(np.abs(v))] < 0:
                    v = -v
                rec = {key: r[key] for key in keys}
                rec.update(component=k + 1, vector=v.tolist(),
                           explained=float(vals[k] / total) if total > 0 else None)
                out.append(rec)
        return pd.DataFrame(out, columns=[*keys, "component", "vector", "explained"])

    return run


def pca_scores(df: DataFrame, keys: Sequence[str], ts: str, columns: Sequence[str], min_rows: int = 5) -> DataFrame:
    """Principal component scores of the centred, unscaled columns per key.

    The covariance matrix per key is one grouped aggregate; the p x p eigenproblem runs
    per key over that matrix only, and the scores are one projection of the rows.
    Components are ordered by eigenvalue, of unit length, largest-magnitude entry positive.
    """
    keys, columns = list(keys), list(columns)
    p = len(columns)
    complete = df.na.drop("any", subset=columns)
    covs = [F.covar_pop(a, b) for a in columns for b in columns]
    stats = complete.groupBy(*keys).agg(F.count("*").alias("__n"), *[F.avg(c).alias(f"__m_{c}") for c in columns],
                                        F.array(*covs).alias("cov"))
    stats = stats.where(F.col("__n") >= min_rows)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("component", T.IntegerType()),
                                        T.StructField("vector", T.ArrayType(T.DoubleType())),
                                        T.StructField("explained", T.DoubleType())])
    comps = stats.select(*keys, "cov").groupBy(*keys).applyInPandas(_eig_rows(keys, p), schema)
    joined = complete.join(stats.select(*keys, *[f"__m_{c}" for c in columns]), keys).join(comps, keys)
    score = None
    for n, c in enumerate(columns):
        part = (F.col(c) - F.col(f"__m_{c}")) * F.element_at("vector", n + 1)
        score = part if score is None else score + part
    return joined.select(*keys, ts, "component", score.alias("score"), "explained")
