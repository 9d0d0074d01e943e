"""Training tables from keyed daily series: lags, sliding windows, splits, scaling, labels.

Offsets count rows, not days.  All lags of a table come from one window specification,
so Spark plans them as one sort within one exchange on the series keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polycast.functions.stats import finite


def lag_table(df: DataFrame, keys: Sequence[str], order_by: str, variables: Sequence[str], target: str,
              look_back: int, horizon: int = 1, ts_name: str = "target_ts") -> DataFrame:
    """One sample per row t with at least ``look_back`` earlier rows.

    ``<v>_lag<k>`` (k = 0..look_back-1) is v at row t-horizon-k, so lag0 is the latest
    input; ``label`` is the target at row t and ``target_ts`` the order value of row t.
    Variables are named by the part of the column name before the first '_'.  The window runs from the latest row
    back, which is the order that gap filling leaves a series in, so that it is not sorted again.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    lags = [F.lead(v, horizon + k).over(w)
            for v in variables for k in range(look_back)]
    names = [f"{short_name(v)}_lag{k}" for v in variables for k in range(look_back)]
    first = F.lead(F.lit(1), look_back + horizon - 1).over(w)
    out = df.select(*keys, F.col(order_by).alias(ts_name), *[c.alias(n) for c, n in zip(lags, names)],
                    F.col(target).alias("label"), first.alias("__first"))
    return out.where(F.col("__first").isNotNull()).drop("__first")


def next_sample(df: DataFrame, keys: Sequence[str], order_by: str, variables: Sequence[str], look_back: int,
                ts_name: str = "target_ts") -> DataFrame:
    """The sample that follows each series: the day after its last row, with the same lags and no label.

    ``order_by`` is a date; lag0 is the last row.  Series shorter than ``look_back`` rows give none.
    """
    w = Window.partitionBy(*keys).orderBy(order_by)
    lags = [F.lag(v, k).over(w).alias(f"{short_name(v)}_lag{k}") for v in variables for k in range(look_back)]
    from_last = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order_by).desc()))
    out = df.select(*keys, F.date_add(order_by, 1).alias(ts_name), *lags, F.lit(None).cast("double").alias("label"),
                    F.row_number().over(w).alias("__pos"), from_last.alias("__last"))
    return out.where((F.col("__last") == 1) & (F.col("__pos") >= look_back)).drop("__pos", "__last")


def short_name(column: str) -> str:
    return column.split("_")[0]


def lag_names(variables: Sequence[str], look_back: int) -> list[str]:
    return [f"{short_name(v)}_lag{k}" for v in variables for k in range(look_back)]


def phase_by_date(ts: str, cutoff: str) -> F.Column:
    """'train' up to and including the cutoff day, 'test' afterwards."""
    return F.when(F.col(ts) <= F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("test"))


def windows(df: DataFrame, keys: Sequence[str], order_by: str, inputs: Sequence[str], target: str,
            look_back: int, horizon: int) -> DataFrame:
    """Sample i holds rows i..i+L-1 of ``inputs`` as x and the next H targets as y.

    Samples exist while row i+L+H-1 exists (trimmed by row existence, not by NULLs).
    """
    w = Window.partitionBy(*keys).orderBy(order_by)
    row = F.array(*[F.col(c).cast("double") for c in inputs])
    x = F.array(*[F.lead(row, j).over(w) if j else row for j in range(look_back)])
    y = F.array(*[F.lead(F.col(target).cast("double"), look_back + h).over(w) for h in range(horizon)])
    last = F.lead(F.lit(1), look_back + horizon - 1).over(w)
    out = df.select(*keys, F.col(order_by).alias("start_ts"), x.alias("x"), y.alias("y"), last.alias("__last"))
    return out.where(F.col("__last").isNotNull()).drop("__last")


INTERLEAVED_MODES = {
    # mode: (n, role where r % n == 0, role otherwise); r = 0 at the latest sample
    "mode1": (2, "validate", "train"),
    "mode2": (2, "train", "validate"),
    "mode3_1": (3, "validate", "train"),
    "mode3_2": (3, "train", "validate"),
    "mode4_1": (4, "validate", "train"),
    "mode4_2": (4, "train", "validate"),
}


def reverse_position(keys: Sequence[str], order_by: str) -> F.Column:
    """r = 0 at the latest row of each series, 1 before it, and so on."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order_by).desc())) - 1


def interleaved_role(r: F.Column, mode: str) -> F.Column:
    n, hit, miss = INTERLEAVED_MODES[mode]
    return F.when(F.pmod(r, F.lit(n)) == 0, F.lit(hit)).otherwise(F.lit(miss))


def random_role(seed: int, *cols: str) -> F.Column:
    """A repeatable fair coin per row from a hash of the seed and the row's key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return F.when(F.pmod(h, F.lit(2)) == 0, F.lit("validate")).otherwise(F.lit("train"))


def prefix_role(keys: Sequence[str], order_by: str, share_num: int = 2, share_den: int = 3) -> F.Column:
    """'train' for 0-based position p <= floor(share * N), else 'validate'."""
    w = Window.partitionBy(*keys).orderBy(order_by)
    n = F.count("*").over(Window.partitionBy(*keys))
    p = F.row_number().over(w) - 1
    return F.when(p <= F.floor(n * share_num / share_den), F.lit("train")).otherwise(F.lit("validate"))


def standardize(df: DataFrame, keys: Sequence[str], features: Sequence[str], fit_rows: F.Column) -> DataFrame:
    """Z-scores of ``features`` with mean and population deviation of the rows where ``fit_rows`` holds.

    A deviation of 0 or undefined becomes 1; keys without fitting rows get NULL z.
    The statistics are a grouped aggregate joined back on the keys.
    """
    stats = df.where(fit_rows).groupBy(*keys).agg(
        *[F.avg(c).alias(f"__m_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"__s_{c}") for c in features])
    joined = df.join(stats, list(keys), "left")
    scaled = []
    for c in features:
        sd = F.col(f"__s_{c}")
        sd = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        scaled.append(((F.col(c) - F.col(f"__m_{c}")) / sd).alias(c))
    others = [c for c in df.columns if c not in features]
    return joined.select(*others, *scaled)


def long_features(df: DataFrame, ids: Sequence[str], features: Sequence[str], value: str = "value") -> DataFrame:
    """(ids..., feature, value) rows, one per feature column."""
    return df.unpivot(list(ids), list(features), "feature", value)


def pair_expansions(df: DataFrame, ids: Sequence[str], features: Sequence[str]) -> DataFrame:
    """For every pair a before b: a*b, a**b and b**a; non-finite results and NULL inputs give NULL.

    The features go into one array and a constant list of index pairs is exploded
    against it, which keeps the generated code small however many pairs there are.
    """
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("i"), F.lit(j + 1).alias("j"))
                      for i in range(len(features)) for j in range(i + 1, len(features))])
    names = F.array(*[F.lit(c) for c in features])
    values = F.array(*[F.col(c).cast("double") for c in features])
    exploded = df.select(*ids, values.alias("__v"), F.explode(pairs).alias("__p"))
    a = F.element_at("__v", F.col("__p.i"))
    b = F.element_at("__v", F.col("__p.j"))
    return exploded.select(
        *ids,
        F.element_at(names, F.col("__p.i")).alias("feature_a"),
        F.element_at(names, F.col("__p.j")).alias("feature_b"),
        finite(a * b).alias("prod"),
        finite(F.pow(a, b)).alias("pow_ab"),
        finite(F.pow(b, a)).alias("pow_ba"),
    )


def encode_two_classes(samples: DataFrame, keys: Sequence[str], label: str, fit_rows: F.Column) -> DataFrame:
    """Code each key's sorted classes seen in the fitting rows as 0.0 and 1.0.

    Adds ``code``; rows whose class was not seen get NULL.  At most two classes per key
    are allowed; a third is an error in the data, so its rows get NULL as well.  So do rows with a NULL key.
    """
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    coded = samples.withColumn("__classes", seen_classes(keys, label, fit_rows))
    pos = F.array_position(F.col("__classes"), F.col(label))
    code = F.when(known & (pos > 0) & (F.size("__classes") <= 2), (pos - 1).cast("double"))
    return coded.withColumn("code", code).drop("__classes")


def seen_classes(keys: Sequence[str], label: str, fit_rows: F.Column) -> F.Column:
    """The sorted classes of each key's fitting rows.  A window needs the samples once, a join would build them twice."""
    return F.array_sort(F.collect_set(F.when(fit_rows, F.col(label))).over(Window.partitionBy(*keys)))
