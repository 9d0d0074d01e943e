"""Operators on keyed daily series: gap filling, rolling windows, calendar parts, scaling.

Every order-dependent operator takes the series ``keys`` and an ``order_by`` column
that is unique within a series; windows are always partitioned by the keys, so one
series lives in one task and the work spreads over series.  After the daily merge a
station's series holds at most one row per calendar day, which bounds its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polycast.functions.stats import div


def _window(keys: Sequence[str], order_by: str, descending: bool = False):
    order = F.col(order_by).desc() if descending else F.col(order_by).asc()
    return Window.partitionBy(*keys).orderBy(order)


def interpolate_linear(df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str],
                       count_col: str | None = None) -> DataFrame:
    """Fill NULLs of each column by straight lines over row position.

    A gap between two known values takes the value on the line joining them, by row
    number (not by time).  Leading NULLs stay NULL; trailing NULLs repeat the last
    known value.  The next known value comes from a running frame over the reversed
    order, which keeps the cost linear in the series length.
    """
    pos = "__pos"
    fwd = _window(keys, order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = _window(keys, order_by, descending=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn(pos, F.row_number().over(_window(keys, order_by)))
    prev_cols, next_cols = [], []
    for c in columns:
        known_pos = F.when(F.col(c).isNotNull(), F.col(pos))
        prev_cols += [F.last(c, ignorenulls=True).over(fwd).alias(f"__pv_{c}"),
                      F.last(known_pos, ignorenulls=True).over(fwd).alias(f"__pp_{c}")]
        next_cols += [F.last(c, ignorenulls=True).over(bwd).alias(f"__nv_{c}"),
                      F.last(known_pos, ignorenulls=True).over(bwd).alias(f"__np_{c}")]
    df = df.select("*", *prev_cols).select("*", *next_cols)
    filled = {}
    for c in columns:
        pv, pp, nv, np_ = (F.col(f"__{t}_{c}") for t in ("pv", "pp", "nv", "np"))
        slope_part = div((nv - pv) * (F.col(pos) - pp), (np_ - pp).cast("double"))
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(pv.isNull(), F.lit(None).cast("double"))
            .when(nv.isNull(), pv)
            .otherwise(pv + slope_part)
        )
    out_cols = [filled[c].alias(c) if c in filled else F.col(c) for c in df.columns
                if not c.startswith("__")]
    if count_col is not None:
        n = sum((F.col(c).isNull() & filled[c].isNotNull()).cast("int") for c in columns)
        out_cols.append(n.alias(count_col))
    return df.select(*out_cols)


def rolling(df: DataFrame, keys: Sequence[str], order_by: str, agg: str, column: str, rows: int,
            alias: str) -> DataFrame:
    """Aggregate the current row and the ``rows - 1`` rows before it (rows, not days)."""
    w = _window(keys, order_by).rowsBetween(1 - rows, Window.currentRow)
    fn = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}[agg]
    return df.withColumn(alias, fn(column).over(w))


def calendar_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Year, month, day of month, day of year and the full English weekday name."""
    return df.select(
        "*",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.dayofyear(ts).alias("day_of_year"),
        F.date_format(ts, "EEEE").alias("weekday"),
    )


def volume_balance(outflow: Column, inflow: Column) -> Column:
    """Net daily volume change in m3, positive when the reservoir drains."""
    return (outflow - inflow) * F.lit(86400.0)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is present."""
    return df.na.drop("any", subset=list(columns))


def minmax_scale(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) per key and column; a constant column gives 0, NULL stays NULL.

    The per-key extremes come from a grouped aggregate joined back on the keys, so the
    statistics are combined map-side instead of sorting each group.
    """
    stats = df.groupBy(*keys).agg(*[F.min(c).alias(f"__mn_{c}") for c in columns],
                                  *[F.max(c).alias(f"__mx_{c}") for c in columns])
    joined = df.join(stats, list(keys), "left")
    scaled = {}
    for c in columns:
        mn, mx = F.col(f"__mn_{c}"), F.col(f"__mx_{c}")
        scaled[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(mx == mn, F.lit(0.0)).otherwise(
            div(F.col(c) - mn, mx - mn))
    return joined.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in df.columns])


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of x on [lo, hi]; the maximum falls in the last bin, a constant range in bin 1."""
    raw = F.floor(div(x - lo, hi - lo) * F.lit(bins)).cast("int") + 1
    return F.when(x.isNull(), F.lit(None).cast("int")).when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
