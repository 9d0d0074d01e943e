"""One series that is too long for a single task, cut into pieces by position.

Rows get their position in the whole series from a distributed sort.  Gap filling needs the last known value before a
piece and the first one after it; these are carried over from one small row per piece.  Lags and rolling windows need a
few rows before a piece, which are copied into it.  So any cut gives the values that one pass over the series would.
Ranks are positions too, in the order of the values, so rank-based skill needs no task that holds the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polycast import session
from polycast.functions.stats import div
from polycast.operators.metrics import O, S

#: Rows of a piece; a task takes several, so that tasks get about equal shares.
PIECE = 20_000


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Adds ``pos``, the place of each row in the order of the given columns, from 0.  They must tell rows apart."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # the id holds the number of the task in its upper bits and counts the task's rows in the lower 33
    stored = session.materialize(ordered.withColumn("__id", F.monotonically_increasing_id()), "ordered_series")
    task, row = F.shiftright("__id", 33), F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy(task.alias("__task")).agg(F.count("*").alias("__n"))
    starts = sizes.select("__task", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return stored.withColumn("__task", task).join(starts, "__task").withColumn("pos", F.col("__start") + row).drop("__id", "__task", "__start")


def _piece(size: int):
    return F.floor(F.col("pos") / size)


def interpolate_linear(df: DataFrame, columns: Sequence[str], size: int = PIECE) -> DataFrame:
    """Fill NULLs of each column by straight lines over ``pos``, as :func:`polycast.operators.series.interpolate_linear` does."""
    df = df.withColumn("__piece", _piece(size))
    known = {c: F.when(F.col(c).isNotNull(), F.struct("pos", F.col(c).alias("value"))) for c in columns}
    edges = df.groupBy("__piece").agg(*[f(known[c]).alias(f"__{n}_{c}") for c in columns for n, f in (("last", F.max), ("first", F.min))])
    earlier = Window.orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("__piece")).rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select("__piece", *[F.last(f"__last_{c}", ignorenulls=True).over(earlier).alias(f"__before_{c}") for c in columns],
                           *[F.last(f"__first_{c}", ignorenulls=True).over(later).alias(f"__after_{c}") for c in columns])
    joined = session.deal_out(df, ["__piece"]).join(carried, "__piece")
    forward = Window.partitionBy("__piece").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = Window.partitionBy("__piece").orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = joined.select("*", *[F.coalesce(F.last(known[c], ignorenulls=True).over(forward), f"__before_{c}").alias(f"__p_{c}") for c in columns])
    joined = joined.select("*", *[F.coalesce(F.last(known[c], ignorenulls=True).over(backward), f"__after_{c}").alias(f"__n_{c}") for c in columns])

    def filled(c: str) -> F.Column:
        before, after = F.col(f"__p_{c}"), F.col(f"__n_{c}")
        rise = div((after["value"] - before["value"]) * (F.col("pos") - before["pos"]), (after["pos"] - before["pos"]).cast("double"))
        return F.when(F.col(c).isNotNull(), F.col(c)).when(before.isNotNull(), before["value"] + F.when(after.isNull(), 0.0).otherwise(rise))

    return joined.select(*[filled(c).alias(c) if c in columns else c for c in df.columns if c != "__piece"])


def in_pieces(df: DataFrame, back: int, size: int = PIECE) -> DataFrame:
    """Adds ``piece`` and ``is_own``: every row is in its piece, and the last ``back`` rows of a piece are in the next one too.

    Windows over a piece in the order of ``pos`` then see up to ``back`` rows before each of its own rows.
    """
    if size < back:
        raise ValueError(f"pieces of {size} rows are too short to look back {back}")
    own = _piece(size)
    pieces = F.when(F.col("pos") % size >= size - back, F.array(own, own + 1)).otherwise(F.array(own))
    return df.withColumn("piece", F.explode(pieces)).withColumn("is_own", F.col("piece") == own)


def rank_skill(pairs: DataFrame) -> DataFrame:
    """Ordinal rank correlation and non-parametric Kling-Gupta efficiency of one series: one row (n, rho, kge_np).

    ``pairs`` holds observed and predicted values without gaps and their place ``pos`` in the series.  Equal observed
    values rank by place, equal predicted ones by the rank of what was observed.  Both results are NULL for fewer than
    two pairs, the efficiency also where the values of a side add up to 0.
    """
    by_observed = with_position(pairs.select(O, S, F.col("pos").alias("place")), [O, "place"]).withColumnRenamed("pos", "rank_o")
    ranked = session.materialize(with_position(by_observed, [S, "rank_o"]).withColumnRenamed("pos", "rank_s"), "ranked_series")
    total = ranked.agg(F.count("*").alias("n"), F.sum(O).alias("o"), F.sum(S).alias("s"),
                       F.sum(F.pow((F.col("rank_o") - F.col("rank_s")).cast("double"), 2)).alias("apart")).first()
    sum_o, sum_s, n = F.lit(total["o"]).cast("double"), F.lit(total["s"]).cast("double"), F.lit(float(total["n"]))
    # the i-th smallest values of both sides, as shares of their sums
    curves = ranked.select(F.col("rank_o").alias("i"), div(F.col(O), sum_o).alias("share_o")).join(
        ranked.select(F.col("rank_s").alias("i"), div(F.col(S), sum_s).alias("share_s")), "i")
    gap = curves.agg(F.avg(F.abs(F.col("share_s") - F.col("share_o"))).alias("gap"))
    rho = F.when(n > 1, 1 - 6 * F.lit(total["apart"]).cast("double") / (n * (n * n - 1)))
    off = F.pow(rho - 1, 2) + F.pow(0.5 * F.col("gap"), 2) + F.pow(div(sum_s, sum_o) - 1, 2)
    return gap.select(F.lit(total["n"]).cast("long").alias("n"), rho.alias("rho"), (1 - F.sqrt(off)).alias("kge_np"))


def autocorrelation(df: DataFrame, value: str, max_lag: int = 20, size: int = PIECE) -> DataFrame:
    """Autocorrelations of ``value`` over ``pos``: one row (n, r), with r_0 to r_K and K = min(max_lag, n - 1).

    r_0 is 1; the others are NULL for constant values.
    """
    whole = df.agg(F.count("*").alias("n"), F.avg(value).alias("mean"), (F.min(value) < F.max(value)).alias("varies")).first()
    off = F.col(value) - F.lit(whole["mean"]).cast("double") if whole["varies"] else F.lit(0.0)
    rows = session.deal_out(in_pieces(df.select("pos", off.alias("d")), max_lag, max(size, max_lag)), ["piece"], whole["n"])
    w = Window.partitionBy("piece").orderBy("pos")
    lags = range(1, max_lag + 1)
    products = rows.select("is_own", "d", *[(F.col("d") * F.lag("d", k).over(w)).alias(f"l{k}") for k in lags]).where("is_own")
    sums = products.agg(F.count("*").alias("n"), F.sum(F.col("d") * F.col("d")).alias("l0"), *[F.sum(f"l{k}").alias(f"l{k}") for k in lags])
    r = F.array(F.lit(1.0), *[div(F.col(f"l{k}"), F.col("l0")) for k in lags])
    return sums.select("n", F.slice(r, 1, F.least(F.lit(max_lag + 1), F.col("n").cast("int"))).alias("r"))
