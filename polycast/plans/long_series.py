"""Training samples and forecast skill of a single gauge whose series is too long for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polycast import session
from polycast.operators import long_series, metrics, series
from polycast.operators import supervised as sv
from polycast.operators.experiments import acf_band
from polycast.operators.metrics import O, S
from polycast.plans.gauges import MERGED_CTE, _fill_sql
from polycast.plans.training import LOOK_BACK, TARGET, VARIABLES
from polycast.sources import readings


def training_samples(daily: DataFrame, order_by: list[str], size: int = long_series.PIECE) -> DataFrame:
    """Lags, label, rolling values and role of every row of one series that has enough rows before it.

    All rows of ``daily``, in the given order, are one series.  Its variables are filled and inflow is given in
    thousands.  Roles alternate, counted from the last row.  ``size``, the rows that a task handles together, changes no value.
    """
    placed = long_series.with_position(daily.select(*order_by, *VARIABLES), order_by)
    length = placed.count()
    filled = long_series.interpolate_linear(placed, VARIABLES, size).withColumn(TARGET, F.col(TARGET) / 1000.0)
    rows = session.deal_out(long_series.in_pieces(filled, LOOK_BACK, size), ["piece"], length)
    for agg, column, span, name in (("sum", "rain_mm", 5, "rain_5"), ("avg", TARGET, 7, "inflow_mean_7"), ("min", TARGET, 7, "low_flow_7")):
        rows = series.rolling(rows, ["piece"], "pos", agg, column, span, name)
    w = Window.partitionBy("piece").orderBy("pos")
    x = F.array(*[F.lag(v, k + 1).over(w) for v in VARIABLES for k in range(LOOK_BACK)])
    role = sv.interleaved_role(F.lit(length - 1) - F.col("pos"), "mode1")
    samples = rows.select("pos", *order_by, x.alias("x"), F.col(TARGET).alias("label"), "rain_5", "inflow_mean_7", "low_flow_7",
                          role.alias("role"), "is_own")
    return samples.where(F.col("is_own") & (F.col("pos") >= LOOK_BACK)).drop("is_own")


def long_series_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of the whole clean daily table, taken as the series of one gauge: station after station, day after day."""
    return training_samples(readings.daily_series(spark, data_dir, VARIABLES), ["station_id", "ts"])


#: Order of all stored forecasts as one series; the columns after forecast_id only matter where an id has several versions.
FORECAST_ORDER = ["station_id", "model_tag", "lead_days", "target_day", "forecast_id", "issued_on", "phase", O, S]


def series_skill(forecasts: DataFrame, order_by: list[str], size: int = long_series.PIECE) -> DataFrame:
    """Rank correlation, non-parametric efficiency and residual autocorrelation of one series: (metric, lag, value).

    ``forecasts`` is a frame of :func:`polycast.operators.metrics.pairs`; rows that lack a value are left out.  ``rho`` and ``kge_np`` have
    lag 0; ``acf`` and its 95 % ``band`` have lags 0 to 20, or fewer for a short series.  Undefined values are NULL.
    No pairs give no rows.  ``size``, the rows that a task handles together, changes no value.
    """
    complete = forecasts.where(F.col(O).isNotNull() & F.col(S).isNotNull())
    pairs = complete.withColumns({c: F.col(c) + 0.0 for c in (O, S)})  # -0.0 becomes 0.0, so that both tie
    placed = session.materialize(long_series.with_position(pairs, order_by).select("pos", O, S), "forecast_series")
    ranks = long_series.rank_skill(placed).where("n > 0")
    r = long_series.autocorrelation(placed.withColumn("e", F.col(O) - F.col(S)), "e", size=size).where("n > 0")
    lags = r.select(F.posexplode(F.arrays_zip(F.col("r").alias("acf"), acf_band(F.col("r"), F.col("n")).alias("band"))).alias("lag", "at"))
    return ranks.withColumn("lag", F.lit(0)).unpivot("lag", ["rho", "kge_np"], "metric", "value").unionByName(
        lags.select("lag", "at.acf", "at.band").unpivot("lag", ["acf", "band"], "metric", "value")).select("metric", "lag", "value")


def long_series_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill of all stored forecasts, taken as one series: station after station, model after model, day after day."""
    stored = session.read_table(spark, data_dir, "forecasts").distinct()
    order = [c for c in FORECAST_ORDER if c not in (O, S)]
    return series_skill(metrics.pairs(stored, order, "observed", "predicted"), FORECAST_ORDER)


LONG_SERIES_SKILL_SQL = """
WITH one AS (
  SELECT row_number() OVER (ORDER BY station_id NULLS FIRST, model_tag NULLS FIRST, lead_days NULLS FIRST, target_day NULLS FIRST,
                            forecast_id NULLS FIRST, issued_on NULLS FIRST, phase NULLS FIRST, observed, predicted) AS pos,
         observed + 0.0 AS o, predicted + 0.0 AS s
  FROM (SELECT DISTINCT * FROM forecasts) WHERE isfinite(observed) AND isfinite(predicted)
),
ro AS (SELECT *, row_number() OVER (ORDER BY o, pos) AS ro FROM one),
ranked AS (SELECT *, row_number() OVER (ORDER BY s, ro) AS rs FROM ro),
total AS (SELECT count(*) AS n, sum(o) AS so, sum(s) AS ss, corr(ro, rs) AS rho, avg(o - s) AS mean FROM ranked),
gap AS (SELECT avg(abs(b.s / ss - a.o / so)) AS gap FROM ranked a JOIN ranked b ON a.ro = b.rs, total),
d AS (SELECT pos, o - s - mean AS d FROM one, total),
acf AS (
  SELECT k AS lag, sum(a.d * b.d) / (SELECT sum(d * d) FROM d) AS r
  FROM range(0, 21) t(k) JOIN d a ON true JOIN d b ON b.pos = a.pos - k GROUP BY k
)
SELECT 'rho' AS metric, 0 AS lag, rho AS value FROM total WHERE n > 0
UNION ALL SELECT 'kge_np', 0, 1 - sqrt((rho - 1) ^ 2 + (gap / 2) ^ 2 + (ss / so - 1) ^ 2) FROM total, gap WHERE n > 0
UNION ALL SELECT 'acf', lag, r FROM acf
UNION ALL SELECT 'band', lag, CASE WHEN lag > 0 THEN 1.96 * sqrt((1 + 2 * coalesce(
    sum(CASE WHEN lag > 0 THEN r * r END) OVER (ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END FROM acf, total
"""

_ONE_SERIES = f"one AS (SELECT 0 AS station_id, station_id AS station, row_number() OVER (ORDER BY station_id, ts) AS ts, ts AS day, {', '.join(VARIABLES)} FROM merged)"
_VALUE = {v: f"f_{v}" + (" / 1000.0" if v == TARGET else "") for v in VARIABLES}

LONG_SERIES_TRAINING_TABLE_SQL = f"""
WITH {MERGED_CTE}, {_ONE_SERIES}, {_fill_sql(VARIABLES, "one")},
s AS (
  SELECT ts - 1 AS pos, station AS station_id, day AS ts,
         [{", ".join(f"lag({_VALUE[v]}, {k + 1}) OVER w" for v in VARIABLES for k in range(LOOK_BACK))}] AS x, {_VALUE[TARGET]} AS label,
         sum(f_rain_mm) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rain_5,
         avg({_VALUE[TARGET]}) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS inflow_mean_7,
         min({_VALUE[TARGET]}) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS low_flow_7,
         CASE WHEN (count(*) OVER () - ts) % 2 = 0 THEN 'validate' ELSE 'train' END AS role
  FROM filled WINDOW w AS (ORDER BY ts)
)
SELECT * FROM s WHERE pos >= {LOOK_BACK}
"""
