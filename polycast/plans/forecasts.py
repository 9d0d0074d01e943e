"""Skill of stored forecasts: one series per (station, model, lead time, phase).

Repeated forecast rows (same ``forecast_id``) are counted once; a NaN or infinite
prediction counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polycast import session
from polycast.functions.stats import div, sqrt_or_null
from polycast.operators import metrics
from polycast.operators.metrics import O, S

SERIES = ["station_id", "model_tag", "lead_days", "phase"]
ORDER = ["target_day", "forecast_id"]


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct forecasts as series keys, ordering columns and (o, s) pairs."""
    fc = session.read_table(spark, data_dir, "forecasts").dropDuplicates(["forecast_id"])
    return metrics.pairs(fc, SERIES, "observed", "predicted", extra=ORDER)


FORECAST_CTE = """
WITH fc AS (
  SELECT DISTINCT ON (forecast_id) station_id, model_tag, lead_days, phase, target_day, forecast_id,
         CASE WHEN isfinite(observed) THEN observed END AS o, CASE WHEN isfinite(predicted) THEN predicted END AS s
  FROM forecasts
)
"""

# per-series sufficient statistics in SQL, mirroring the Spark aggregates
STATS_CTE = FORECAST_CTE + """,
means AS (SELECT station_id, model_tag, lead_days, phase, avg(o) AS mo FROM fc GROUP BY ALL),
st AS (
  SELECT station_id, model_tag, lead_days, phase,
         count(*) AS n, count(o) AS n_o, count(*) FILTER (WHERE o IS NOT NULL AND s IS NOT NULL) AS n_pair,
         sum(o) AS sum_o, sum(s) AS sum_s, avg(o) AS mean_o, var_pop(o) AS var_o, var_pop(s) AS var_s,
         covar_pop(o, s) AS cov,
         CASE WHEN regr_sxx(o, s) * regr_syy(o, s) > 0
              THEN regr_sxy(o, s) / sqrt(regr_sxx(o, s) * regr_syy(o, s)) END AS r,
         sum(o - s) AS sum_diff, sum((o - s) ^ 2) AS sse, sum(abs(o - s)) AS sum_abs,
         count(*) FILTER (WHERE o <= 0 OR s <= 0) AS n_nonpos,
         sum((ln(CASE WHEN o > 0 THEN o END) - ln(CASE WHEN s > 0 THEN s END)) ^ 2) AS log_sse,
         var_pop(ln(CASE WHEN o > 0 THEN o END)) AS log_var_o,
         sum((abs(s - mo) + abs(o - mo)) ^ 2) AS agree_denom
  FROM fc JOIN means USING (station_id, model_tag, lead_days, phase) GROUP BY ALL
),
d AS (
  SELECT *, CASE WHEN n_pair > 0 THEN sse / n_pair END AS mse, sqrt(var_o) AS sd_o, sqrt(var_s) AS sd_s,
         n_pair = n AS strict_ok, n_o = n AS strict_o_ok
  FROM st
),
m AS (
  SELECT *, sqrt(mse) AS rmse, sum_diff / n AS bias_mean,
         CASE WHEN sd_o <> 0 THEN sd_s / sd_o END AS alpha,
         CASE WHEN sum_o <> 0 THEN sum_s / sum_o END AS beta
  FROM d
)
"""


def all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seventeen skill metrics per forecast series as (metric, value) rows."""
    return metrics.all_metrics_long(forecast_pairs(spark, data_dir), SERIES)


ALL_METRICS_SQL = STATS_CTE + """,
w AS (
  SELECT station_id, model_tag, lead_days, phase,
    coalesce(sum_diff, 0) / n AS bias,
    CASE WHEN sum_o <> 0 THEN 100.0 * -coalesce(sum_diff, 0) / sum_o END AS percent_bias,
    CASE WHEN var_o * n_o <> 0 THEN 1 - coalesce(sse, 0) / (var_o * n_o) END AS nse,
    CASE WHEN strict_ok AND n_nonpos = 0 AND log_var_o * n <> 0 THEN 1 - log_sse / (log_var_o * n) END AS log_nse,
    CASE WHEN strict_ok THEN -(sse / n) / (2 * greatest(mean_o / 10, 0.01) ^ 2) - ln(sqrt(2 * pi())) END
      AS log_probability,
    CASE WHEN strict_ok THEN r END AS pearson_r,
    CASE WHEN strict_ok THEN r ^ 2 END AS r_squared,
    mse, rmse,
    CASE WHEN strict_ok THEN sum_abs / n END AS mae,
    CASE WHEN strict_o_ok AND mean_o <> 0 THEN rmse / mean_o END AS relative_rmse,
    CASE WHEN strict_ok AND agree_denom <> 0 THEN 1 - sse / agree_denom END AS agreement_index,
    CASE WHEN strict_ok THEN cov END AS covariance,
    CASE WHEN strict_ok THEN bias_mean ^ 2 + (sd_o - sd_s) ^ 2 + 2 * sd_o * sd_s * (1 - r) END AS decomposed_mse,
    CASE WHEN strict_ok THEN 1 - sqrt((r - 1) ^ 2 + (alpha - 1) ^ 2 + (beta - 1) ^ 2) END AS kge,
    CASE WHEN strict_o_ok AND sd_o <> 0 THEN rmse / sd_o END AS rsr,
    CASE WHEN strict_ok AND sum_o <> 0 THEN -sum_diff / sum_o END AS volume_error
  FROM m
)
SELECT station_id, model_tag, lead_days, phase, metric, value
FROM w UNPIVOT INCLUDE NULLS (value FOR metric IN (bias, percent_bias, nse, log_nse, log_probability, pearson_r,
  r_squared, mse, rmse, mae, relative_rmse, agreement_index, covariance, decomposed_mse, kge, rsr, volume_error))
"""


def kge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kling-Gupta efficiency with its r, alpha and beta per forecast series."""
    return metrics.skill(forecast_pairs(spark, data_dir), SERIES, ["kge", "r", "alpha", "beta"])


KGE_COMPONENTS_SQL = STATS_CTE + """
SELECT station_id, model_tag, lead_days, phase, n,
       CASE WHEN strict_ok THEN 1 - sqrt((r - 1) ^ 2 + (alpha - 1) ^ 2 + (beta - 1) ^ 2) END AS kge,
       CASE WHEN strict_ok THEN r END AS r, CASE WHEN strict_ok THEN alpha END AS alpha,
       CASE WHEN strict_ok THEN beta END AS beta
FROM m
"""


def decomposed_mse_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias, spread and correlation terms of the mean squared error per series."""
    out = metrics.skill(forecast_pairs(spark, data_dir), SERIES, ["bias_term", "spread_term", "corr_term"])
    total = F.col("bias_term") + F.col("spread_term") + F.col("corr_term")
    return out.select(*SERIES, "bias_term", "spread_term", "corr_term", total.alias("total"))


DECOMPOSED_MSE_PARTS_SQL = STATS_CTE + """
SELECT station_id, model_tag, lead_days, phase,
       CASE WHEN strict_ok THEN bias_mean ^ 2 END AS bias_term,
       CASE WHEN strict_ok THEN (sd_o - sd_s) ^ 2 END AS spread_term,
       CASE WHEN strict_ok THEN 2 * sd_o * sd_s * (1 - r) END AS corr_term,
       CASE WHEN strict_ok THEN bias_mean ^ 2 + (sd_o - sd_s) ^ 2 + 2 * sd_o * sd_s * (1 - r) END AS total
FROM m
"""


def spearman_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-rank correlation per forecast series (ties by time, then by o's rank)."""
    return metrics.spearman_ordinal(forecast_pairs(spark, data_dir), SERIES, ORDER)


RANKS_CTE = FORECAST_CTE + """,
ro AS (SELECT *, row_number() OVER (PARTITION BY station_id, model_tag, lead_days, phase
                                    ORDER BY o, target_day, forecast_id) AS rank_o FROM fc),
rk AS (SELECT *, row_number() OVER (PARTITION BY station_id, model_tag, lead_days, phase
                                    ORDER BY s, rank_o) AS rank_s FROM ro),
rho AS (
  SELECT station_id, model_tag, lead_days, phase, count(*) AS n,
         CASE WHEN count(*) = count(o) AND count(*) = count(s) AND count(*) >= 2
              THEN regr_sxy(rank_o, rank_s) / sqrt(regr_sxx(rank_o, rank_s) * regr_syy(rank_o, rank_s)) END AS rho
  FROM rk GROUP BY ALL
)
"""

SPEARMAN_ORDINAL_SQL = RANKS_CTE + "SELECT station_id, model_tag, lead_days, phase, n, rho FROM rho"


def kge_nonparametric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-parametric KGE per forecast series."""
    return metrics.kge_nonparametric(forecast_pairs(spark, data_dir), SERIES, ORDER)


KGE_NONPARAMETRIC_SQL = RANKS_CTE + """,
sums AS (SELECT station_id, model_tag, lead_days, phase, sum(o) AS so, sum(s) AS ss FROM fc GROUP BY ALL),
f AS (SELECT station_id, model_tag, lead_days, phase,
             CASE WHEN so <> 0 THEN o / so END AS fo, CASE WHEN ss <> 0 THEN s / ss END AS fs
      FROM fc JOIN sums USING (station_id, model_tag, lead_days, phase)),
fo AS (SELECT station_id, model_tag, lead_days, phase, fo,
              row_number() OVER (PARTITION BY station_id, model_tag, lead_days, phase ORDER BY fo) AS i FROM f),
fs AS (SELECT station_id, model_tag, lead_days, phase, fs,
              row_number() OVER (PARTITION BY station_id, model_tag, lead_days, phase ORDER BY fs) AS i FROM f),
gap AS (SELECT station_id, model_tag, lead_days, phase, avg(abs(fs - fo)) AS g
        FROM fo JOIN fs USING (station_id, model_tag, lead_days, phase, i) GROUP BY ALL),
parts AS (
  SELECT station_id, model_tag, lead_days, phase, rho AS r,
         CASE WHEN rho IS NOT NULL AND so <> 0 AND ss <> 0 THEN 1 - 0.5 * g END AS alpha,
         CASE WHEN rho IS NOT NULL AND so <> 0 THEN ss / so END AS beta
  FROM rho JOIN sums USING (station_id, model_tag, lead_days, phase)
           LEFT JOIN gap USING (station_id, model_tag, lead_days, phase)
)
SELECT station_id, model_tag, lead_days, phase, 1 - sqrt((r - 1) ^ 2 + (alpha - 1) ^ 2 + (beta - 1) ^ 2) AS kge_np,
       r, alpha, beta
FROM parts
"""


def mape_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE and MARE per forecast series."""
    return metrics.mape_mare(forecast_pairs(spark, data_dir), SERIES)


MAPE_BY_SERIES_SQL = FORECAST_CTE + """
SELECT station_id, model_tag, lead_days, phase,
       CASE WHEN count(*) FILTER (WHERE o = 0 AND s <> 0) = 0
            THEN 100 * avg(abs((o - s) / o)) FILTER (WHERE o IS NOT NULL AND s IS NOT NULL AND NOT (o = 0 AND s = 0))
       END AS mape,
       CASE WHEN count(*) = count(o) AND count(*) = count(s) AND sum(o) <> 0
            THEN sum(abs(o - s)) / sum(o) END AS mare
FROM fc GROUP BY ALL
"""


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models compared per lead time and phase: pooled errors, mean station NSE and a rank."""
    p = forecast_pairs(spark, data_dir).where(F.col(O).isNotNull() & F.col(S).isNotNull())
    model = ["model_tag", "lead_days", "phase"]
    per_station = p.groupBy(*model, "station_id").agg(
        F.count("*").alias("n"),
        F.sum(F.pow(F.col(O) - F.col(S), 2)).alias("sse"),
        F.sum(F.abs(F.col(O) - F.col(S))).alias("sae"),
        F.var_pop(O).alias("var_o"),
    )
    nse = F.when((F.col("n") >= 2) & (F.col("var_o") > 0),
                 1 - div(F.col("sse"), F.col("var_o") * F.col("n")))
    pooled = per_station.groupBy(*model).agg(
        F.sum("n").alias("n_pairs"),
        F.count("*").alias("n_series"),
        F.sum("sse").alias("sse"),
        F.sum("sae").alias("sae"),
        F.avg(nse).alias("mean_nse"),
    )
    rank_w = Window.partitionBy("lead_days", "phase").orderBy(F.col("mean_nse").desc_nulls_last(), "model_tag")
    return pooled.select(
        *model,
        F.col("n_pairs").cast("bigint").alias("n_pairs"),
        "n_series",
        sqrt_or_null(div(F.col("sse"), F.col("n_pairs").cast("double"))).alias("rmse"),
        div(F.col("sae"), F.col("n_pairs").cast("double")).alias("mae"),
        "mean_nse",
        F.row_number().over(rank_w).alias("model_rank"),
    )


FORECAST_SKILL_BY_LEAD_SQL = FORECAST_CTE + """,
ps AS (
  SELECT model_tag, lead_days, phase, station_id, count(*) AS n, sum((o - s) ^ 2) AS sse, sum(abs(o - s)) AS sae,
         var_pop(o) AS var_o
  FROM fc WHERE o IS NOT NULL AND s IS NOT NULL GROUP BY ALL
),
pooled AS (
  SELECT model_tag, lead_days, phase, sum(n) AS n_pairs, count(*) AS n_series, sum(sse) AS sse, sum(sae) AS sae,
         avg(CASE WHEN n >= 2 AND var_o > 0 THEN 1 - sse / (var_o * n) END) AS mean_nse
  FROM ps GROUP BY ALL
)
SELECT model_tag, lead_days, phase, CAST(n_pairs AS BIGINT) AS n_pairs, n_series, sqrt(sse / n_pairs) AS rmse,
       sae / n_pairs AS mae, mean_nse,
       CAST(row_number() OVER (PARTITION BY lead_days, phase ORDER BY mean_nse DESC NULLS LAST, model_tag) AS INTEGER)
         AS model_rank
FROM pooled
"""
