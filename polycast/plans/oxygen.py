"""Dissolved oxygen in reservoirs: water samples joined with the state of the reservoir in their month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polycast import session
from polycast.operators import supervised as sv
from polycast.plans.files import _MONTH_CASE
from polycast.plans.gauges import MERGED_CTE
from polycast.plans.training import TRAIN_UNTIL
from polycast.sources import quality, readings

LABEL = "dissolved_oxygen_mg_l"
MEASURES = [m for m in quality.QUALITY_MEASURES if m != LABEL]
MONTHLY = ["n_days", "level_mean", "inflow_mean", "outflow_mean", "rain_total"]


def monthly_state(daily: DataFrame) -> DataFrame:
    """Days on record, mean level and flows, and total rain of every station and month of a clean daily series."""
    return daily.groupBy("station_id", F.trunc("ts", "month").alias("campaign_month")).agg(
        F.count("*").alias("n_days"), F.avg("level_m").alias("level_mean"), F.avg("inflow_m3s").alias("inflow_mean"),
        F.avg("outflow_m3s").alias("outflow_mean"), F.sum("rain_mm").alias("rain_total"))


def training_samples(panel: DataFrame, daily: DataFrame, train_until: str = TRAIN_UNTIL) -> DataFrame:
    """One row per water sample with measured oxygen and a campaign that can be dated.

    The panel is dated by campaign month, so the daily series is reduced to months before it is joined; a station with
    many samples meets one small row for each month.  Samples without days on record stay, with n_days 0.
    """
    labelled = quality.dated(panel).where(F.col(LABEL).isNotNull() & F.col("campaign_month").isNotNull())
    joined = labelled.join(monthly_state(daily), ["station_id", "campaign_month"], "left")
    return joined.select(
        "sample_id", "station_id", "point", "campaign_month", sv.phase_by_date("campaign_month", train_until).alias("phase"),
        *MEASURES, F.coalesce("n_days", F.lit(0)).alias("n_days"), *MONTHLY[1:], LABEL)


def oxygen_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table for dissolved oxygen from the water-quality panel and the gauge readings."""
    daily = readings.daily_series(spark, data_dir, ["level_m", "inflow_m3s", "outflow_m3s", "rain_mm"])
    return training_samples(session.read_table(spark, data_dir, "quality_samples"), daily)


OXYGEN_TRAINING_TABLE_SQL = f"""
WITH {MERGED_CTE},
p AS (
  SELECT *, {_MONTH_CASE} AS m,
         TRY_CAST(nullif(regexp_extract(trim(campaign), '^(\\S+)\\s*-\\s*(\\d{{4}})$', 2), '') AS INTEGER) AS y
  FROM quality_samples
),
s AS (SELECT *, make_date(y, m, 1) AS campaign_month FROM p WHERE m IS NOT NULL AND y IS NOT NULL AND {LABEL} IS NOT NULL)
SELECT s.sample_id, s.station_id, s.point, s.campaign_month,
       CASE WHEN s.campaign_month <= DATE '{TRAIN_UNTIL}' THEN 'train' ELSE 'test' END AS phase, {", ".join("s." + m for m in MEASURES)},
       count(d.ts) AS n_days, avg(d.level_m) AS level_mean, avg(d.inflow_m3s) AS inflow_mean, avg(d.outflow_m3s) AS outflow_mean,
       sum(d.rain_mm) AS rain_total, s.{LABEL}
FROM s LEFT JOIN merged d ON d.station_id = s.station_id AND date_trunc('month', d.ts) = s.campaign_month
GROUP BY ALL
"""
